"""Corpus preparation against plain versions of each method, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoframe.llm import chat, contamination, counts, language, lines, packing, quality, simhash, token_files, tokens, urls
from meteoframe.llm.components import connected_components
from meteoframe.llm.tokens import tokenizer_path, word_encoder

DOCS = "doc_id long, text string, words string, length int, hash string"
WORDS = "river stone house green light water mountain garden winter summer letter market people morning evening".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents with nulls, blanks, copies, odd characters, one long text, and columns with clashing names."""
    rng = random.Random(3)
    found = [sentence(rng, rng.randint(20, 200)).replace(". ", ".\n") for _ in range(40)]
    found += [None, "", " \n\t ", "one", "Ünï   çödé\x0b'tis <|endoftext|> J̌", "a, " * 300, found[0], found[0], found[1] + " more"]
    found.append(" ".join(sentence(rng, 50) for _ in range(200)))
    return [(i, text, "x", 7, None) for i, text in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def ids_of(text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_cached_encoding_equals_the_tokenizer(texts):
    encoded = word_encoder(tokenizer_path()).encode([row[1] for row in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [ids_of(row[1]) for row in texts]


def test_arrow_texts_are_encoded_in_blocks_with_a_small_cache(texts, monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 200)
    monkeypatch.setattr(tokens, "CACHED_RUNS", 5)
    odd = [None, "", "  Été!? été. ", "<|endoftext|>x Don't 12.5\u0085ß", "A" * 300 + "."]  # made up for the test
    column = pa.array([row[1] for row in texts] + odd * 2)[1:]
    encoded = tokens.WordEncoder(tokenizer_path()).encode(column)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [ids_of(text) for text in column.to_pylist()]


def test_quality_measures_equal_plain_counts(docs, texts, none):
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered)

    found = {row["doc"]["doc_id"]: tuple(row[1:6]) for row in quality.measure(docs).collect()}
    assert found == {row[0]: plain(row[1]) for row in texts}
    assert quality.judge(quality.measure(none)).count() == 0


def test_votes_are_weighed_by_estimated_accuracy(spark):
    share, (good, chance) = quality.estimate_accuracies([((1, 1), 40), ((1, -1), 40), ((-1, -1), 10), ((-1, 1), 10)])
    assert good > chance and 0 < share < 1
    rng = random.Random(1)
    clean = [sentence(rng, 120) for _ in range(30)]
    junk = [re.sub(r"\b ", "*** ", sentence(rng, 120)) for _ in range(5)]  # made up to look like broken markup
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(clean + junk)], "doc_id long, text string")
    assert {row["doc_id"] for row in quality.keep_good(rows).collect()} == set(range(30))


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked) -> dict:
    label = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_copies_equal_brute_force(docs, texts, none):
    prints = {row[0]: plain_fingerprint(row[1]) for row in texts}
    found = {row["doc_id"]: row for row in simhash.near_copy_groups(docs).collect()}
    assert {i: row["bits"] % 2**64 for i, row in found.items()} == prints
    expected = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: row["component_id"] for i, row in found.items()} == expected
    assert {row["doc_id"] for row in simhash.drop_near_copies(docs).collect()} == set(expected.values())
    assert simhash.near_copy_groups(none).count() == 0


@pytest.mark.parametrize("crowded", [1, 64])
def test_pigeonring_links_lose_no_component(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(7)
    bits = {rng.getrandbits(64) for _ in range(12)}
    for _ in range(110):
        near = rng.choice(sorted(bits))
        for _ in range(rng.randint(1, 4)):
            near ^= 1 << rng.randrange(64)
        bits.add(near)
    bits = sorted(bits)
    prints = spark.createDataFrame([(i, b - 2**64 if b >> 63 else b) for i, b in enumerate(bits)], "node long, bits long")
    found = dict(connected_components(simhash.fingerprint_links(prints)).collect())
    expected = plain_components(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert found == {n: c for n, c in expected.items() if n != c}


def test_edited_lines_equal_brute_force(spark, none):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(5)
    base, rows = [sentence(rng, 9) for _ in range(12)], []
    for doc in range(40):
        own = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            own.append("".join(line))
        rows.append((doc, "\n".join([*own, "", "short"])))
    rows += [(100, None), (None, rows[0][1]), (101, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = {row["line"]: row["hash"] for row in lines.corpus_lines(table).collect()}
    first = {}
    for doc, text in rows[:40]:
        for line in filter(str.strip, text.split("\n")):
            first.setdefault(line, doc)
    order = lambda line: (first[line], hashes[line])
    long_lines = [line for line in first if len(line) >= lines.MIN_CHARS]
    near = {a for a in long_lines for b in long_lines if order(b) < order(a) and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}
    expected = {100: None, None: rows[0][1], 101: ""}
    for doc, text in rows[:40]:
        kept = []
        for line in text.split("\n"):
            if not line or first[line] == doc and line not in near and line not in kept:
                kept.append(line)
        expected[doc] = "\n".join(kept)
    assert near and {row["doc_id"]: row["text"] for row in lines.drop_repeated_lines(table).collect()} == expected
    assert lines.drop_repeated_lines(none).count() == 0


def test_near_copies_of_short_lines_go(spark):
    rows = [(1, "Read more about rivers\nShort line"), (2, "read more about rivers.\nShort line."), (3, "Read more about towns")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["text"] for row in found} == {1: rows[0][1], 2: "Short line.", 3: rows[2][1]}


def test_benchmark_items_are_found_when_edited(spark, none):
    rng = random.Random(9)
    item, other = sentence(rng, 40), sentence(rng, 40)
    edited = item.upper().split()
    edited[9] = edited[25] = "changed"
    del edited[17]
    rows = [(1, f"{sentence(rng, 300)} {item} {sentence(rng, 30)}"), (2, " ".join(edited)), (3, sentence(rng, 500)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id int, text string")
    found = {(row["doc_id"], row["item_id"]): row["score"] for row in contamination.find_items(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1 > found[2, 7] > 0.7
    assert {row["doc_id"] for row in contamination.drop_contaminated(docs, items).collect()} == {3, 4, 5}
    assert contamination.find_items(none, items).count() == contamination.find_items(docs, items.where("false")).count() == 0


def test_lone_copy_with_every_sixth_word_replaced_is_found(spark):
    item = [f"word{k}" for k in range(48)]
    edited = [word if k % 6 != 5 else "changed" for k, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, "nothing of it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    found = contamination.find_items(docs, items).collect()
    assert [(row["doc_id"], row["item_id"]) for row in found] == [(1, 7)] and 0.6 < found[0]["score"] < 0.7


def test_common_phrase_is_no_item_and_long_quotation_is(spark):
    # Made-up texts: a bakery that shares four words with a short question, and 75 words of a long item.
    long_item = [f"word{k}" for k in range(200)]
    docs = [(1, "our bakery knows what is the capital of good bread: flour"), (2, "see " + " ".join(long_item[60:135]) + " end"),
            (3, "he asked what is the capital of the country called france today and left")]
    items = [(7, "what is the capital of the country called france today"), (8, " ".join(long_item)), (9, "good bread flour and salt")]
    found = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(2, 8), (3, 7)}


def test_search_finds_what_aligning_all_pairs_finds(spark):
    """Copies of items with a fifth of the words replaced, left out or doubled."""
    rng = random.Random(6)
    items = [[rng.choice(WORDS) + str(rng.randint(1, 9)) for _ in range(rng.randint(15, 60))] for _ in range(60)]
    edit = lambda word: rng.choice([["other"], [], [word, word]]) if rng.random() < 0.2 else [word]
    texts = [[*sentence(rng, 30).split(), *[w for word in item for w in edit(word)], *sentence(rng, 30).split()] for item in items]
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    found = contamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    )
    known = contamination.Benchmark([(k, " ".join(item)) for k, item in enumerate(items)])
    wanted = set()
    for doc, text in rows:
        for item, words in enumerate(known.items):
            score = contamination.align(words, known.number(text))[0] / len(words)
            if known.holds(item, score, contamination.MIN_SCORE):
                wanted.add((doc, item))
    got = {(row["doc_id"], row["item_id"]) for row in found.collect()}
    assert len(wanted) > 50 and got <= wanted and len(got) >= 0.9 * len(wanted)


def test_alignment_equals_the_full_matrix():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.randint(1, 4) for _ in range(rng.randint(1, 15))] for _ in range(2))
        score = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                score[i, j] = max(0, score[i - 1, j - 1] + (1 if x == y else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
        assert contamination.align(np.array(a), np.array(b))[0] == score.max()


def test_packing_is_gapless_whole_and_near_the_bound(docs, texts, none):
    cut = packing.pieces(docs, tokenizer_path())
    placed = packing.pack(cut).collect()
    expected = {}
    for doc, text, *_ in texts:
        ids = [*ids_of(text), packing.END_ID]
        expected |= {(doc, k // 2048): ids[k : k + 2048] for k in range(0, len(ids), 2048)}
    assert {(row["doc_id"], row["piece"]): np.frombuffer(row["ids"], "<u4").tolist() for row in placed} == expected
    ends = Counter()
    for row in sorted(placed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(ends.values()) // 2048)
    assert packing.pack(packing.pieces(none, tokenizer_path())).count() == 0


def test_bin_completion_finds_the_fewest_bins():
    rng = random.Random(4)
    for _ in range(40):
        sizes = [rng.randint(2, 12) for _ in range(rng.randint(1, 9))]
        plan = packing.plan(np.bincount(sizes, minlength=13))
        assert Counter(n for times, filling in plan for n, c in filling.items() for _ in range(c * times)) == Counter(sizes)
        fewest = len(sizes)

        def search(at, bins):
            nonlocal fewest
            if len(bins) >= fewest:
                return
            if at == len(sizes):
                fewest = len(bins)
                return
            for k in range(len(bins)):
                if bins[k] + sizes[at] <= 12:
                    search(at + 1, [*bins[:k], bins[k] + sizes[at], *bins[k + 1 :]])
            search(at + 1, [*bins, sizes[at]])

        search(0, [])
        assert sum(times for times, _ in plan) == fewest


@pytest.mark.parametrize("lengths, fewest", [({1: 10_000}, 5), ({5: 5000, 6: 5000}, 27), ({1: 10_000, 700: 900, 1500: 300}, 450 + 300)])
def test_short_pieces_share_sequences(lengths, fewest):
    sizes = np.zeros(2049, dtype=np.int64)
    sizes[list(lengths)] = list(lengths.values())
    plan, used = packing.plan(sizes), Counter()
    for times, filling in plan:
        assert sum(length * copies for length, copies in filling.items()) <= 2048
        used.update({length: copies * times for length, copies in filling.items()})
    assert used == lengths and sum(times for times, _ in plan) == fewest


def test_token_files_round_trip(docs, texts, none, tmp_path):
    manifest = token_files.write_token_files(docs, str(tmp_path), tokenizer_path(), sequence_length=64)
    expected, start = set(), 0
    for doc, text, *_ in texts:
        ids = [*ids_of(text), token_files.END_ID]
        expected.add((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert set(map(tuple, token_files.read_documents(manifest, str(tmp_path)).collect())) == expected
    for row in manifest.collect():
        ids, mask = token_files.TokenFile(str(tmp_path), row["file"]).sequences(0)
        assert ids.shape == mask.shape and ids.shape[1] == 64 and not ids.flags.owndata
    empty = token_files.write_token_files(none, str(tmp_path), tokenizer_path())
    assert token_files.read_documents(empty, str(tmp_path)).count() == 0


def test_token_counts_for_every_limit(docs, texts, none):
    lengths = [len(ids_of(row[1])) for row in texts]
    rows = counts.length_histogram(counts.token_lengths(docs, tokenizer_path())).collect()
    assert {row["n_tokens"]: row["n_docs"] for row in rows} == Counter(lengths)
    for row in rows:
        limit = row["n_tokens"]
        assert row["docs_longer"] == sum(n > limit for n in lengths) and row["tokens_longer"] == sum(n for n in lengths if n > limit)
        assert row["tokens_within"] == sum(min(n, limit) for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert counts.length_histogram(counts.token_lengths(none, tokenizer_path())).count() == 0


def test_chat_is_read_back_exactly(spark):
    # Made-up turns with control strings, backslashes, nulls, a repeated row, equal roles in a row and a long conversation.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "\\<\\|<|im_next|>\\\\"), (1, 2, "assistant", "<"),
        (1, 3, "a\nb<\\n", "|im_start|>"), (1, 4, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (3, None, "user", ""),
        *[(4, k, ["user", "assistant"][k // 2 % 2], f"\ufeff\U0001f600é<|{k}|>") for k in range(3000)],
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {row["conv_id"]: row for row in chat.conversation_digest(table).collect()}
    for conv in (1, 2, 3, 4):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(said))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    formatted = chat.format_conversations(table).where("conv_id = 1").first()["formatted"]
    assert formatted.count("<|im_start|>") == 4  # the two turns of the assistant share a message
    assert chat.conversation_digest(table.where("false")).count() == 0


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder).where("held_out").join(table, "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total > 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, None).collect()} == {("und", 0.0)}
    assert language.training_sample(table.where("false")) == []


def test_kernel_weights_equal_the_kernel():
    rng = random.Random(8)
    samples = [(lang, language.present_ngrams("".join(rng.choice(letters) for _ in range(80)))) for lang, letters in (("x", "abcde "), ("y", "defgh ")) for _ in range(20)]
    model = language.fit(samples)
    assert model.languages == ["x", "y"]
    assert [model.languages[i] for i in model.scores(["abcab cabde", "hgfhg fhgde"]).argmax(axis=1)] == ["x", "y"]


def test_url_rules_and_templates(spark):
    made_up = ["http://A.Example.net/en/1", "https://x.net/a?b", "http://example.com/de/7#t", "http://notexample.com/de/7", "http://b.org/fr/", "http://x.net", None, "no host"]
    rows = spark.createDataFrame(list(enumerate(made_up)), "page_id long, url string")
    found = {row["page_id"]: tuple(row)[1:5] for row in urls.judge_urls(rows).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("x.net", "/a", "net/", "block"),
        2: ("example.com", "/de/7", "example.com/de/", "block"), 3: ("notexample.com", "/de/7", None, "allow"),
        4: ("b.org", "/fr/", "org/fr/", "allow"), 5: ("x.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
    }


def plain_templates(pages: list[tuple[str, bool | None]], overall: float) -> dict[str, tuple[str, float]]:
    """Template and purity of each path of one host, by splitting lists of pages."""
    found = {}
    share = lambda group, above: (sum(u for _, u in group) + urls.SMOOTHING * above) / (len(group) + urls.SMOOTHING)
    mean = lambda group: sum(u for _, u in group) / len(group)
    labels = lambda pages: [(p, u) for p, u in pages if u is not None]

    def split(node, template, purity, level):
        if len(node) < urls.MIN_PAGES:
            for path, _ in node:
                found[path] = (template + "/*" * (len(path.split("/")) - 1 - level), purity)
            return
        segment = lambda path: (path.split("/")[1:] + [""])[level]
        counts = Counter(segment(path) for path, _ in node)
        named = lambda s: s if s == "" or counts[s] >= max(urls.MIN_PAGES, urls.MIN_SHARE * len(node)) else "*"
        branches = {}
        for path, unwanted in node:
            branches.setdefault(named(segment(path)), []).append((path, unwanted))
        groups = []
        for name in sorted((b for b in branches if labels(branches[b])), key=lambda b: (mean(labels(branches[b])), b)):
            new = labels(branches[name])
            if groups:
                names, so_far = groups[-1]
                pooled = (sum(u for _, u in new + so_far) + 1) / (len(new + so_far) + 2)
                if mean(new) - mean(so_far) <= urls.DIFFERENT * (pooled * (1 - pooled) * (1 / len(new) + 1 / len(so_far))) ** 0.5:
                    groups[-1] = (names + [name], so_far + new)
                    continue
            groups.append(([name], new))
        purities = {name: share(group, purity) for names, group in groups for name in names} if len(groups) > 1 else {}
        for name, below in branches.items():
            if name == "":
                found.update({path: (template, purities.get(name, purity)) for path, _ in below})
            else:
                split(below, f"{template}/{name}", purities.get(name, purity), level + 1)

    split(pages, "", share(labels(pages), overall), 0)
    return found


def test_templates_match_a_plain_tree(spark):
    # Made-up hosts with paths of up to five levels; one branch is unwanted and some pages have no label.
    rng = random.Random(11)
    hosts = {}
    for host in ("a.com", "b.com", "small.com"):
        pages = hosts.setdefault(host, [])
        for _ in range(4 if host == "small.com" else 500):
            path = [rng.choice(["shop", "news", "tag"])]
            while len(path) < 5 and rng.random() < 0.7:
                path.append(rng.choice(["x", "y", str(rng.randint(0, 400))]))
            bad = path[0] == "shop" or rng.random() < 0.1
            pages.append(("/" + "/".join(path), bad if rng.random() < 0.6 else None))
        pages += [("/one/page/many/times/over", None)] * 30 * (host == "a.com")
    labels = [u for pages in hosts.values() for _, u in pages if u is not None]
    rows = [(host, path, unwanted) for host, pages in hosts.items() for path, unwanted in pages]
    found = urls.with_templates(spark.createDataFrame(rows, "host string, path string, unwanted boolean")).collect()
    assert len(found) == len(rows)
    want = {host: plain_templates(pages, sum(labels) / len(labels)) for host, pages in hosts.items()}
    for row in found:
        template, purity = want[row["host"]][row["path"]]
        assert (row["template"], row["purity"]) == (template, pytest.approx(purity)), row
    assert {row["purity"] >= urls.REJECT_SHARE for row in found} == {True, False}


def test_a_branch_is_compared_with_its_whole_group(spark):
    # Eleven made-up branches with 40 pages each, of which none to all are unwanted, in small steps.
    rows = [(f"http://h.com/{chr(97 + k)}/{i}", i < 4 * k) for k in range(11) for i in range(40)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, unwanted boolean")
    found = {row["template"]: row["verdict"] for row in urls.judge_urls(pages).collect()}
    assert found["/a/*"] == "allow" and found["/f/*"] == "allow" and found["/k/*"] == "block"


def test_no_pages_have_no_verdicts(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, host int")).collect() == []


def test_labelled_texts_decide_templates(spark):
    # Made-up pages: every second one holds the text of a labelled document.
    docs = [(k, f"Text {k} of\n{part} & <co>.") for k, part in enumerate(["shop"] * 80 + ["news"] * 80)]
    html = lambda text: "<nav>x</nav><article><h1>Title</h1><p>" + text.replace("&", "&amp;").replace("<", "&lt;").replace("\n", "</p><p>") + "</p></article>"
    pages = [(k, f"http://h.com/{'shop' if k < 80 else 'news'}/{k}", html(text)) for k, text in docs]
    labels = [(k, int(k >= 80), 0) for k, _ in docs if k % 2]
    labelled = urls.with_labels(
        spark.createDataFrame([*pages, (160, "http://h.com/shop/x", None)], "page_id long, url string, html string"),
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert {row["page_id"]: row["unwanted"] for row in labelled.collect()} == {k: k < 80 if k % 2 else None for k in range(161)}
    found = urls.judge_urls(labelled, [("h.com/shop/7", "allow")]).where("rule is null").groupBy("template", "verdict").count()
    assert {tuple(row) for row in found.collect()} == {("/shop/*", "block", 70), ("/news/*", "allow", 80)}


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "a line\nb", "x", 1, 2), (2, "a line\nc", "y", 3, 4)], "doc_id long, text string, gone string, gone_from int, hash int")
    found = {tuple(row) for row in lines.drop_repeated_lines(rows).collect()}
    assert found == {(1, "a line\nb", "x", 1, 2, 0), (2, "c", "y", 3, 4, 1)}

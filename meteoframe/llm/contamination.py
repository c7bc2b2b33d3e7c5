"""Benchmark passages in training documents, also edited or paraphrased ones.

Word n-grams of the benchmark serve as seeds, of those that very many documents hold only some. Where a document has a seed, the
surrounding words are aligned with the benchmark item by Smith-Waterman local alignment, whose score says how
much of the item is there, word by word, whatever was changed between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored

#: Words in a seed.
SEED_WORDS = 4
#: An n-gram is frequent if more documents hold it than this number and this share of all. All others are seeds.
FREQUENT_DOCS, FREQUENT_SHARE = 1000, 0.001
#: Of the frequent ones among so many consecutive n-grams of an item, the rarest is a seed.
SEED_WINDOW = 3
#: Alignment scores of equal words, other words, and words left out on either side.
MATCH, MISMATCH, GAP = 1, -1, -1
#: Share of the best possible score from which a document holds the item.
MIN_SCORE = 0.4
#: A few equal words are a common phrase, so at least so many have to match, or all of a shorter item.
FEWEST_WORDS = 6
#: So many matching words are a quotation, whatever share of a long item they are.
QUOTED_WORDS = 50
#: Characters of benchmark text that are looked for in one pass over the documents.
PASS_CHARS = 2_000_000
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, without ASCII punctuation, in lower case."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split()


class Benchmark:
    """Items as word numbers, and their n-grams, each known by a 64-bit code."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [item for item, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], dtype=np.int64) for _, text in items]
        places = [(code, item, at) for item, ids in enumerate(self.items) for at, code in enumerate(self.codes(ids).tolist())]
        self.grams = np.unique(np.array([code for code, _, _ in places], dtype=np.int64))
        self.places = places
        self.seeds = self.grams
        self.seed_places: dict[int, list[tuple[int, int]]] = {}

    @staticmethod
    def codes(ids: np.ndarray) -> np.ndarray:
        """The code of the n-gram at each place; a hash, so the alignment has the last word. 0 where a word isn't the benchmark's."""
        n = max(0, len(ids) - SEED_WORDS + 1)
        code, known = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
        for k in range(SEED_WORDS):
            part = ids[k : k + n]
            code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            known &= part > 0
        return np.where(known, code, 0).view(np.int64)

    def number(self, text: str | None) -> np.ndarray:
        """The benchmark's word numbers for a document; 0 for all other words."""
        return np.fromiter(map(self.numbers.get, words(text), repeat(0)), dtype=np.int64)

    def hits(self, ids: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document with one of the sorted codes, and the codes."""
        codes = self.codes(ids)
        at = np.flatnonzero(codes)
        found = at[grams[np.searchsorted(grams, codes[at]).clip(max=len(grams) - 1)] == codes[at]] if len(grams) else at[:0]
        return found, codes[found]

    def choose_seeds(self, documents_with: dict[int, int], frequent: float) -> None:
        """Takes each n-gram that at most ``frequent`` documents hold as a seed, and of the others the rarest of each window.

        An edited copy may have any of an item's n-grams and lack all others, so a rare one never stands for its neighbours.
        """
        places = defaultdict(set)
        for item, ids in enumerate(self.items):
            codes = self.codes(ids).tolist()
            held = [documents_with.get(code, 0) for code in codes]
            chosen = {at for at, docs in enumerate(held) if 0 < docs <= frequent}
            for start in range(max(1, len(codes) - SEED_WINDOW + 1)):
                common = [at for at in range(start, min(start + SEED_WINDOW, len(codes))) if held[at] > frequent]
                if common:
                    chosen.add(min(common, key=lambda at: (held[at], codes[at])))
            for at in chosen:
                places[codes[at]].add((item, at))
        self.seed_places = {code: sorted(found) for code, found in places.items()}
        self.seeds = np.array(sorted(places), dtype=np.int64)

    def alignments(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """Item number, best score as a share of the possible one, and the words from and to which it lies in the text."""
        ids = self.number(text)
        at, codes = self.hits(ids, self.seeds)
        starts = defaultdict(set)
        for place, code in zip(at.tolist(), codes.tolist()):
            for item, offset in self.seed_places[code]:
                starts[item].add(place - offset)
        for item, found in starts.items():
            length, best = len(self.items[item]), (0.0, 0, 0)
            reach = length // 2  # how far words put in or left out may shift the passage
            spans: list[list[int]] = []
            for start in sorted(found):
                low, high = max(0, start - reach), min(len(ids), start + length + reach)
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            for low, high in spans:
                score, end = align(self.items[item], ids[low:high])
                best = max(best, (score / (MATCH * length), max(low, low + end - length), low + end))
            yield item, *best

    def holds(self, item: int, score: float, min_score: float) -> bool:
        """Whether a passage with this share of the best possible score counts as the item."""
        matched, length = round(score * len(self.items[item])), len(self.items[item])
        return matched >= QUOTED_WORDS or score >= min_score and matched >= min(FEWEST_WORDS, length)


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score of any part of ``item`` against any part of ``text``, and where it ends in the text."""
    slope = -GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        # Words of the text left out: the best of all places before, less the gap's length.
        row = np.maximum.accumulate(new + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def find_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``first_word`` and ``end_word`` of each benchmark item in each document.

    ``score`` is the alignment's share of the item's best possible score. It has to reach ``min_score`` with at least
    ``FEWEST_WORDS`` matching words, net of edits, or ``QUOTED_WORDS`` of them have to match. Items with fewer than four words and null texts
    match nothing; items that occur twice in the benchmark are reported twice. A benchmark above ``PASS_CHARS`` is
    looked for in several passes, each with a part of it, as each task holds the items in memory.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        one = _find_part(docs, [tuple(row) for row in part.collect()], benchmark.schema["item_id"].dataType.simpleString(), min_score)
        found = one if found is None else found.union(one)
    return found


def _find_part(docs: DataFrame, items: list[tuple[object, str]], id_type: str, min_score: float) -> DataFrame:
    benchmark, context = Benchmark(items), docs.sparkSession.sparkContext
    shared = context.broadcast(benchmark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known.grams), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts[np.searchsorted(known.grams, np.unique(known.hits(known.number(text), known.grams)[1]))] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(known.grams[seen]), pa.array(counts[seen])], names=["gram", "docs"])

    counted = docs.select("text").mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs"))
    documents_with = {row["gram"]: row["docs"] for row in counted.collect()}  # n-grams of these items only
    benchmark.choose_seeds(documents_with, max(FREQUENT_DOCS, FREQUENT_SHARE * docs.count()))
    seeded = context.broadcast(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = seeded.value
        names = ["doc_id", "item", "score", "first_word", "end_word"]
        for batch in batches:
            rows = [
                (doc, *found)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for found in known.alignments(text)
                if known.holds(found[0], found[1], min_score)
            ]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=pa.schema([("doc_id", pa.int64()), ("item", pa.int32()), ("score", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))

    hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item int, score double, first_word long, end_word long"
    )
    names = docs.sparkSession.createDataFrame([(i, item) for i, item in enumerate(benchmark.ids)], f"item int, item_id {id_type}")
    return hits.join(names, "item").select("doc_id", "item_id", "score", "first_word", "end_word")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged.

    Rows without ``doc_id`` all stay, and rows that share a ``doc_id`` go if one of them holds an item.
    """
    found = stored(find_items(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)

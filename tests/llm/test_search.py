"""Ranked search over small made-up documents, against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from meteoframe.llm import search

DOCS = "doc_id long, text string, id string, n int, terms string"
WORDS = "river stone house green light water mountain garden winter summer letter Market ÉTÉ naïve x1 17".split()


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Nulls, blanks, repeated texts, one long text, joined words and columns with clashing names."""
    rng = random.Random(4)

    def pick(n: int) -> str:
        return " ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=n))

    texts = [pick(rng.randint(1, 60)) for _ in range(150)] + [None, "", "--", "river,stone/house", pick(9000)]
    texts += texts[:20]
    return [(i, text, "x", 3, None) for i, text in enumerate(texts)] + [(None, "river green", "x", 3, None)]


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs: list[tuple], queries: list[tuple], wanted: int) -> set[tuple]:
    counted = [(row[0], Counter(terms(row[1])), len(terms(row[1]))) for row in docs if terms(row[1])]
    n_docs, n_terms, found = len(counted), sum(n for *_, n in counted), set()
    for item in {item for item, _ in queries if item is not None}:
        scores = []
        for doc_id, counts, n in counted:
            m, score = 25 + 75 * n * n_docs // n_terms, 0
            for term in [t for text in {q for i, q in queries if i == item} for t in terms(text)]:
                df = sum(term in other for _, other, _ in counted)
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:wanted], 1)}
    return found


@pytest.mark.parametrize("shipped, shard", [(500_000, 8192), (2, 16)])
def test_ranking_equals_scores_of_all_documents(spark, docs, shipped, shard, monkeypatch):
    """Also when the query terms are too many to be sent to every task, and with many small shards."""
    monkeypatch.setattr(search, "SHIPPED_TERMS", shipped)
    monkeypatch.setattr(search, "SHARD_DOCS", shard)
    monkeypatch.setattr(search, "SHARD_QUERIES", 3)
    queries = [(1, "River RIVER stone"), (2, "x1 été"), (2, "x1 ÉTÉ garden"), (3, None), (4, "unheard"), (5, "17 river"), (5, "17 river"),
               (6, " ".join(WORDS)), (None, "river")]
    table = spark.createDataFrame(docs, DOCS)
    found = search.ranked_documents(table, spark.createDataFrame(queries, "item_id long, text string"), 7).collect()
    assert {tuple(row) for row in found} == expected(docs, queries, 7)
    assert len(found) == len({(row.item_id, row["rank"]) for row in found})


def test_intervals_close_on_the_best(monkeypatch):
    rng = np.random.default_rng(8)
    for _ in range(200):
        n_docs, total, lists = int(rng.integers(1, 60)), Counter(), []
        for _ in range(rng.integers(0, 6)):
            docs = rng.permutation(n_docs)[: rng.integers(0, n_docs + 1)]
            worth = np.sort(rng.integers(1, 8, len(docs)))[::-1]
            lists.append((docs, worth))
            total.update(dict(zip(docs.tolist(), worth.tolist())))
        best, scores = search.best_by_nra(lists, n_docs, 5)
        assert list(zip(best.tolist(), scores.tolist())) == sorted(total.items(), key=lambda p: (-p[1], p[0]))[:5]


def test_empty_tables(spark, docs):
    none, query = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.ranked_documents(none, query).collect() == []
    assert search.ranked_documents(spark.createDataFrame(docs, DOCS), query.where("false")).collect() == []

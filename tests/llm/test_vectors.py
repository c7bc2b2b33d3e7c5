"""Near-copies and hard negatives among made-up embeddings, against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import embeddings, negatives
from meteoframe.llm.rotations import rotated

VECTORS = "vec_id long, embedding array<float>, label int, node string, size int, cell string"


def unit(rng: np.random.Generator, like: np.ndarray | None = None, cosine: float = 0.0) -> np.ndarray:
    """A random direction, or one at a given cosine to another."""
    new = rng.normal(size=24)
    if like is None:
        return new / np.linalg.norm(new)
    new -= (new @ like) * like
    return cosine * like + math.sqrt(1 - cosine**2) * new / np.linalg.norm(new)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of near-copies, a chain, equal vectors, other labels, odd lengths, and vectors that can't be compared."""
    rng = np.random.default_rng(5)
    found = []
    for label in (0, 1):
        for _ in range(60):
            centre = unit(rng)
            found += [(centre, label), (unit(rng, centre, 0.94), label), (unit(rng, centre, 0.91), label), (centre, 1 - label)]
    centre = unit(rng)
    found += [(unit(rng, centre, 0.985), 2) for _ in range(150)] + [(centre * 7, 2)] * 5
    rows = [(i, vector.astype(np.float32).tolist(), label) for i, (vector, label) in enumerate(found)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24, [3.0] * 24]
    rows += [(1000 + i, vector, 2) for i, vector in enumerate(odd)] + [(2000, rows[0][1], None), (None, rows[0][1], 0)]
    return [(*row, "x", 1, None) for row in rows]


def cosine(a: list, b: list) -> float:
    if not a or not b or len(a) != len(b) or not all(x is not None and math.isfinite(x) for x in a + b):
        return -1
    a, b = np.array(a, float), np.array(b, float)
    return a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) if a.any() and b.any() else -1


def test_rotations_keep_lengths_and_angles():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5, 100))
    turned = rotated(vectors, 3)
    assert np.allclose(turned @ turned.T, vectors @ vectors.T)
    assert not np.allclose(turned, rotated(vectors, 4))


@pytest.mark.parametrize("cell_rows", [2048, 3])
def test_near_copies_equal_all_pairs(spark, rows, cell_rows):
    """Also with cells so small that they are divided at every level and compared in blocks."""
    rows = rows if cell_rows > 3 else rows[:40] + rows[480:500] + rows[-12:]
    found = embeddings.near_copies(spark.createDataFrame(rows, VECTORS), levels=2, probes=40, cell_rows=cell_rows).collect()
    assert len(found) == len(rows)
    links = {row[0]: [] for row in rows}
    for a in rows:
        for b in rows:
            if None not in (a[0], b[0], a[2], b[2]) and a[0] != b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93:
                links[a[0]].append(b[0])
    for row in found:
        reached, ahead = {row.vec_id}, [row.vec_id]
        while ahead:
            new = set(links[ahead.pop()]) - reached
            reached |= new
            ahead += new
        assert row.n_links == len(links[row.vec_id]), row
        assert row.component_id == (None if row.vec_id is None else min(reached)), row
        assert row.kept == (row.vec_id == row.component_id)


def test_recall_at_the_smallest_cosine(spark):
    rng = np.random.default_rng(9)
    pairs = [(v, unit(rng, v, 0.9301)) for v in (unit(rng) for _ in range(2000))]
    rows = [(i, v.tolist(), 1, "", 0, "") for i, v in enumerate(v for pair in pairs for v in pair)]
    found = embeddings.near_copies(spark.createDataFrame(rows, VECTORS), cell_rows=100).agg(F.sum("n_links")).first()[0]
    assert found >= 0.95 * len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert embeddings.near_copies(none).collect() == []
    assert negatives.hard_negatives(none, F.col("vec_id") % 2 == 0).collect() == []


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = [r for r in {r[:3].__repr__(): r for r in rows}.values() if r[0] is not None and r[2] is not None and r[1]
              and all(x is not None and math.isfinite(x) for x in r[1])]
    numbers = {r[0]: [math.floor(256 * x) for x in r[1]] for r in usable}
    labels, found = {r[0]: r[2] for r in usable}, set()
    for anchor in [i for i in numbers if i % every == 0]:
        scores = {i: sum(a * b for a, b in zip(numbers[anchor], v)) for i, v in numbers.items()
                  if i != anchor and len(v) == len(numbers[anchor])}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in best if labels[i] == labels[anchor]][:5]:
            top = scores[positive]
            fits = [i for i in best if labels[i] != labels[anchor] and 80 * top <= 100 * scores[i] <= 100 * top]
            found |= {(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("block", [8192, 50])
def test_hard_negatives_equal_all_pairs(spark, rows, block, monkeypatch):
    """Repeated rows count once; equal vectors tie; small blocks give the same result."""
    monkeypatch.setattr(negatives, "VECTOR_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    table = spark.createDataFrame(rows + rows[:30], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(row) for row in found} == expected_negatives(rows, 20)
    assert len(found) == len({tuple(row) for row in found}) > 100


def test_score_intervals_hold_and_rule_pairs_out():
    import pyarrow as pa

    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 64)).tolist()
    batch = pa.record_batch({"vec_id": range(400), "label": ["a"] * 400, "embedding": vectors})
    coded = pa.Table.from_batches(negatives.encode(iter([batch])))
    candidates = negatives.Candidates(coded)
    low, high = candidates.intervals(candidates.numbers)
    exact = candidates.numbers @ candidates.numbers.T
    assert ((low <= exact) & (exact <= high)).all()
    assert (high < np.sort(exact, axis=1)[:, [-6]]).mean() > 0.7

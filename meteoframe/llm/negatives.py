"""Hard negatives for contrastive training: other-label vectors that score close below a positive.

Scores are integer inner products of fixed-point vectors. Most pairs are ruled out without computing one: each vector is
rotated and stored as a few one-bit codes, each the signs of what the codes before leave over, along with its alignment
(the inner product of code and remainder) and the length of the last remainder. Anchors are rounded to a few bits, so
bit counts give their inner products with the codes and thereby an estimate of the score. By the Cauchy-Schwarz
inequality, the true score differs from it by at most the lengths of the remainders multiplied. Only candidates whose
interval reaches into the wanted range are scored, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.rotations import rotated
from meteoframe.llm.tables import stored
from meteoframe.llm.vectors import all_finite, by_length, matrix

#: One-bit codes for each vector; each leaves about 0.6 of the length that the one before left.
CODES = 4
#: Bits to which the components of rotated anchors are rounded.
ANCHOR_BITS = 6
#: Vectors, and anchors, that one task compares at once.
VECTOR_BLOCK = 8192
ANCHOR_BLOCK = 1024
ANCHORS_AT_ONCE = 64
SCALE = 256
SEED = 12

CODED = "vec_id long, label string, dims int, numbers binary, codes binary, alignments binary, rest double"
SCORED = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fixed-point numbers, one-bit codes, alignments and the length left over of each vector."""
    for batch in by_length(batches, "embedding"):
        numbers = np.floor(SCALE * matrix(batch.column("embedding")))
        rest = rotated(numbers, SEED)
        width = np.sqrt(rest.shape[1])
        codes, alignments = [], []
        for _ in range(CODES):
            positive = rest >= 0
            alignment = np.abs(rest).sum(axis=1) / width
            codes.append(np.packbits(positive, axis=1))
            alignments.append(alignment)
            rest = rest - np.where(positive, 1, -1) * (alignment / width)[:, None]
        columns = [numbers.astype("<i8"), np.concatenate(codes, axis=1), np.stack(alignments, axis=1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(np.full(len(batch), numbers.shape[1], np.int32)),
             *[pa.array([row.tobytes() for row in column], pa.binary()) for column in columns],
             pa.array(np.linalg.norm(rest, axis=1))],
            names=["vec_id", "label", "dims", "numbers", "codes", "alignments", "rest"],
        )


def as_matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class Candidates:
    """A block of coded vectors, and the intervals of their scores for some anchors."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist(), dtype=object)
        self.numbers = as_matrix(rows["numbers"], "<i8")
        self.codes = as_matrix(rows["codes"], "<u8").reshape(len(rows), CODES, -1)
        self.alignments, self.rest = as_matrix(rows["alignments"], "<f8"), rows["rest"].to_numpy()
        self.coded_length = np.sqrt((self.numbers.astype(np.float64) ** 2).sum(axis=1)) + self.rest

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of every candidate for each anchor."""
        turned = rotated(anchors, SEED)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << ANCHOR_BITS) - 1), 1e-9)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounding = np.linalg.norm(turned - low - step * levels, axis=1, keepdims=True)
        planes = [np.packbits((levels >> bit) & 1, axis=1).view("<u8") for bit in range(ANCHOR_BITS)]
        width, total = turned.shape[1], levels.sum(axis=1, keepdims=True)
        estimate = np.zeros((len(anchors), len(self.ids)))
        for k in range(CODES):
            shared = np.zeros(estimate.shape, np.int64)
            for bit, plane in enumerate(planes):
                for word in range(plane.shape[1]):
                    shared += np.bitwise_count(plane[:, word, None] & self.codes[:, k, word]).astype(np.int64) << bit
            ones = np.bitwise_count(self.codes[:, k]).sum(axis=1, dtype=np.int64)
            product = step * (2 * shared - total) + low * (2 * ones - width)
            estimate += product * (self.alignments[:, k] / np.sqrt(width))
        lengths = np.linalg.norm(turned, axis=1, keepdims=True)
        slack = lengths * self.rest + rounding * self.coded_length + 1e-9 * (1 + lengths * self.coded_length)
        return estimate - slack, estimate + slack

    def scores(self, anchors: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Exact scores of the pairs (anchor ``rows[i]``, candidate ``columns[i]``)."""
        parts = [
            np.einsum("ij,ij->i", anchors[rows[at : at + VECTOR_BLOCK]], self.numbers[columns[at : at + VECTOR_BLOCK]])
            for at in range(0, len(rows), VECTOR_BLOCK)
        ]
        return np.concatenate([np.zeros(0, np.int64), *parts])


def at_least(values: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted``-th largest value of each row; minus infinity if it has fewer."""
    if values.shape[1] < wanted:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -wanted, axis=1)[:, [-wanted]]


def best_rows(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of each row number's ``wanted`` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -scores, rows))
    ordered = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < wanted]


def best_positives(wanted: int, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
    """The ``wanted`` highest-scoring other vectors of this block for each anchor of the same label."""
    return _best(wanted, vectors, anchors, None)


def best_negatives(wanted: int, share: int, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
    """The ``wanted`` best other-label vectors of this block for each anchor and positive.

    They score at most as high as the positive and at least ``share`` percent of that.
    """
    return _best(wanted, vectors, anchors, share)


def _best(wanted: int, vectors: pa.Table, anchors: pa.Table, share: int | None) -> pa.Table:
    found = [pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})]
    candidates = Candidates(vectors) if len(vectors) and len(anchors) else None
    for start in range(0, len(anchors) if candidates else 0, ANCHORS_AT_ONCE):
        part = anchors.slice(start, ANCHORS_AT_ONCE)
        numbers, ids = as_matrix(part["numbers"], "<i8"), part["vec_id"].to_numpy()
        same = np.array(part["label"].to_pylist(), dtype=object)[:, None] == candidates.labels
        fits = ~same if share is not None else same & (ids[:, None] != candidates.ids)
        low, high = candidates.intervals(numbers)
        if share is None:
            ceiling, floor = np.full((len(part), 1), np.inf), np.full((len(part), 1), -np.inf)
        else:
            ceiling = part["positive_score"].to_numpy()[:, None]
            floor = ceiling * (share / 100)
        surely = np.where(fits & (low >= floor) & (high <= ceiling), low, -np.inf)
        rows, columns = np.nonzero(fits & (high >= np.maximum(floor, at_least(surely, wanted))) & (low <= ceiling))
        scores = candidates.scores(numbers, rows, columns)
        if share is not None:
            limit = part["positive_score"].to_numpy()[rows]
            inside = (share * limit <= 100 * scores) & (scores <= limit)
            rows, columns, scores = rows[inside], columns[inside], scores[inside]
        best = best_rows(rows, scores, candidates.ids[columns], wanted)
        rows, others = rows[best], pa.array(candidates.ids[columns[best]])
        known = {name: part[name].combine_chunks().take(pa.array(rows)) if share is not None else pa.nulls(len(rows), pa.int64())
                 for name in ("positive_id", "positive_score")}
        found.append(pa.table({"anchor_id": ids[rows], **known, "vec_id": others, "score": scores[best]}))
    return pa.concat_tables(found)


def in_blocks(vectors: DataFrame, anchors: DataFrame, keys: list[str], compare) -> DataFrame:
    """``compare`` applied to every block of vectors with every block of anchors that share ``keys``."""

    def blocks(table: DataFrame, size: int) -> DataFrame:
        return stored(table.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("blocks")), "vector-blocks")

    vector_blocks = blocks(vectors, VECTOR_BLOCK).withColumnRenamed("blocks", "vector_blocks")
    sizes = blocks(anchors, ANCHOR_BLOCK).withColumnRenamed("blocks", "anchor_blocks").join(vector_blocks, keys)

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    there = vectors.join(sizes, keys).withColumn("vector_block", F.expr("pmod(xxhash64(vec_id), vector_blocks)"))
    there = there.withColumn("anchor_block", every("anchor_blocks"))
    coming = anchors.join(sizes, keys).withColumn("anchor_block", F.expr("pmod(xxhash64(vec_id), anchor_blocks)"))
    coming = coming.withColumn("vector_block", every("vector_blocks"))
    coming = coming.toDF(*coming.columns)  # columns of its own, to tell the two sides apart
    keys = [*keys, "vector_block", "anchor_block"]
    return there.groupBy(*keys).cogroup(coming.groupBy(*keys)).applyInArrow(compare, SCORED)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """Ranked hard negatives for the rows of ``vectors`` that ``is_anchor``, a condition on ``vec_id``, selects.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are rounded down to multiples of 1/256, and a
    score is the integer inner product of what results. An anchor's positives are the ``positives`` highest-scoring
    other vectors of its label. For each of them, the result holds the ``negatives`` highest-scoring vectors of other
    labels that score at most as high as the positive and at least ``share`` percent of that; ties go to the smaller
    ``vec_id``, and where fewer fit, there are fewer. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null ``vec_id`` or label, and vectors that are null, empty or not finite, take no part. Of rows that
    share a ``vec_id`` the smallest by label and vector counts. Vectors of unequal lengths are not compared. Other
    columns don't matter.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite("embedding")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    one_each = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    coded = stored(one_each.mapInArrow(encode, CODED), "coded-vectors")
    anchors = coded.where(is_anchor)

    def ranked(found: DataFrame, keys: list[str], wanted: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    near = in_blocks(coded, anchors, ["dims", "label"], lambda there, here: best_positives(positives, there, here))
    near = ranked(near, ["anchor_id"], positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    pairs = stored(anchors.join(near, "vec_id"), "positives")
    far = in_blocks(coded, pairs, ["dims"], lambda there, here: best_negatives(negatives, share, there, here))
    return ranked(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )

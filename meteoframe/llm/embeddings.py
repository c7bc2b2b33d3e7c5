"""Near-copies among embeddings by cross-polytope hashing.

A vector is rotated at random; the axis to which it then lies closest, with its direction, is its hash. Close vectors
mostly share the closest axis, and almost always one of the few closest. So every vector lives in one cell, that of its
closest axis, and visits the cells of its next closest axes too (multiprobe). A visitor is compared with those who live
there. As a vector lives in one cell only, each of its neighbours is met, and counted, once.

Cells with too many inhabitants are divided by the hash of a further rotation. What is still crowded after the last one,
such as a large group of near-copies, is compared in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.components import connected_components
from meteoframe.llm.rotations import rotated
from meteoframe.llm.tables import corpus_table, stored
from meteoframe.llm.vectors import all_finite, by_length, matrix

#: Cells that a vector visits at each level. Of the pairs at a cosine of just 0.93, 99 % meet at the first level.
PROBES = 12
#: Rotations, each of which divides the crowded cells of the one before.
LEVELS = 4
#: Inhabitants of a cell that are compared at once.
CELL_ROWS = 2048
VISITOR_BLOCK = 1024
CELL = ["label", "dims", "cell"]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, also very long and very short ones."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def closest_axes(vectors: np.ndarray, level: int, probes: int) -> np.ndarray:
    """Numbers of the ``probes`` closest axes of each row after a rotation, closest first; the sign is part of it."""
    turned = rotated(vectors, level)
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
    return 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)


def with_probes(points: DataFrame, levels: int, probes: int) -> DataFrame:
    """Adds ``probes``, for each level the numbers of the closest axes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_length(batches, "embedding"):
            unit = unit_rows(matrix(batch.column("embedding")))
            found = np.stack([closest_axes(unit, level, probes) for level in range(levels)], axis=1).astype(np.int32)
            each = pa.ListArray.from_arrays(np.arange(0, found.size + 1, probes, dtype=np.int32), pa.array(found.ravel()))
            column = pa.ListArray.from_arrays(np.arange(0, len(each) + 1, levels, dtype=np.int32), each)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "probes"])

    schema = points.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return points.mapInArrow(encode, f"{schema},probes:array<array<int>>")


def links_in_cell(min_cosine: float, residents: pa.Table, visitors: pa.Table) -> pa.Table:
    """Counts every visitor's links to residents and says who hangs together.

    Returns ``node``, ``n_links`` and ``linked_to``: one linked node for each node with a link, chosen so that these
    links alone connect all who are connected within the cell.
    """
    homes, guests = residents["node"].to_numpy(), visitors["node"].to_numpy()
    copies = residents["copies"].to_numpy()
    there, coming = unit_rows(matrix(residents["embedding"])), unit_rows(matrix(visitors["embedding"]))
    group = np.arange(len(homes))
    counts, hosts = np.zeros(len(guests), np.int64), np.full(len(guests), -1)
    for start in range(0, len(guests) if len(homes) else 0, VISITOR_BLOCK):
        block = slice(start, start + VISITOR_BLOCK)
        linked = (coming[block] @ there.T >= min_cosine) & (guests[block, None] != homes)
        counts[block] = linked @ copies
        for row in np.flatnonzero(linked.any(axis=1)):
            groups = np.unique(group[linked[row]])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            hosts[start + row] = groups[0]
    met, joined = hosts >= 0, group != np.arange(len(homes))
    return pa.table({
        "node": np.concatenate([guests[met], homes[joined]]),
        "n_links": np.concatenate([counts[met], np.zeros(joined.sum(), np.int64)]),
        "linked_to": np.concatenate([homes[hosts[met]], homes[group[joined]]]),
    })


def cell_links(points: DataFrame, min_cosine: float, levels: int, probes: int, cell_rows: int) -> DataFrame:
    """``node``, ``n_links``, ``linked_to`` from every cell; ``points`` has ``node``, ``label``, ``copies``, ``embedding``."""
    points = stored(with_probes(points.withColumn("dims", F.size("embedding")), levels, probes), "embedding-probes")
    columns = ["node", "copies", "embedding", "label", "dims"]
    residents = points.select(*columns, "probes", F.array().cast("array<int>").alias("cell"))
    visitors = residents
    found = None
    for level in range(levels):
        axes = F.col("probes")[level]
        residents = residents.withColumn("cell", F.concat("cell", F.slice(axes, 1, 1)))
        visitors = visitors.withColumn("axis", F.explode(axes)).withColumn("cell", F.concat("cell", F.array("axis"))).drop("axis")
        sizes = stored(residents.groupBy(*CELL).agg(F.count("*").alias("size")), "embedding-cells")
        crowded = sizes.where(F.col("size") > cell_rows).select(*CELL)
        last = level == levels - 1 or crowded.isEmpty()
        blocks = F.ceil(F.col("size") / cell_rows).cast("int")
        ready = sizes.select(*CELL, blocks.alias("blocks")) if last else (
            sizes.where(F.col("size") <= cell_rows).select(*CELL, F.lit(1).alias("blocks")))
        own, every = F.expr("pmod(xxhash64(node), blocks)"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        there = residents.join(ready, CELL).select(*columns, "cell", own.alias("home_block"), every.alias("guest_block"))
        coming = visitors.join(ready, CELL).select(*columns, "cell", own.alias("guest_block"), every.alias("home_block"))
        keys = [*CELL, "home_block", "guest_block"]
        coming = coming.toDF(*coming.columns)  # columns of its own, to tell the two sides apart
        links = there.groupBy(*keys).cogroup(coming.groupBy(*keys)).applyInArrow(
            lambda here, there: links_in_cell(min_cosine, here, there), "node long, n_links long, linked_to long"
        )
        found = links if found is None else found.union(links)
        if last:
            return found
        residents, visitors = residents.join(crowded, CELL), visitors.join(crowded, CELL)
    return found


def near_copies(
    vectors: DataFrame, min_cosine: float = 0.93, levels: int = LEVELS, probes: int = PROBES, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Links and groups of near-copies among the embeddings of each label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Two vectors link if their labels are equal and their cosine
    is at least ``min_cosine``. Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable over links, itself included) and ``kept`` (true for one vector of each group).

    Equal vectors are compared once, however many rows share them. Links are verified, so none is wrong; the share of
    links found is about 99 % at the smallest cosine and nearer to 1 above it. Rows with a null label or ``vec_id``, and
    vectors that are null, empty, zero or not finite, link with nothing and are kept, as are vectors of unequal lengths
    towards each other. Rows that repeat a ``vec_id`` count as vectors of their own.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite("embedding")
    usable &= F.exists("embedding", lambda x: x != 0)
    whole = rows.where(usable)
    points = stored(
        whole.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "embeddings"
    )
    links = stored(cell_links(points, min_cosine, levels, probes, cell_rows), "embedding-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("linked_to").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    judged = (
        points.join(counts, "node", "left").join(groups, "node", "left")
        .select("label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        whole.join(judged, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-copies of every embedding."""
    return near_copies(corpus_table(spark, data_dir, "embeddings"))

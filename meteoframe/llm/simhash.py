"""Near-copies of documents by SimHash fingerprints.

A fingerprint condenses the word shingles of a text to 64 bits; texts with few different shingles get
fingerprints with few different bits. Candidate pairs come from pigeonring filtering: with the 64 bits cut
into a ring of segments and at most ``max_distance`` differing bits in all, some chain of consecutive
segments never has more than its proportional share of them, wherever the chain is cut short. The part of
the chain whose share is below one bit must be equal, which makes it a join key; the longer parts are
checked bit by bit before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.components import connected_components
from meteoframe.llm.tables import corpus_table, stored

BITS = 64
#: Shingles counted at once, which bounds the memory a very long text takes.
SHINGLE_BLOCK = 1 << 16
#: Fingerprints that share a key are compared pairwise up to this number; beyond it, through common neighbours.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text; 0 if it has no words.

    A-Z are lower-cased; words are separated by ASCII white space; a text with fewer words than a shingle
    counts as one shingle. A bit is set if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), SHINGLE_BLOCK):
        block = slice(at, at + SHINGLE_BLOCK)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[block], ends[block])], dtype="<u8")
        counts += _bit_counts(hashes)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def _bit_counts(values: np.ndarray) -> np.ndarray:
    """How many values have each bit set."""
    by_byte = values.view(np.uint8).reshape(-1, 8)
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ bits for k in range(8)])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a signed long) of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, bits long")


def ring_mask(start: int, length: int, segments: int) -> int:
    """The bits of ``length`` consecutive segments of the ring from ``start``, as a signed long."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    mask = 0
    for i in range(start, start + length):
        low, high = edges[i % segments], edges[i % segments + 1]
        mask |= (1 << high) - (1 << low)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, max_distance: int = 2, segments: int = 8) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints with at most ``max_distance`` (1 or 2) differing bits.

    ``prints`` has one row ``node``, ``bits`` for each distinct fingerprint. Every pair within the distance is
    either linked itself or connected through links of other such pairs.
    """
    free = max(k for k in range(1, segments + 1) if k * max_distance < segments)
    keys = F.array(*[
        F.struct(F.lit(s).alias("start"), F.col("bits").bitwiseAND(F.lit(ring_mask(s, free, segments))).alias("part"))
        for s in range(segments)
    ])
    keyed = prints.select("node", "bits", F.explode(keys).alias("key")).select("node", "bits", "key.*")
    sizes = keyed.groupBy("start", "part").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["start", "part"])

    differing = F.col("x.bits").bitwiseXOR(F.col("y.bits"))
    chain = F.lit(False)
    for s in range(segments):
        longer = [
            F.bit_count(differing.bitwiseAND(F.lit(ring_mask(s, k, segments)))) <= k * max_distance // segments
            for k in range(free + 1, segments)
        ]
        within: Column = F.col("x.start") == s
        for condition in longer:
            within &= condition
        chain |= within
    few = shared.where(F.col("size") <= CROWDED)
    pairs = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.start") == F.col("y.start")) & (F.col("x.part") == F.col("y.part"))
              & (F.col("x.node") < F.col("y.node")) & chain & (F.bit_count(differing) <= max_distance))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    return pairs.union(_links_through_neighbours(shared.where(F.col("size") > CROWDED).select("node", "bits").distinct()))


def _links_through_neighbours(prints: DataFrame) -> DataFrame:
    """Links fingerprints that have a common neighbour at one bit or less, so two bits or less apart.

    Exactly the pairs within two bits have one. At most 65 fingerprints share a neighbour, so the groups stay
    small however many near-copies there are.
    """
    near = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(ring_mask(i, 1, BITS))) for i in range(BITS)])
    groups = prints.select("node", F.explode(near).alias("near")).groupBy("near").agg(F.collect_list("node").alias("nodes"))
    return (
        groups.where(F.size("nodes") > 1)
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
        .where("a != b")
        .distinct()
    )


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest document reachable over links, itself included.

    Documents link if their fingerprints differ in at most ``max_distance`` bits. Equal fingerprints are
    compared once, however many documents share them. Texts without words have fingerprint 0 and link like
    any other. Rows with a repeated ``doc_id`` are kept; a null one never becomes a component's id unless it
    is alone.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = connected_components(fingerprint_links(distinct.where("node is not null"), max_distance))
    groups = distinct.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    groups = near_copy_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each group of near-copies.

    Rows without ``doc_id`` all stay, and rows with the same ``doc_id`` are treated alike.
    """
    groups = near_copy_groups(docs, shingle_words, max_distance)
    copies = stored(groups.where("component_id != doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)

"""Packing of token sequences into as few rows of a fixed length as possible.

Only the lengths matter, and there are no more different lengths than the capacity. So the packing is planned
on the histogram of lengths, which stays as small for any corpus, and Spark gives each piece its place.

The plan comes from bin completion: take the longest piece left, enumerate the undominated ways to fill the
space beside it, and search over them by branch and bound. The first branch is always the best fit, which gives
the first solution; branches whose waste already rules out a better one are cut off.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from operator import ge

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored
from meteoframe.llm.tokens import tokenizer_path, word_encoder

CAPACITY = 2048
END_ID = 0
#: Steps of the search for a filling, and of the search over fillings once a first solution is known.
FILLING_STEPS = 300
SEARCH_STEPS = 2000
#: Pieces of one length that are ranked together, on average.
SLOT_ROWS = 1000
#: Ways to fill a bin that are tried at most.
BRANCHES = 4


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document with the end id, cut only where they exceed ``capacity``.

    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, and ``ids`` as
    little-endian 32-bit integers. A null text counts as empty and gives one piece with the end id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, width = word_encoder(tokenizer), END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            docs_, numbers, parts = [], [], []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids += end
                for number, at in enumerate(range(0, len(ids), width)):
                    docs_.append(doc), numbers.append(number), parts.append(ids[at : at + width])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs_, pa.int64()), pa.array(numbers, pa.int32()),
                    pa.array([n * capacity for n in numbers], pa.int64()),
                    pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def lower_bound(counts: np.ndarray) -> int:
    """Bins that any packing needs, from pieces over half the capacity and the space that they leave.

    ``counts[n]`` is the number of pieces of length n; the capacity is the last index.
    """
    capacity = len(counts) - 1
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    small = np.arange(half + 1)  # pieces shorter than this are left out of account
    alone = number[-1] - number[capacity - small]
    paired, paired_total = number[capacity - small] - number[half], total[capacity - small] - total[half]
    rest = total[half] - np.where(small > 0, total[small - 1], 0) - (paired * capacity - paired_total)
    return int(np.max(alone + paired + np.maximum(0, -(-rest // capacity))))


def fillings(counts: np.ndarray, lengths: list[int], room: int) -> list[Counter]:
    """The best undominated ways to fill ``room`` with pieces that are left, least waste first.

    Longer pieces are tried first, as many of a length as fit, as short ones are easier to place later. The first
    filling found this way is always completed, however many pieces it takes. One filling dominates another of as many
    pieces if none of its pieces is shorter.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    steps, least = 0, room + 1
    # Space left, lengths still allowed, how many pieces of the last of them at most, and the pieces chosen.
    stack: list[tuple[int, int, int, tuple[int, ...]]] = [(room, len(lengths), room, ())]
    while stack and (not found or steps < FILLING_STEPS and len(found) < 4 * BRANCHES):
        steps += 1
        left, below, most, chosen = stack.pop()
        top = min(below, bisect_right(lengths, left))
        if not top:
            if left <= least or len(found) < BRANCHES:
                found.append((left, chosen))
                least = min(least, left)
            continue
        length = lengths[top - 1]
        copies = min(int(counts[length]), left // length, most if top == below else left)
        if top > 1:
            fewer = (top, copies - 1) if copies > 1 else (top - 1, left)
            stack.append((left, *fewer, chosen))
        stack.append((left - copies * length, top - 1, left, chosen + (length,) * copies))
    found.sort(key=lambda f: (f[0], len(f[1])))
    kept: list[tuple[int, ...]] = []
    for _, filling in found:
        if not any(len(k) == len(filling) and all(map(ge, k, filling)) for k in kept):
            kept.append(filling)
    return [Counter(f) for f in kept[:BRANCHES]]


def plan(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Fillings that use up all pieces: how many bins are filled alike, and their pieces by length."""
    target, best, best_bins, steps = lower_bound(counts), [], None, 0
    counts = counts.copy()
    path: list[tuple[int, Counter]] = []

    def branches() -> Iterator[Counter]:
        lengths = np.flatnonzero(counts).tolist()
        longest = lengths[-1]
        counts[longest] -= 1
        options = fillings(counts, lengths if counts[longest] else lengths[:-1], len(counts) - 1 - longest)
        counts[longest] += 1
        return iter([option + Counter({longest: 1}) for option in options])

    def bins() -> int:
        return sum(times for times, _ in path)

    open_: list[Iterator[Counter]] = [branches()] if counts.any() else []
    while open_:
        option = next(open_[-1], None) if best_bins is None or steps < SEARCH_STEPS else None
        if option is None:
            open_.pop()
            if path:
                times, undone = path.pop()
                for length, n in undone.items():
                    counts[length] += n * times
            continue
        steps += best_bins is not None
        times = min(int(counts[length]) // n for length, n in option.items())
        for length, n in option.items():
            counts[length] -= n * times
        path.append((times, option))
        if not counts.any():
            if best_bins is None or bins() < best_bins:
                best, best_bins = [(t, dict(o)) for t, o in path], bins()
            if best_bins <= target:
                break
            open_.append(iter(()))
        elif best_bins is not None and bins() + lower_bound(counts) >= best_bins:
            open_.append(iter(()))
        else:
            open_.append(branches())
    return best


def places(filled: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank among pieces of that length.

    From rank ``first`` on, ``copies`` pieces in a row share a sequence, the next ones go to the next, beginning with
    ``sequence`` and at ``offset``.
    """
    rows, sequence, ranks = [], 0, Counter()
    for times, filling in filled:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += copies * times
            offset += copies * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64")


def pack(table: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``table`` with ``sequence_id`` and ``offset``: a place for each row's ``length`` tokens, without gaps from 0.

    ``length`` must be from 1 to ``capacity``; ``doc_id`` and ``piece`` order rows of equal length. Read twice, so it
    should be stored. An empty table stays empty.
    """
    columns, counts = table.columns, np.zeros(capacity + 1, dtype=np.int64)
    for length, n in table.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    layout = places(plan(counts))
    starts = {length: group.reset_index(drop=True) for length, group in layout.groupby("length")}

    # Ranks among pieces of one length, counted in slots so that a very common length is spread out.
    slots = 1 + int(counts.max()) // SLOT_ROWS
    slotted = table.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slotted.groupBy("length", "slot").count().select(
        "length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank_before")
    )
    within = Window.partitionBy("length", "slot").orderBy("doc_id", "piece")
    ranked = slotted.withColumn("rank", F.row_number().over(within)).join(sizes, ["length", "slot"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("rank_before") - 1).select(*columns, "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pd.DataFrame({"length": batch.column("length").to_numpy(), "rank": batch.column("rank").to_numpy()})
            sequence, offset = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
            for length, rows in found.groupby("length").indices.items():
                at, rank = starts[length], found["rank"].to_numpy()[rows]
                k = np.searchsorted(at["first"].to_numpy(), rank, side="right") - 1
                first, copies, sequences, offsets = (at[c].to_numpy()[k] for c in ("first", "copies", "sequence", "offset"))
                sequence[rows] = sequences + (rank - first) // copies
                offset[rows] = offsets + (rank - first) % copies * length
            kept = [batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in table.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document."""
    cut = pieces(corpus_table(spark, data_dir, "documents"), tokenizer_path(tokenizer))
    digest = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(digest, "packing-pieces"))


def pack_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The token ids of all documents with their places."""
    return pack(stored(pieces(docs, tokenizer_path(tokenizer)), "packing-pieces"))

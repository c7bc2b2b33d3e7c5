"""Ranked lexical search over all documents with exact integer scores.

Documents are read once for the terms that the queries use. Then they are dealt into shards of a bounded size, and each
shard answers every query for its own documents with NRA (no random access): every term has a list of its documents,
highest contribution first, and the lists are read from the top, always as far down as a common contribution level.
What is read of a document is the lower end of its score interval; the upper end adds, for each list in which it hasn't
turned up, the next contribution there. Reading goes on until the best documents are known, ties included, and the
two ends of their scores meet. The best of all shards then make up the ranking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored

#: Up to so many different query terms go to every task as one set; beyond, documents and queries meet by a join.
SHIPPED_TERMS = 500_000
#: Documents of a shard, and queries that it answers in one task.
SHARD_DOCS = 8192
SHARD_QUERIES = 1024
#: Each level of reading lies at this share of the one before.
LEVEL_STEP = 0.5

#: ASCII letters and digits, lower-cased, and all other characters beyond ASCII stay; the rest separates terms.
TERM_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def with_terms(texts: DataFrame, wanted: set[bytes] | None = None) -> DataFrame:
    """``id``, ``n`` (all terms with repeats), ``terms`` and ``counts`` of each text; only ``wanted`` terms if given."""
    shipped = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, counts = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                counts.append(Counter(terms if shipped is None else filter(shipped.value.__contains__, terms)))
            ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            names = pa.array([term for found in counts for term in found], pa.binary()).cast(pa.string())
            times = pa.array([times for found in counts for times in found.values()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, names), pa.ListArray.from_arrays(ends, times)],
                names=["id", "n", "terms", "counts"],
            )

    return texts.mapInArrow(count, "id long, n long, terms array<string>, counts array<long>")


def best_by_nra(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` best of the documents 0 to ``n_docs`` - 1 and their scores, ties to the smaller number.

    Each list holds documents and their contributions to the score, highest first. Only documents with a score above
    zero are returned, in no particular order.
    """
    read = np.zeros(len(lists), np.int64)
    seen = np.zeros((len(lists), n_docs), bool)
    lower, possible = np.zeros(n_docs, np.int64), np.ones(n_docs, bool)
    level = max((int(worth[0]) for _, worth in lists if len(worth)), default=0)
    while True:
        level = int(level * LEVEL_STEP)
        following = np.zeros(len(lists), np.int64)
        for k, (docs, worth) in enumerate(lists):
            end = len(worth) - np.searchsorted(worth[::-1], level)
            part = slice(read[k], max(end, read[k]))
            here = possible[docs[part]]
            lower[docs[part][here]] += worth[part][here]
            seen[k, docs[part][here]] = True
            read[k] = part.stop
            following[k] = worth[part.stop] if part.stop < len(worth) else 0
        left = np.flatnonzero(possible)
        upper = lower[left] + following @ ~seen[:, left]
        if len(left) > wanted:
            bar = np.partition(lower[left], -wanted)[-wanted]
            possible[left[upper < bar]] = False
            left, upper = left[upper >= bar], upper[upper >= bar]
        if (upper == lower[left]).all():
            break
    left = left[lower[left] > 0]
    best = left[np.lexsort((left, -lower[left]))][:wanted]
    return best, lower[best]


def shard_answers(wanted: int, docs: pa.Table, queries: pa.Table) -> pa.Table:
    """The ``wanted`` best documents of a shard for each query."""
    docs = docs.sort_by("id")
    ids, sizes = docs["id"].to_numpy(), docs["terms"].combine_chunks().value_lengths().to_numpy()
    doc = np.repeat(np.arange(len(ids)), sizes)
    term = docs["terms"].combine_chunks().flatten().dictionary_encode()
    impact = docs["impacts"].combine_chunks().flatten().to_numpy()
    order = np.lexsort((-impact, term.indices.to_numpy()))
    doc, impact = doc[order], impact[order]
    starts = np.searchsorted(term.indices.to_numpy()[order], np.arange(len(term.dictionary) + 1))
    place = {name: k for k, name in enumerate(term.dictionary.to_pylist())}
    found = [(np.zeros(0, np.int64),) * 3]
    for query in queries.to_pylist():
        known = [(slice(starts[place[name]], starts[place[name] + 1]), weight)
                 for name, weight in zip(query["terms"], query["weights"]) if name in place]
        best, scores = best_by_nra([(doc[part], weight * impact[part]) for part, weight in known], len(ids), wanted)
        found.append((np.full(len(best), query["id"]), ids[best], scores))
    return pa.table(dict(zip(("item_id", "doc_id", "score"), map(np.concatenate, zip(*found)))))


def ranked_documents(docs: DataFrame, queries: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` highest-scoring documents for each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. The score sums, over a query's terms
    with repeats, the term's weight (the rarer, the higher) times a share that grows with its occurrences in the
    document and falls with the document's length. All but the logarithm in the weight is integer arithmetic, so scores
    don't depend on the order of work. Equal scores rank by ``doc_id``; documents with a score of 0 are left out.

    Null and empty texts have no terms. Documents with a null ``doc_id`` count in the statistics but can't be found. A
    repeated document row is found as often as it is there. Query rows that share an ``item_id`` make one query, and
    exact repeats of a row count once; a null ``item_id`` asks nothing.
    """
    asked = queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    asked = with_terms(asked).select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    asked = stored(asked.groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")), "query-terms")
    vocabulary = asked.select("term").distinct()
    few = vocabulary.count() <= SHIPPED_TERMS
    shipped = {row["term"].encode() for row in vocabulary.toLocalIterator()} if few else None
    read = stored(with_terms(docs.select(F.col("doc_id").cast("long"), "text"), shipped), "document-terms")

    found = read.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    total = read.where("n > 0").agg(F.count("*").alias("n_docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_terms")).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighed = asked.join(found, "term").select("id", "term", (F.col("times") * weight).alias("weight")).where("weight > 0")
    weighed = stored(weighed, "query-weights")
    asked = weighed.groupBy("id").agg(F.collect_list(F.struct("term", "weight")).alias("t"))
    asked = asked.select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))

    if not few:
        read = _with_terms_of(read, vocabulary)
    length = F.expr(f"25 + (75 * n * {total.n_docs}L) div {max(total.n_terms, 1)}L")
    impacts = F.transform("counts", lambda times: F.call_function("div", times * 1_000_000_000, times * 1000 + F.col("m") * 8))
    there = read.where("id is not null and size(terms) > 0").withColumn("m", length).select("id", "terms", impacts.alias("impacts"))

    shards, parts = -(-max(total.n_docs, 1) // SHARD_DOCS), -(-max(asked.count(), 1) // SHARD_QUERIES)
    there = there.withColumn("shard", F.expr(f"pmod(xxhash64(id), {shards})"))
    there = there.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", F.expr(f"cast(pmod(xxhash64(id), {parts}) as int)"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    answers = there.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(
        lambda docs, queries: shard_answers(wanted, docs, queries), "item_id long, doc_id long, score long"
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _with_terms_of(read: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``read`` with only the terms of ``vocabulary``, found by a join."""
    rows = read.withColumn("row", F.monotonically_increasing_id())
    each = rows.select("row", "id", "n", F.explode(F.arrays_zip("terms", "counts")).alias("t")).withColumn("term", F.col("t.terms"))
    kept = each.join(vocabulary, "term").groupBy("row", "id", "n").agg(F.collect_list("t").alias("t"))
    return kept.select("id", "n", F.col("t.terms").alias("terms"), F.col("t.counts").alias("counts"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))

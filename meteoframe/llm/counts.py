"""Exact token counts of a corpus for every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored
from meteoframe.llm.tokens import tokenizer_path, word_encoder

#: Lengths are summed in blocks of this width first, so that no task sees more than this many rows.
BLOCK = 4096


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` of every document; a null or empty text has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            lengths = [len(ids) // 4 for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return docs.select("text").mapInArrow(encode, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents by encoded length, with the answers for a context limit of that length.

    One row for each length that occurs: ``n_tokens``, ``n_docs``; ``docs_longer`` and ``tokens_longer`` of the
    documents beyond it; ``tokens_within``, what is left of the corpus if each document is cut at this length;
    and ``quantile``, the share of documents that fit. Between two rows nothing changes but the cut of the
    longer documents, so ``tokens_within`` of any limit L follows from the next row above it: subtract
    ``(n_tokens - L) * (docs_longer + n_docs)``. An empty table gives no rows.
    """
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "length-histogram")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.expr("n_docs * n_tokens"))
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    all_docs = counts.agg(F.sum("n_docs").alias("all_docs"), F.sum("tokens").alias("all_tokens"))
    return (
        counts.join(blocks, "block")
        .withColumn("docs_longer", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .join(F.broadcast(all_docs))  # one row
        .select(
            "n_tokens", "n_docs", "docs_longer", "tokens_longer",
            F.expr("all_tokens - tokens_longer + docs_longer * n_tokens").alias("tokens_within"),
            F.expr("(all_docs - docs_longer) / all_docs").alias("quantile"),
        )
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The length histogram of all documents under the word tokenizer."""
    return length_histogram(token_lengths(corpus_table(spark, data_dir, "documents"), tokenizer_path(tokenizer)))

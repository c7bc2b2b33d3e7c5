"""From raw documents to packed token sequences, stage by stage.

Each stage takes the documents that the one before kept, with the same columns, and its result is written before the
next one reads it, so a lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import contamination, lines, packing, quality, simhash
from meteoframe.llm.tables import corpus_table, stored, where_computed


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the weighed votes of the quality rules call good."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that an earlier document has; documents of which nothing is left go."""
    something_left = (F.col("dropped_lines") == 0) | (F.btrim("text", F.lit(lines.WHITE_SPACE)) != "")
    left = where_computed(lines.drop_repeated_lines(docs), something_left)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with SimHash fingerprints at most two bits apart."""
    return simhash.drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also an edited one."""
    return contamination.drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each with its place in a sequence."""
    return packing.pack_tokens(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs

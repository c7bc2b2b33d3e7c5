"""Language of a text by a string kernel.

Two texts are as alike as the sets of character n-grams that occur in them (all orders up to ``ORDERS``):
k(x, z) = shared / sqrt(size of x * size of z). The Nyström method expresses the kernel by a few landmark texts,
and one ridge regression for each language against the rest is solved in that space. As the kernel is a product of
presence vectors, the landmarks and solutions fold into one weight for each n-gram and language, and a batch
of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table

ORDERS = 3
#: n-grams are told apart by this many buckets.
BUCKETS = 1 << 16
#: Labelled texts of each language that the classifier is fitted on, at most.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
UNKNOWN = "und"
#: Characters looked at together; n-grams across the seam are kept.
BLOCK = 1 << 20


def present_ngrams(text: str) -> np.ndarray:
    """The buckets of all character n-grams in the lower-cased text, each once, ascending."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    seen = np.zeros(BUCKETS, dtype=bool)
    for at in range(0, len(points), BLOCK):
        block = points[at : at + BLOCK + ORDERS - 1]
        code = np.zeros(len(block), dtype=np.uint32)
        for order in range(ORDERS):
            # Multiplicative hashing in 32 bits; the top bits are the best mixed ones.
            code = (code[: len(block) - order] + block[order:] + np.uint32(order + 1)) * np.uint32(2654435761)
            seen[code >> np.uint32(16)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class LanguageModel:
    """``weights`` has a row for each bucket of n-grams and a column for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """A row of ridge outputs for each text: near 1 for its language, near 0 for others."""
        found = [present_ngrams(text) for text in texts]
        sizes = np.array([len(f) for f in found])
        # The product of the texts' presence matrix and the weights, without its zeros.
        rows = np.add.reduceat(self.weights[np.concatenate(found)], np.cumsum(sizes) - sizes, axis=0)
        return rows / np.sqrt(sizes)[:, None] + self.bias


def fit(samples: list[tuple[str, np.ndarray]]) -> LanguageModel:
    """Fits the model to labelled sets of n-grams; landmarks are taken evenly from the samples in their order."""
    languages = sorted({language for language, _ in samples})
    present = np.zeros((len(samples), BUCKETS), dtype=np.float32)
    for row, (_, ngrams) in zip(present, samples):
        row[ngrams] = 1 / np.sqrt(max(1, len(ngrams)))
    landmarks = present[np.unique(np.linspace(0, len(samples) - 1, min(LANDMARKS, len(samples))).astype(int))]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    held = values > 1e-6 * values[-1]
    to_features = vectors[:, held] / np.sqrt(values[held])
    features = (present @ landmarks.T) @ to_features
    targets = np.array([[language == own for language in languages] for own, _ in samples], dtype=np.float64)
    # Languages weigh alike, however many samples they have.
    weight = (1 / targets.sum(axis=0))[targets.argmax(axis=1)]
    weight /= weight.sum()
    middle, bias = weight @ features, weight @ targets
    centred = features - middle
    solved = np.linalg.solve(
        centred.T @ (weight[:, None] * centred) + RIDGE * np.eye(centred.shape[1]) * np.trace(centred.T @ (weight[:, None] * centred)) / centred.shape[1],
        centred.T @ (weight[:, None] * (targets - bias)),
    )
    return LanguageModel(languages, (landmarks.T @ (to_features @ solved)).astype(np.float32), bias - middle @ solved)


def training_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, np.ndarray]]:
    """About ``per_language`` random texts of each language, as sets of n-grams, in an order of chance.

    ``labelled`` has ``text`` and ``lang``. Texts are drawn by their hash, so copies count once and the sample doesn't
    depend on how the table is partitioned.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return []
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [present_ngrams(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["draw", "lang", "ngrams"])

    drawn = usable.select((F.xxhash64("text", F.lit(1))).alias("draw"), "lang", "text", draw.alias("chance")).where(
        F.col("chance") < shares[F.col("lang")]
    )
    rows = drawn.select("draw", "lang", "text").mapInArrow(ngrams, "draw long, lang string, ngrams array<int>").collect()
    return [(lang, np.array(found)) for (_, lang), found in sorted({(r["draw"], r["lang"]): r["ngrams"] for r in rows}.items())]


def has_letter(text: Column) -> Column:
    """False for null."""
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from 0 to 1.

    Texts that are null or have no letter, and all texts without a model, are ``und`` with score 0. Other columns
    are passed on, but not looked at.
    """
    columns = [name for name in docs.columns if name not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            usable = np.flatnonzero(batch.column(len(columns)).to_numpy(zero_copy_only=False))
            names, scores = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if model and len(usable):
                found = model.scores(batch.column(place).take(pa.array(usable)).to_pylist())
                names[usable] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                scores[usable] = found.max(axis=1).clip(0, 1)
            kept = [batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)], names=[*columns, "lang_pred", "score"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{name}` {kinds[name]}" for name in columns] + ["lang_pred string, score double"])
    return docs.select(*columns, has_letter(F.col("text")).alias("has_letter")).mapInArrow(predict, schema)


def held_out() -> Column:
    """One document in four, by the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has seen no held-out one."""
    docs = corpus_table(spark, data_dir, "documents")
    samples = training_sample(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), fit(samples) if samples else None)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

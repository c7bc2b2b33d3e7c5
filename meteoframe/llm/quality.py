"""Document quality by weak supervision: simple rules vote, and their votes are weighed by estimated accuracy.

Each rule calls a text good or bad or abstains. Expectation-maximisation over the votes of the whole corpus
estimates how often each rule is right, without any labels; a document is kept if, given its votes and
those accuracies, it is more likely good than bad. Everything per document is a Spark expression over
columns of its own row, so no text is shuffled.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored, where_computed

BLANKS = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
MIN_WORDS = 50
#: A text fails outright if over this percentage of its words lie in repeated windows.
MAX_REPEATED_PERCENT = 50
#: What a rule's accuracy may be: better than chance, so that good and bad can't swap, and never certain.
ACCURACY_RANGE = (0.55, 0.99)
EM_STEPS = 100

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_mark_runs", "n_capitals"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct column ``doc``, beside the columns of ``MEASURES``.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words that lie in a window of three
    words found twice or more in the text; ``n_dup_lines`` the lines with a word that equal an earlier line;
    ``n_marks`` the characters that are neither letters, digits nor white space, ``n_mark_runs`` the pairs of
    such, and ``n_capitals`` the pairs of capitals. A null text counts as empty.
    """
    split = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc", "text",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
    )
    hashed = split.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[^\\p{L}\\p{N}\\s]")).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit("[^\\p{L}\\p{N}\\s]{2}")).cast("long").alias("n_mark_runs"),
        F.regexp_count("text", F.lit("\\p{Lu}{2}")).cast("long").alias("n_capitals"),
        F.sort_array(
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
                lambda word, i: F.struct(
                    F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")
                ),
            )
        ).alias("windows"),
    )
    same = lambda window, k: F.get("windows", k)["hash"] == window["hash"]
    repeated = F.filter(
        "windows",
        lambda w, k: F.when(k > 0, same(w, k - 1)).otherwise(False) | F.coalesce(same(w, k + 1), F.lit(False)),
    )
    places = hashed.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last")
        ),
        lambda done: done["words"].cast("long"),
    )
    return places.withColumn("n_repeat_words", covered).select("doc", *MEASURES)


def fails_outright() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Votes over the measures: 1 for good, -1 for bad, 0 for no opinion.

    Most rules know one kind of damage and have no opinion on texts without it.
    """

    def vote(bad: Column, good: Column | None = None) -> Column:
        votes = F.when(bad, -1)
        return (votes if good is None else votes.when(good, 1)).otherwise(0)

    per = lambda name, whole: F.col(name) / F.greatest(F.col(whole), F.lit(1))
    return {
        "marks": vote(per("n_marks", "word_chars") > 0.08, per("n_marks", "word_chars") <= 0.06),
        "mark_runs": vote(per("n_mark_runs", "n_words") > 0.2),
        "symbols": vote(per("n_symbols", "n_words") > 0.1),
        "capitals": vote(per("n_capitals", "n_words") > 0.5),
        "word_length": vote(~per("word_chars", "n_words").between(3, 12)),
        "repeated_lines": vote(per("n_dup_lines", "n_lines") > 0.3),
        "repeated_words": vote(per("n_repeat_words", "n_words") > 0.2),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[float]]:
    """The share of good documents and each rule's accuracy, by expectation-maximisation.

    ``patterns`` has each combination of votes once, with its number of documents. Accuracies start at 0.8.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    share, accuracies = 0.8, [0.8] * n_rules
    for _ in range(EM_STEPS if total else 0):
        good = [posterior(votes, share, accuracies) for votes, _ in patterns]
        share = min(0.99, max(0.01, sum(g * n for g, (_, n) in zip(good, patterns)) / total))
        for j in range(n_rules):
            cast = sum(n for votes, n in patterns if votes[j])
            right = sum(n * (g if votes[j] > 0 else 1 - g) for g, (votes, n) in zip(good, patterns) if votes[j])
            accuracies[j] = min(ACCURACY_RANGE[1], max(ACCURACY_RANGE[0], right / cast if cast else 0.8))
    return share, accuracies


def posterior(votes: tuple[int, ...], share: float, accuracies: list[float]) -> float:
    """Probability that a document with these votes is good."""
    return 1 / (1 + exp(-log(share / (1 - share)) - sum(v * log(a / (1 - a)) for v, a in zip(votes, accuracies))))


def judge(measured: DataFrame) -> DataFrame:
    """The result of ``measure`` with ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    The votes of all documents are counted by combination, of which there are at most three to the power of
    the number of rules; only these counts reach the driver. An empty table gives an empty result.
    """
    votes = rules()
    counts = measured.select([v.alias(name) for name, v in votes.items()]).groupBy(*votes).count()
    share, accuracies = estimate_accuracies([(tuple(row[:-1]), row[-1]) for row in sorted(counts.collect())])
    odds = F.lit(log(share / (1 - share)))
    for vote, accuracy in zip(votes.values(), accuracies):
        odds += vote * F.lit(log(accuracy / (1 - accuracy)))
    return (
        measured.withColumn("base_failed", fails_outright())
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = measure(corpus_table(spark, data_dir, "documents")).select("doc.doc_id", *MEASURES)
    return judge(stored(measured, "quality-measures")).select("doc_id", *MEASURES[:5], "base_failed", "quality", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, unchanged. They are measured twice, which is cheaper than storing their texts."""
    return where_computed(judge(measure(docs)), F.col("kept")).select("doc.*")

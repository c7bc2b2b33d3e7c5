"""Removal of lines that the corpus has already, exactly or with a few characters changed.

Lines within ``max_edits`` edits of each other are found by a segment-partition join. Cut into ``max_edits + 1``
segments, a line must have at least one segment unchanged in any line that near, at one of a few places that the
two lengths allow. So each line puts its segments in an index, probes it with its own substrings at those places for
each length that its partner can have, and the pairs that meet are verified by edit distance, computed on a band
of the matrix whose columns are held as bits. All of it is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored, where_computed

MAX_EDITS = 2
#: Shorter lines are compared for equality only: two edits would make another line of them.
MIN_CHARS = 20


#: Letters whose numbers in two lines are compared before the lines themselves.
LETTERS = "etaoinsrhldu"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def has_text(line: Column) -> Column:
    """Whether a line has anything but ASCII white space."""
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``hash`` of each line with anything but white space."""
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    return lines.where(has_text(F.col("line"))).withColumn("hash", F.xxhash64("line"))


def _segment(length: Column, number: int, count: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment; the last ones are longer by one if the line can't be cut evenly."""
    base, longer = F.floor(length / count).cast("int"), (length % count).cast("int")
    first_longer = F.lit(count) - longer
    start = base * number + F.greatest(F.lit(number) - first_longer, F.lit(0)) + 1
    return start, base + F.when(F.lit(number) >= first_longer, 1).otherwise(0)


def index_keys(line: Column, length: Column, max_edits: int) -> list[Column]:
    """A key for each segment of a line, made of the line's length, the segment's number and its text."""
    keys = []
    for number in range(max_edits + 1):
        start, size = _segment(length, number, max_edits + 1)
        keys.append(F.xxhash64(length, F.lit(number), F.substr(line, start, size)))
    return keys


def probe_keys(line: Column, length: Column, max_edits: int, shorter: int) -> list[Column]:
    """The keys under which a line finds all lines near it that are ``shorter`` by so many characters.

    Before segment i (from 0) lie at most i edits if the earlier segments are all changed, and after it at most as
    many as there are segments left; both limit how far its text can have moved.
    """
    keys, other = [], length - shorter
    for number in range(max_edits + 1):
        start, size = _segment(other, number, max_edits + 1)
        left = max_edits - number
        for shift in range(max(-number, shorter - left), min(number, shorter + left) + 1):
            keys.append(F.xxhash64(other, F.lit(number), F.substr(line, start + shift, size)))
    return keys


def band_matches(longer: Column, shorter: Column, max_edits: int) -> Column:
    """For each character of ``shorter``, a bit for each of the places near it where ``longer`` has the same one."""

    def near(char: Column, at: Column) -> Column:
        bits = F.lit(0)
        for k in range(2 * max_edits + 1):
            bits += F.when(F.get(longer, at + (k - max_edits)) == char, 1 << k).otherwise(0)
        return bits

    return F.transform(shorter, near)


def edit_distance(matches: Column, difference: Column, max_edits: int) -> Column:
    """Edit distance from ``band_matches`` of two lines whose lengths differ by ``difference``; exact up to ``max_edits``, else more than it.

    A column of the distance matrix is held as the bits where it rises (``up``) and falls (``down``) from one row to the
    next, for the rows of the band only. The band moves down a row with each character, and the distance is followed
    along the diagonal that ends in the last cell.
    """
    mask = (1 << (2 * max_edits + 2)) - 1
    start = F.struct(
        F.lit(mask & ~((1 << max_edits) - 1)).alias("up"), F.lit(0).alias("down"), difference.cast("int").alias("distance")
    )
    end_bit = F.pow(F.lit(2), difference + max_edits).cast("int")
    inverse = lambda bits: bits.bitwiseXOR(F.lit(mask))

    def step(state: Column, match: Column) -> Column:
        up, down = state["up"], state["down"]
        equal = (match.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(match).bitwiseOR(down).bitwiseAND(F.lit(mask))
        return F.struct(up.alias("up"), down.alias("down"), equal.alias("equal"), state["distance"].alias("distance"))

    def column(state: Column, match: Column) -> Column:
        # A one-element array gives the value of ``equal`` a name, so that it is computed once.
        return F.get(F.transform(F.array(step(state, match)), following), 0)

    def following(s: Column) -> Column:
        rises = s["down"].bitwiseOR(inverse(s["equal"].bitwiseOR(s["up"])))
        falls = s["equal"].bitwiseAND(s["up"])
        moved = F.shiftright(s["equal"], 1)
        return F.struct(
            falls.bitwiseOR(inverse(moved.bitwiseOR(rises))).alias("up"),
            moved.bitwiseAND(rises).alias("down"),
            (s["distance"] + F.when(s["equal"].bitwiseAND(end_bit) == 0, 1).otherwise(0)).alias("distance"),
        )

    return F.aggregate(matches, start, column, lambda s: s["distance"])


def letter_counts(line: Column) -> Column:
    """How often each of ``LETTERS`` occurs, modulo four, in two bits each.

    The bits are Gray codes: neighbouring counts differ in one. So an edit, which takes one letter and puts in another at
    most, changes two bits at most.
    """
    packed = F.lit(0)
    for place, letter in enumerate(LETTERS):
        count = (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))).bitwiseAND(F.lit(3))
        packed += F.shiftleft(count.bitwiseXOR(F.shiftright(count, 1)), 2 * place)
    return packed


def first_places(lines: DataFrame) -> DataFrame:
    """``hash``, ``first_doc`` (the smallest ``doc_id`` with the line) and ``n`` (its number of places) of each line."""
    return lines.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))


def near_copies(lines: DataFrame, first: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``hash`` of each line that is within ``max_edits`` edits of another line that the corpus has earlier.

    ``lines`` is the result of ``corpus_lines``, ``first`` that of ``first_places``. Of two lines the one with the smaller
    first ``doc_id`` is the earlier; within one document, the one with the smaller hash. Lines are told apart by a 64-bit hash.
    """
    long_lines = lines.where(F.char_length("line") >= min_chars).withColumn("letters", letter_counts(F.col("line")))
    # Used three times with the same columns, so that Spark shuffles the texts once.
    distinct = long_lines.groupBy("hash", "letters").agg(F.first("line").alias("line"))
    length = F.char_length("line")
    index = distinct.select("hash", "letters", F.explode(F.array(*index_keys(F.col("line"), length, max_edits))).alias("key"))
    probes = [probe_keys(F.col("line"), length, max_edits, shorter) for shorter in range(max_edits + 1)]
    names = [F.col("hash").alias("other"), F.col("letters").alias("other_letters")]
    # Lines of equal length would find each other twice; a bit above the letters' tells which probes are for these.
    equal_length = 1 << 2 * len(LETTERS)
    probe = distinct.select(*names, F.posexplode(F.array(*[key for keys in probes for key in keys])).alias("at", "key")).select(
        "other", (F.col("other_letters") + F.when(F.col("at") < len(probes[0]), equal_length).otherwise(0)).alias("marked"), "key"
    )
    once = (F.col("marked") < equal_length) & (F.col("hash") != F.col("other")) | (F.col("hash") < F.col("other"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("marked")).bitwiseAND(F.lit(equal_length - 1))) <= 2 * max_edits
    pairs = index.join(probe, (index["key"] == probe["key"]) & once & alike).select(
        "hash", "letters", "other", F.col("marked").bitwiseAND(F.lit(equal_length - 1)).alias("other_letters")
    ).distinct()

    # ``hash`` is the shorter or equally long line.
    both = pairs.join(distinct.withColumnRenamed("line", "shorter"), ["hash", "letters"]).join(
        distinct.select(*names, F.col("line").alias("longer")), ["other", "other_letters"]
    )
    matched = both.select("hash", "other", F.split("shorter", "").alias("shorter"), F.split("longer", "").alias("longer")).select(
        "hash", "other",
        (F.size("longer") - F.size("shorter")).alias("difference"),
        band_matches(F.col("longer"), F.col("shorter"), max_edits).alias("matches"),
    )
    edits = edit_distance(F.col("matches"), F.col("difference"), max_edits)
    near = where_computed(matched, edits <= max_edits).select("hash", "other")
    order = lambda name, place: first.select(F.col("hash").alias(name), F.struct("first_doc", "hash").alias(place))
    ordered = near.join(order("hash", "x"), "hash").join(order("other", "y"), "other")
    return ordered.select(F.greatest("x", "y")["hash"].alias("hash")).distinct()


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with each line only where the corpus has it first, and ``dropped_lines``, the number taken out.

    A line stays in the document with the smallest ``doc_id`` that has it, at its first place there, unless an earlier
    line is within ``max_edits`` edits. Lines of white space stay. Texts that are null and rows without ``doc_id`` are
    unchanged; rows with the same ``doc_id`` are treated alike.
    """
    lines = corpus_lines(docs)
    first = stored(first_places(lines), "first-lines")
    near = stored(near_copies(lines, first, max_edits, min_chars), "near-lines").withColumn("near", F.lit(True))
    gone = (
        lines.select("doc_id", "hash")
        .join(first.join(near, "hash", "left").where("n > 1 or near"), "hash")
        .where("near or doc_id != first_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("gone"))
    )
    # In order of hash and place, a line stays if the one before has another hash. Lines to drop everywhere are put
    # in once more, before all places.
    gone = gone.withColumnRenamed("doc_id", "gone_from")
    marked = docs.join(gone, docs["doc_id"] == gone["gone_from"], "left").select(
        F.struct(*[docs[name] for name in docs.columns]).alias("doc"),
        F.split(docs["text"], "\n").alias("lines"),
        F.coalesce(gone["gone"], F.array().cast("array<bigint>")).alias("gone"),
    )
    entry = lambda key, at: F.struct(key.alias("hash"), at.cast("int").alias("at"))
    ordered = marked.withColumn(
        "entries",
        F.sort_array(
            F.concat(
                F.transform("gone", lambda h: entry(h, F.lit(-1))),
                F.transform("lines", lambda line, at: entry(F.when(has_text(line), F.xxhash64(line)), at)),
            )
        ),
    )
    stays = lambda e, k: (e["at"] >= 0) & ((k == 0) | F.coalesce(F.get("entries", k - 1)["hash"] != e["hash"], F.lit(True)))
    places = ordered.withColumn("places", F.sort_array(F.transform(F.filter("entries", stays), lambda e: e["at"])))
    text = F.array_join(F.transform("places", lambda at: F.get("lines", at)), "\n")
    dropped = F.coalesce(F.size("lines") - F.size("places"), F.lit(0))
    return places.select(
        *[(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns if name != "dropped_lines"],
        dropped.alias("dropped_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that the corpus has earlier, and the number of these."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)

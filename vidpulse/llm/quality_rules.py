"""Quality rules for documents, in DataFrame functions only.

Two base rules reject texts that are too short or repeat themselves. The main rule
looks across documents: a line that many different documents of one host carry is
boilerplate. Such lines are removed, and a document that loses most of its words with
them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import materialize, read

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: A line is boilerplate if this share of its host's different documents has it; on small hosts, so many must.
MIN_LINE_SHARE, MIN_LINE_DOCUMENTS = 0.04, 20
#: Texts whose so many smallest word hashes are equal count as copies of one document.
SIGNATURE_WORDS = 16
#: Texts with fewer words are too short.
MIN_WORDS = 10
#: A document is depleted if less than this share of its words is left.
MIN_LEFT_SHARE = 0.3
#: Lines with fewer words may recur by chance; they alone deplete no document that is still long enough.
MIN_LINE_WORDS = 4


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and outer or repeated white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE, " "))))


def _packed_windows(hashes: Column, bits: Column) -> Column:
    """One long per 5-word window, in order of the hash: its high bits are a hash, its low ``bits`` the position."""
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW), lambda i: F.call_function(
        "shiftleft", F.call_function("shiftrightunsigned", _window_hash(hashes, i), bits), bits).bitwiseOR(i.cast("bigint")))
    return F.sort_array(windows)


def _window_hash(hashes: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)])


def _similar_positions(packed: Column, bits: Column) -> Column:
    """Positions of the windows that share the high bits of their hash with another: few more than are repeated."""
    def same(x: Column, y: Column) -> Column:
        return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0, F.lit(False))

    repeated = F.filter(packed, lambda x, i: same(x, F.get(packed, i - 1)) | same(x, F.get(packed, i + 1)))
    return F.transform(repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1))


def _repeated_positions(windows: Column) -> Column:
    """Sorted positions of those ``windows`` (whole hash, position) whose hash another one has."""
    repeated = F.filter(windows, lambda x, i: F.coalesce(x["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
                        | F.coalesce(x["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)))
    return F.sort_array(F.transform(repeated, lambda x: x["at"]))


def row_key() -> Column:
    """A hash that only repeated rows share."""
    return F.xxhash64("doc_id", "source", "text")


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each whole text of ``docs`` (doc_id, text, source), and its lines.

    Columns: doc_id, row_key, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, document, and
    lines, an array of (hash, number of words) for the lines with a word. ``document`` is a hash of the
    smallest word hashes: copies share it, and so do most near copies. A null text has no words, no
    lines and no ``document``.
    """
    text = F.coalesce("text", F.lit(""))
    symbols = text
    for symbol in SYMBOLS:
        symbols = F.replace(symbols, F.lit(symbol), F.lit(""))
    split = docs.select("doc_id", row_key().alias("row_key"), F.col("source").alias("host"), words(text).alias("words"),
                        (F.length(text) - F.length(symbols)).cast("bigint").alias("n_symbols"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    hashed = split.select(
        "doc_id", "row_key", "host", n.cast("bigint").alias("n_words"), "n_symbols",
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("hash"), F.size(words(x)).alias("words")))
        .alias("lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
        F.length(F.bin(n.cast("bigint"))).alias("bits"))
    hashed = hashed.withColumn("document", F.when(F.size("hashes") > 0, F.xxhash64(
        F.slice(F.sort_array(F.array_distinct("hashes")), 1, SIGNATURE_WORDS))))
    packed = hashed.withColumn("packed", F.when(F.size("hashes") >= REPEAT_WINDOW, _packed_windows(
        F.col("hashes"), F.col("bits"))))
    similar = packed.withColumn("similar", F.sort_array(F.transform(
        _similar_positions(F.col("packed"), F.col("bits")),
        lambda x: F.struct(_window_hash(F.col("hashes"), x.cast("int")).alias("hash"), x.alias("at"))))).drop("packed", "hashes")
    places = similar.withColumn("places", _repeated_positions(F.col("similar"))).drop("similar")
    covered = F.aggregate(
        F.transform("places", lambda x, i: F.least(
            F.lit(REPEAT_WINDOW).cast("bigint"),
            F.coalesce(F.get("places", i + 1) - x, F.lit(REPEAT_WINDOW).cast("bigint")))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    return places.select("doc_id", "row_key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"), "document", "lines")


def boilerplate_lines(measured: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS,
                      min_share: float = MIN_LINE_SHARE) -> DataFrame:
    """(host, hash) of the lines that too many different documents of a host share.

    Copies must not make a text look like boilerplate: finding them is another job. Documents are
    told apart by several of their smallest word hashes together, which near copies mostly share, but
    which the lines of a template cannot decide alone if about one word in twenty is a page's own. A line
    counts only if at least half of its documents are different in that sense.
    """
    lines = measured.select("host", "document", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    hosts = (measured.select("host", "document").distinct()
             .groupBy("host").agg(F.count("document").alias("different")))
    counts = (lines.groupBy("host", "hash", "document").agg(F.count("*").alias("copies"))
              .groupBy("host", "hash").agg(F.count("*").alias("documents"), F.sum("copies").alias("copies"))
              .where((F.col("documents") >= min_documents) & (2 * F.col("documents") >= F.col("copies"))))
    return (counts.join(hosts, counts["host"].eqNullSafe(hosts["host"]))
            .where(F.col("documents") >= min_share * F.col("different")).select(counts["host"], "hash"))


def judge(docs: DataFrame) -> DataFrame:
    """The counts of :func:`measure`, with base_failed, kept, and ``removed``: hashes of boilerplate lines.

    ``row_key`` tells the rows apart. Extra columns are ignored. A null or empty text fails the base rules. A
    null source is a host of its own. Every row is judged by itself, also if its doc_id is null or repeated.
    Removed lines of few words do not count towards depletion, unless too few words are left at all.
    """
    # written with its numbers, so that all that follows sees the same ones
    measured = materialize(measure(docs).withColumn("number", F.monotonically_increasing_id()), "quality").withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    frequent = boilerplate_lines(measured)
    lines = measured.select("number", F.col("host").alias("of"), F.explode("lines").alias("line")).select(
        "number", "of", F.col("line.hash").alias("line"), F.col("line.words").alias("words"))
    lost = (lines.join(frequent, lines["of"].eqNullSafe(frequent["host"]) & (F.col("line") == F.col("hash")))
            .groupBy("number").agg(F.sum("words").alias("lost"), F.collect_set("line").alias("removed"),
                                  F.sum(F.when(F.col("words") < MIN_LINE_WORDS, F.col("words"))).alias("short")))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    telling = F.when(left < MIN_WORDS, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("short", F.lit(0)))
    return (measured.drop("lines", "document").join(lost, "number", "left")
            .withColumn("kept", ~F.col("base_failed") & (left >= MIN_LEFT_SHARE * telling))
            .drop("lost", "short", "number"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and final verdict of every document."""
    return judge(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_boilerplate_lines"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents, and without boilerplate lines in the others.

    Every row gets its own verdict, also if its doc_id is null or repeated.
    """
    verdicts = judge(docs).where("kept").select("row_key", "removed").dropDuplicates(["row_key"])
    # the columns travel in one, so that none can clash with those of the verdicts
    joined = docs.select(row_key().alias("row_key"), F.struct(*docs.columns).alias("row")).join(verdicts, "row_key")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(
        F.split("row.text", "\n"), lambda x: ~F.array_contains("removed", line_hash(x))), "\n"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])

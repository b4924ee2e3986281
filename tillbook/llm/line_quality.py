"""Quality rules for documents, with boilerplate found by line frequency.

Lines are normalised and hashed, and for every host the distinct documents that
hold a line are counted.  Lines above the limit are boilerplate: they are taken
out, and documents that they leave depleted are rejected.

Copies of one text must not turn its own lines into boilerplate, so n copies count
as one document, each as 1/n.  What is left of a document without its frequent
lines decides: its lines are looked up by their first and last words, as a changed
word leaves one end of its line as it was.  If other documents share most of these
ends, the document is a copy and counts by their number; otherwise it counts in
full, however large its menus and footers are.

Everything is a DataFrame expression.  Counts are summed per task before any
shuffle, and the join on lines has unique keys on its small side, so adaptive
execution can split a line that very many documents hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillbook.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a window whose repetition within a text counts.
WINDOW = 8
MIN_WORDS = 20
#: A line in more distinct documents of one host is boilerplate.
MAX_DOCUMENTS = 100
#: Words at either end of a line by which its changed copies are found; shorter lines tell no documents apart.
END_WORDS = 5
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "boilerplate", "kept"]


def _joined_runs(hashes: str, length: int) -> Column:
    """Hashes of runs of 2 * length words, from those of runs of ``length`` words (null if there are none)."""
    starts = F.sequence(F.lit(0), F.size(hashes) - length - 1)
    return F.when(F.size(hashes) > length, F.transform(
        starts, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + length))))


def _measured(documents: DataFrame, text: str, host: str) -> DataFrame:
    """Every column but the text, the measures of the text and its lines.

    Each step is a column of its own, so that Spark computes it once and the
    functions over its elements read it from the row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    solid = body
    for blank in " \t\n\x0b\x0c\r":
        solid = F.replace(solid, F.lit(blank), F.lit(""))
    repeated = F.filter("_placed", lambda x, k: (
        F.coalesce(F.get("_placed", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_placed", k + 1)["h"] == x["h"], F.lit(False))))
    covered = F.transform("_starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - at, F.lit(WINDOW))))
    of_host = F.coalesce(F.col(host).cast("string"), F.lit(""))

    def end(words: Column, last: bool) -> Column:
        length = F.least(F.lit(END_WORDS), F.floor(F.size(words) / 2).cast("int"))
        return F.when(F.size(words) >= END_WORDS, F.xxhash64(of_host, F.lit(last), F.slice(words, -length if last else F.lit(1), length)))

    keyed_lines = F.transform("_line_words", lambda words, i: F.struct(
        i.alias("at"), F.size(words).alias("n"), F.xxhash64(of_host, F.lower(F.trim(F.get("_lines", i)))).alias("key"),
        end(words, False).alias("head"), end(words, True).alias("tail")))
    steps = documents.withColumn("_lines", F.split(body, "\n")).withColumn(
        "_line_words", F.transform("_lines", lambda x: F.regexp_extract_all(x, F.lit(WORD), F.lit(0)))
    ).withColumns({
        "_words": F.transform(F.flatten("_line_words"), lambda w: F.xxhash64(w)),
        "_full": F.filter("_lines", lambda x, i: F.size(F.get("_line_words", i)) > 0),
    }).withColumn("_runs2", _joined_runs("_words", 1))
    half = WINDOW // 2
    steps = steps.withColumn("_runs4", _joined_runs("_runs2", 2))
    # A repeated window repeats each half-window in it, so few texts need windows at all.
    repeats = F.size("_runs4") - F.size(F.array_distinct("_runs4")) > half
    steps = steps.withColumn("_runs8", F.when(repeats, _joined_runs("_runs4", half)))
    windows = "_runs8"
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (
        steps
        # Few texts repeat a window; only theirs are sorted.
        .withColumn("_placed", F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed))
        .withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
        .select(
            *[F.col(c) for c in documents.columns if c != text],
            F.size("_words").cast("bigint").alias("n_words"),
            F.char_length(solid).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            (F.size("_full") - F.size(F.array_distinct("_full"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint").alias("n_repeat_words"),
            F.filter(keyed_lines, lambda x: x["n"] > 0).alias("_lines"),
        )
    )


def frequent_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """Places (_row, at, n, key) of the lines that more than ``max_documents`` rows of a host hold, and by how many (held)."""
    keys = measured.select(F.explode(F.array_distinct(F.transform("_lines", lambda x: x["key"]))).alias("key"))
    frequent = keys.groupBy("key").agg(F.count("*").alias("held")).where(F.col("held") > max_documents)
    return stored(measured.select("_row", F.inline("_lines")).drop("head", "tail").join(frequent, "key"), "frequent-lines")


def _shares(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """What each document (_row) with frequent lines counts (share): 1, or less if it is one of several copies."""
    found = frequent.groupBy("_row").agg(F.collect_set("key").alias("_found"), F.min("held").alias("least"))
    rest = F.filter("_lines", lambda x: x["head"].isNotNull() & ~F.array_contains("_found", x["key"]))
    lines = stored(
        measured.select("_row", "_lines").join(found, "_row").dropDuplicates(["_row"]).withColumn("_rest", rest).select(
            "_row", "least", F.aggregate("_rest", F.lit(0).cast("bigint"), lambda n, x: n + x["n"]).alias("own"),
            F.flatten(F.transform("_rest", lambda x: F.array(
                F.struct(x["n"].alias("n"), x["head"].alias("end")), F.struct(x["n"].alias("n"), x["tail"].alias("end"))))).alias("rest"),
            F.array_distinct(F.flatten(F.transform("_lines", lambda x: F.array(x["head"], x["tail"])))).alias("ends")),
        "line-ends")
    held = lines.select(F.explode("ends").alias("end")).where("end IS NOT NULL").groupBy("end").agg(F.count("*").alias("held")).where("held > 1")
    shared = (
        lines.select("_row", F.inline("rest")).join(held, "end")
        .groupBy("_row").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("held")).alias("n_held"))
    )
    # Both ends of every line count, so half of them hold as many words as the lines themselves.
    copied = F.when(F.col("n") >= F.col("own"), F.col("n") / F.col("n_held")).otherwise(1.0)
    return lines.select("_row", "own", "least").join(shared, "_row", "left").select(
        "_row", F.when(F.col("own") == 0, 1 / F.col("least")).otherwise(F.coalesce(copied, F.lit(1.0))).alias("share"))


def boilerplate_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Places (_row, at, n) of the lines that more than ``max_documents`` distinct documents of a host hold."""
    frequent = frequent_lines(measured, max_documents)
    spread = (
        frequent.select("_row", "key").distinct().join(_shares(measured, frequent), "_row")
        .groupBy("key").agg(F.sum("share").alias("documents")).where(F.col("documents") > max_documents)
    )
    return frequent.join(spread.select("key"), "key").select("_row", "at", "n")


def _rated(documents: DataFrame, text: str, host: str, max_documents: int) -> DataFrame:
    measured = stored(_measured(documents, text, host), "quality-measures")
    found = (
        boilerplate_lines(measured, max_documents)
        .groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("at", "n"))).alias("_found"))
    )
    left = F.col("n_words") - F.coalesce(F.aggregate("_found", F.lit(0), lambda n, x: n + x["n"]), F.lit(0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.drop("_lines").join(found, "_row", "left").withColumns({
        "base_failed": base_failed,
        "boilerplate": F.coalesce(F.transform("_found", lambda x: x["at"]), F.array().cast("array<int>")),
        "kept": ~base_failed & ~((left < MIN_WORDS) & (2 * left < F.col("n_words"))),
    }).drop("_found")


def _keyed(documents: DataFrame, text: str) -> DataFrame:
    """With a key that only equal rows share."""
    return documents.withColumn("_row", F.xxhash64(*[F.col(c) for c in documents.columns if c != text], F.lit("|"), F.col(text)))


def rate_documents(
    documents: DataFrame, *, text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """The documents without their text, with measures and a verdict, ``kept``.

    Added columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in windows of eight that the text repeats),
    ``base_failed`` (under 20 words, or over 30% of them repeated),
    ``boilerplate`` (numbers of the lines to take out, from 0) and ``kept``.
    A document is rejected if it fails the base rules, or if boilerplate is more
    than half of it and leaves fewer than 20 words.  Every row comes back once.
    A null text has no words and is rejected; a null host is a host of its own.
    Columns that have the name of an added one are replaced.
    """
    return _rated(_keyed(documents.drop(*ADDED), text), text, host, max_documents).drop("_row")


def clean_documents(
    documents: DataFrame, *, text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """The documents that the rules keep, with boilerplate lines taken out of their text."""
    keyed = _keyed(documents, text)
    kept = _rated(keyed.select("_row", host, text), text, host, max_documents).where("kept")
    kept = kept.groupBy("_row").agg(F.first("boilerplate").alias("_out"))
    numbers = F.sequence(F.lit(0), F.size("_split") - 1)
    left = F.transform(F.array_except(numbers, "_out"), lambda i: F.get("_split", i))
    return (
        keyed.join(kept, "_row")
        .withColumn("_split", F.when(F.size("_out") > 0, F.split(text, "\n")))
        .withColumn(text, F.when(F.col("_split").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")))
        .select(*documents.columns)
    )

"""Find credentials in texts, with a random forest that sorts out false findings.

Candidates are long runs of key characters that hold a digit, and whatever is
assigned to a credential's name, each at every place it stands.  Their length,
character transitions, dictionary coverage, the path they stand in and the
words around them are the features of a forest trained from labelled findings.
Without labels of your own, ``known_findings`` labels those whose form settles
the matter: issued key formats and assignments to a credential's name on one
side, numbers, addresses and dictionary text on the other.

Everything on the way is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tillbook.llm.storage import stored

NAMES = r"(?i)(?:passw|pwd|secret|token|api_?key|auth(?!or)|credential|private_?key)"
#: What stands between a name and its value; the first, cheap condition spares most places the second.
_ASSIGNED = r"(?<=[=:\s\"'])(?<=[=:]\s{0,3}[\"']?)(?<=" + NAMES + r"[\w\-]{0,20}[\"']?\s{0,3}[=:]{1,2}\s{0,3}[\"']?)"
#: An assigned value: up to its closing quote, or else to a blank, the next parameter of an address, or closing punctuation.
#: Possessive repeats never go back, so neither the length of a value nor its number of parts takes stack.
_CLOSING = r"""[,;.)\]}"']*+"""
_GIVEN = (r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|(?![\s"'=:])(?:""" + _CLOSING
          + r"""(?:[^\s&,;.)\]}"']++|&(?!\w+=)))++)""")
#: A run of at least 12 key characters with a digit.
_RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])[A-Za-z0-9+/_\-]{12,}={0,2}"
VALUE = f"{_ASSIGNED}{_GIVEN}|{_RUN}"
#: The same places, with the 40 characters before each as the first group.
_PLACED = rf"(?={VALUE})(?<=([\s\S]{{40}}|^[\s\S]{{0,39}}))(?:{VALUE})"
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^AIza[A-Za-z0-9_-]{35}$"
#: Frequent words and word parts of the four languages, to measure how much of a value is language.
DICTIONARY = [
    "about", "after", "and", "auch", "avec", "ble", "che", "con", "das", "dans", "del", "der", "die", "ein", "ent",
    "est", "for", "from", "heit", "http", "ing", "ist", "keit", "les", "lich", "ment", "mente", "nicht", "not", "page",
    "par", "para", "pas", "por", "pour", "que", "sch", "sur", "that", "the", "this", "tion", "und", "une", "ung",
    "ver", "was", "with", "www",
]
FEATURES = ["length", "transitions", "digits", "capitals", "variety", "dictionary", "slashes", "in_address", "assigned", "named"]
MAX_TRAINING_ROWS = 50_000
SUM_BLOCK = 256
REPLACEMENT = "<SECRET>"


def _with(value, body):
    """``body`` of a value that is computed once, however often the body's own functions use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_sum(sizes):
    """For each size, the sum of those before it."""
    sums = F.aggregate(sizes, F.array(F.lit(0)), lambda out, n: F.concat(out, F.array(F.element_at(out, -1) + n)))
    return F.slice(sums, F.lit(1), F.size(sizes))


def _begins(sizes):
    """A running sum of many sizes: within blocks, then over blocks, as each step copies what it has so far."""
    def joined(blocks):
        before = _running_sum(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)))
        return F.flatten(F.zip_with(blocks, before, lambda block, start: F.transform(_running_sum(block), lambda at: at + start)))

    return _with(sizes, lambda sizes: _with(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / SUM_BLOCK).cast("int")),
        lambda k: F.slice(sizes, k * SUM_BLOCK + 1, F.lit(SUM_BLOCK))), joined))


def candidates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each place of a candidate: doc_id, number, value, the text before it, and its features."""
    # A value begins where the text between the values before it, and those values, end.
    gaps = F.slice(F.transform(F.split("_text", VALUE), F.char_length), F.lit(1), F.size("_found"))
    places = _with(gaps, lambda gaps: F.zip_with(
        _begins(F.zip_with("_found", gaps, lambda value, gap: F.char_length(value) + gap)), gaps, lambda begin, gap: begin + gap + 1))
    rows = (
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
        .withColumn("_found", F.regexp_extract_all("_text", F.lit(VALUE), F.lit(0)))
        .where(F.size("_found") > 0)
        .withColumn("_before", F.regexp_extract_all("_text", F.lit(_PLACED), F.lit(1)))
        .withColumn("_at", places)
        # Only what belongs to a place goes into its row, not the text.
        .select("doc_id", F.posexplode(F.arrays_zip(F.col("_found").alias("value"), F.col("_at").alias("at"), F.col("_before").alias("before"))))
        .select("doc_id", F.col("pos").alias("number"), "col.value", F.col("col.at").alias("_at"), "col.before")
    )
    length = F.char_length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    stripped = F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    word = F.element_at(F.split("before", r"\s"), -1)

    def share(pattern: str):
        return F.regexp_count("value", F.lit(pattern)) / length

    return rows.withColumnRenamed("_at", "position").withColumns({
        "length": length.cast("double"), "transitions": F.char_length(kinds) / length,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / length,
        "dictionary": 1 - F.char_length(stripped) / length,
        "slashes": F.regexp_count("value", F.lit("/")).cast("double"),
        "in_address": word.rlike(r"://|@|www\.").cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "named": F.col("before").rlike(NAMES).cast("double"),
    })


def known_findings(found: DataFrame) -> DataFrame:
    """The candidates whose form settles whether they are credentials, with ``label`` 1 or 0."""
    # A plain word after a colon may be prose, and a number after "token" a count.
    telling = F.col("value").rlike("[^A-Za-z]") & ((F.col("digits") < 1) | F.col("before").rlike(r"(?i)(passw|pwd)\w*[\"']?\s*[=:]\s*[\"']?$"))
    secret = F.col("value").rlike(ISSUED) | (
        (F.col("named") == 1) & (F.col("assigned") == 1) & telling & (F.col("dictionary") < 0.3))
    harmless = (F.col("digits") == 1) | (F.col("in_address") == 1) | (F.col("dictionary") > 0.5) | F.col("value").rlike(r"^[0-9\-/]+$")
    label = F.when(secret, 1.0).when(harmless, 0.0)
    return found.withColumn("label", label).where("label IS NOT NULL")


def find_secrets(
    documents: DataFrame, labelled: DataFrame | None = None, *, doc_id: str = "doc_id", text: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS, seed: int = 0,
) -> DataFrame:
    """Every candidate of every document with ``probability`` and ``is_secret``.

    ``labelled`` holds findings with the columns in ``FEATURES`` and ``label``;
    the forest is fitted to at most ``max_training_rows`` of them, chosen by hash.
    If they hold one label only there is nothing to learn, and every candidate
    gets that label (without any labels: 1, so that nothing slips through).
    Every place of a value is rated by its own surroundings.  Texts that are null or have no
    candidate give no rows; repeated rows give repeated findings.
    """
    found = stored(candidates(documents, doc_id, text), "candidates")
    labelled = known_findings(found) if labelled is None else labelled
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return found.withColumn("probability", F.lit(float(next(iter(counts), 1.0)))).withColumn("is_secret", F.col("probability") >= 0.5)
    share = min(1.0, max_training_rows / sum(counts.values()))
    chosen = F.pmod(F.xxhash64(F.lit(seed), *FEATURES), F.lit(1 << 20)) < int(share * (1 << 20))
    columns = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
        predictionCol="_label", numTrees=30, maxDepth=6, seed=seed)
    model = forest.fit(columns.transform(labelled.where(chosen).select("label", *FEATURES)))
    rated = model.transform(columns.transform(found))
    return rated.withColumn("probability", F.get(vector_to_array("_probability"), F.lit(1))).withColumn(
        "is_secret", F.col("probability") >= 0.5).drop("_features", "_probability", "_raw", "_label")


def redact(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every secret in their texts replaced by ``<SECRET>``; all rows stay.

    A value that is a secret at one place is hidden at all its places.  Values of under 12
    characters are hidden where no letter or digit touches them, and plain words
    and values of under six only where they are assigned, as they may be language.
    """
    keyed = documents.withColumn("_row", F.xxhash64(F.col(doc_id), F.col(text)))
    secrets = (
        find_secrets(keyed, doc_id="_row", text=text).where("is_secret")
        .groupBy(F.col("doc_id").alias("_row")).agg(F.collect_set("value").alias("_secrets"))
    )
    # Longer values first, so that one that holds another is replaced whole.
    ordered = F.reverse(F.array_sort(F.transform("_secrets", lambda s: F.struct(F.char_length(s).alias("n"), s.alias("s")))))

    def hide(body, secret):
        value = secret["s"]
        quoted = F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E(?![A-Za-z0-9])"))
        before = F.when((secret["n"] < 6) | value.rlike("^[A-Za-z]+$"), F.lit(r"(?<=[=:]\s{0,3}[\"']?)")).otherwise(F.lit("(?<![A-Za-z0-9])"))
        short = F.regexp_replace(body, F.concat(before, quoted), F.lit(REPLACEMENT))
        return F.when(secret["n"] < 12, short).otherwise(F.replace(body, value, F.lit(REPLACEMENT)))

    hidden = F.aggregate(ordered, F.col(text), hide)
    return keyed.join(secrets, "_row", "left").withColumn(
        text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(hidden)).select(*documents.columns)

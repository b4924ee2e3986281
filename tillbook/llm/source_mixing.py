"""Mix documents to target shares of sources, languages and topics.

Iterative proportional fitting (raking): the tokens of every combination of
source, language and topic get a weight, which is scaled to each target in turn
until all three hold at once.  Documents are then sampled with probabilities in
proportion to their weight; combinations too small for that are taken whole, so
they do not set the rate for all others.  The loop works on the table of combinations, which
is written after each sweep; documents are read twice and never shuffled for it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tillbook.llm.storage import stored

#: Words that tell a topic, looked for in the lower-cased text, the first topic that has one; otherwise "general".
TOPICS: dict[str, list[str]] = {
    "legal": ["rights reserved", "copyright", "licence", "license", "permission"],
    "contact": ["@", "http://", "https://", "phone"],
    "technical": ["password", "token", "error", "server"],
}
#: Without a target, each value's share is its share of tokens to this power, scaled to sum to one.
TEMPER = 0.9
SWEEPS = 12
TOLERANCE = 1e-3
#: Without a wanted size, the sample grows until combinations taken whole lack this part of the tokens wanted.
LACKING = 0.05
DIMENSIONS = ("source", "lang", "topic")
ADDED = ["topic", "n_tokens", "weight", "probability", "sampled"]
_log = logging.getLogger(__name__)


def topic_of(text: Column, topics: Mapping[str, list[str]] = TOPICS) -> Column:
    """The first topic with a word in the text, "general" without one or without a text."""
    out = F.lit("general")
    for name, words in reversed(topics.items()):
        found = F.lit(False)
        for word in words:
            found = found | text.contains(word)
        out = F.when(found, F.lit(name)).otherwise(out)
    return out


def _targets(cells: DataFrame, name: str, shares: Mapping[str, float] | None) -> DataFrame:
    """Target tokens of each value present, summing to all tokens."""
    held = cells.groupBy(name).agg(F.sum("tokens").alias("held"))
    if shares is None:
        wanted = F.pow("held", F.lit(TEMPER))
    else:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        wanted = F.coalesce(F.try_element_at(given, F.col(name)), F.lit(0.0))
    held = held.where("held > 0").withColumn("wanted", wanted)
    total = held.agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held")).first()
    scale = (total.held or 0) / (total.wanted or 1)
    return held.select(name, (F.col("wanted") * scale).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Weights of the cells (source, lang, topic, tokens) under which every target share holds.

    A sweep scales the weights to each dimension's targets in turn.  It ends when
    no scale is off one by more than ``TOLERANCE``, or after ``SWEEPS`` sweeps; the
    targets missed by then, such as those that contradict each other, are logged.
    """
    goals = {name: stored(_targets(cells, name, (targets or {}).get(name)), f"target-{name}") for name in DIMENSIONS}
    rows = cells.count()
    cells = cells.where("tokens > 0").withColumn("weight", F.lit(1.0))
    for _ in range(SWEEPS):
        cells = cells.withColumn("off", F.lit(0.0))
        for name, goal in goals.items():
            now = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            scale = F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(F.lit(1.0))
            scales = now.join(goal, name).select(name, scale.alias("scale"))
            cells = cells.join(scales, name).withColumns({
                "weight": F.col("weight") * F.col("scale"),
                "off": F.greatest("off", F.abs(F.col("scale") - 1)),
            }).drop("scale")
        cells = stored(cells, "raked", rows)
        if (cells.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    else:
        for name, value, share in missed_targets(cells, goals):
            _log.warning("%s %r gets %.1f%% of its target", name, value, 100 * share)
    return cells.drop("off")


def missed_targets(cells: DataFrame, goals: Mapping[str, DataFrame], most: int = 10) -> list[tuple[str, str, float]]:
    """Dimension, value and reached part of the targets that the weights miss, the ``most`` worst of each dimension."""
    out = []
    for name, goal in goals.items():
        now = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
        reached = now.join(goal.where("target > 0"), name).select(name, (F.col("now") / F.col("target")).alias("share"))
        off = F.abs(F.col("share") - 1)
        out += [(name, *row) for row in reached.where(off > TOLERANCE).orderBy(off.desc(), name).limit(most).collect()]
    return out


def sampling_rate(cells: DataFrame, size: float | None = None) -> float:
    """The rate for which sampling with min(1, rate * weight) keeps ``size`` tokens.

    Without a size it is the largest rate at which no more than ``LACKING`` of the
    wanted tokens, rate * weight * tokens, do not exist.  Combinations whose weights
    differ by less than 1% are taken together, so few rows come back.
    """
    weighted = F.col("tokens") * F.col("weight")
    steps = cells.where("weight > 0").groupBy(F.round(100 * F.log("weight")).alias("step")).agg(
        F.sum("tokens").alias("tokens"), F.sum(weighted).alias("weighted")).collect()
    steps.sort(key=lambda row: row.weighted / row.tokens, reverse=True)
    rest = total = sum(row.weighted for row in steps)
    whole, rate = 0, 1.0
    for row in steps:
        largest = row.weighted / row.tokens
        if size is None and whole + rest / largest < (1 - LACKING) * total / largest:
            break
        if size is not None and whole + rest / largest >= size:
            return max(size - whole, 0) / rest
        rate = 1 / largest
        whole, rest = whole + row.tokens, rest - row.weighted
    # A combination may weigh 1% more than its step.
    return rate if size is None else 1.01 * rate


def mix(
    documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, *,
    doc_id: str = "doc_id", text: str = "text", topics: Mapping[str, list[str]] = TOPICS, seed: int = 0,
    size: float | None = None,
) -> DataFrame:
    """The documents with ``topic``, ``n_tokens``, ``weight``, ``probability`` and ``sampled``.

    Tokens are runs of non-blank characters.  ``targets`` maps "source", "lang"
    or "topic" to the wanted share of each value; values it leaves out get none.
    A dimension without targets gets tempered shares.  The probability is the
    weight times a rate, and at most one.  The rate is chosen so that ``size`` tokens
    are expected; without a size, as large as the shares allow: combinations that are
    taken whole lack at most 5% of all tokens wanted.  The draw depends only on the seed, the id and the text: a repeated run, and a
    repeated row, get the same answer.  A null source or language is a value of
    its own, "(none)" here.  Documents without tokens have no weight and are not
    sampled.  Columns that have the name of an added one are replaced.
    """
    documents = documents.drop(*ADDED)
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.withColumns({
        "topic": topic_of(F.lower(body), topics),
        "n_tokens": F.regexp_count(body, F.lit(r"\S+")).cast("bigint"),
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("(none)")),
        "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("(none)")),
    })
    cells = stored(keyed.groupBy(F.col("_source").alias("source"), F.col("_lang").alias("lang"), "topic")
                   .agg(F.sum("n_tokens").alias("tokens")), "cells")
    raked = rake(cells, targets)
    rate = sampling_rate(raked, size)
    weights = raked.select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), "topic", "weight")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    weight = F.when(F.col("n_tokens") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0)
    return (
        keyed.join(weights, ["_source", "_lang", "topic"], "left")
        .withColumn("weight", weight)
        .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(rate)))
        .withColumn("sampled", draw < F.col("probability"))
        .select(*documents.columns, *ADDED)
    )

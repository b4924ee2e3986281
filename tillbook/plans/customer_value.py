"""Which customers will be worth investing in: net revenue of the coming half-year.

A Poisson regression of revenue on how often a customer buys.  It learns from the
same half of the year before, so the season is the same, and everything it uses
was ordered before the cut-off.  The number of lines a year over the whole
history ranks customers better than recent windows or past revenue do, which
few large orders dominate.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import with_beyond_count
from tillbook.session import ensure_checkpoint_dir, join_path, stored

CUTOFF = dt.date(2024, 7, 1)


def _shifted(day: dt.date, months: int) -> dt.date:
    years, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return day.replace(year=years, month=month + 1)


def buying_rate(lines: DataFrame, before: dt.date) -> DataFrame:
    """Each customer with a line before ``before``, and the logarithm of their lines a year since the first sale of all."""
    past = lines.where(F.col("order_date") < F.lit(before))
    first = past.agg(F.min("order_date")).first()[0] or before
    years = max((before - first).days, 1) / 365.25
    return past.groupBy("customer_id").agg(F.log(F.count("*") / F.lit(years)).alias("log_rate"))


def revenue_between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    within = lines.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return within.groupBy("customer_id").agg(F.sum("revenue_net").cast("double").alias("revenue"))


def predict_value(fact: DataFrame, model_dir: str | None = None, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``predicted_revenue`` from the cut-off to half a year later, for each customer who bought before it.

    Without any revenue to learn from, all predictions are 0.  With ``model_dir``
    the fitted model is saved there.
    """
    lines = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date", "revenue_net")
    assembler = VectorAssembler(inputCols=["log_rate"], outputCol="features")
    start = _shifted(cutoff, -12)
    known = revenue_between(lines, start, _shifted(start, 6))
    # The regression reads its rows once for each of its steps.
    history = assembler.transform(stored(buying_rate(lines, start).join(known, "customer_id", "left").select(
        "customer_id", "log_rate", F.greatest(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0)).alias("revenue")), "buying-history"))
    asked = buying_rate(lines, cutoff)
    if not history.where("revenue > 0").limit(1).count():
        return asked.select("customer_id", F.lit(0.0).alias("predicted_revenue"))
    regression = GeneralizedLinearRegression(family="poisson", link="log", labelCol="revenue", predictionCol="predicted_revenue")
    model = PipelineModel([assembler, regression.fit(history)])
    if model_dir:
        model.write().overwrite().save(join_path(model_dir, "model"))
    return model.transform(asked).select("customer_id", "predicted_revenue")


def prediction_quality(predicted: DataFrame, fact: DataFrame, cutoff: dt.date = CUTOFF) -> dict:
    """Rank correlation of predicted and actual revenue (ties take their mean rank), and the error of the total."""
    ensure_checkpoint_dir(fact.sparkSession)
    actual = revenue_between(fact, cutoff, _shifted(cutoff, 6))
    both = predicted.join(actual, "customer_id", "left").fillna(0.0, ["revenue"]).checkpoint()
    for column in ("predicted_revenue", "revenue"):
        for direction in ("less", "greater"):
            both = with_beyond_count(both, column, f"{column}_{direction}", direction)

    def rank(column: str) -> F.Column:
        return (F.col(f"{column}_less") - F.col(f"{column}_greater")).cast("double")

    row = both.agg(F.corr(rank("predicted_revenue"), rank("revenue")).alias("rank_correlation"), F.count("*").alias("customers"),
                   F.sum("predicted_revenue").alias("predicted"), F.sum("revenue").alias("actual")).first()
    return row.asDict() | {"total_error": row.predicted / row.actual - 1 if row.actual else None, "cutoff": cutoff.isoformat()}


def save_quality(fact: DataFrame, report: dict, model_dir: str) -> None:
    fact.sparkSession.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(join_path(model_dir, "report"))

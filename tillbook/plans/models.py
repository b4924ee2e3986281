"""Models trained with Spark ML on the published tables.

* :func:`return_risk` learns which sale lines come back from what is known at
  sale time (product, store, discount, price, quantity, customer segment and
  channel, calendar) and scores later lines.  Categorical text is
  standardized first so spelling variants share one level.  Logistic
  regression keeps the mean predicted probability equal to the training
  return rate, which makes the scores usable as expected return counts.
* :func:`customer_segments` clusters buying customers on scaled log
  recency, frequency and monetary value with k-means.
* :func:`monthly_forecast` fits monthly net revenue with a linear trend plus
  month-of-year effects and projects the next months.

Training data is assembled by Spark; fitting runs as Spark ML jobs over the
partitioned rows, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import text
from tillbook.functions.money import money
from tillbook.operators.joins import join_splitting_hot_keys
from tillbook.plans.analytics import customer_summary
from tillbook.session import ensure_checkpoint_dir, stored

RETURN_SPLIT = dt.date(2024, 7, 1)
CATEGORICAL = ["category", "store_type", "region", "product_tier", "discount_band", "segment",
               "channel", "order_month_name", "weekday"]
NUMERIC = ["discount_f", "quantity_f", "log_price", "log_gross", "ship_cost_f", "ship_missing"]


def log_amount(amount: Column) -> Column:
    """log(1 + amount) of a money column, NULL and negative amounts counted as 0."""
    return F.log1p(F.greatest(F.coalesce(amount.cast("double"), F.lit(0.0)), F.lit(0.0)))


def return_features(enriched: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Sale-time features and the return label for every dated sale line."""
    people = current_customers.select(F.col("customer_id").alias("_c_id"), "segment", "channel")
    dated = enriched.where(F.col("order_date").isNotNull())
    lines = join_splitting_hot_keys(dated, people, "customer_id", "_c_id", "left").drop("_c_id")

    def level(c):
        return F.coalesce(c, F.lit("unknown"))

    return lines.select(
        "transaction_id", "order_date",
        level(text.canonical(F.col("category"), text.CATEGORIES)).alias("category"),
        level(text.canonical(F.col("store_type"), text.STORE_TYPES)).alias("store_type"),
        level(text.canonical(F.col("region"), text.REGIONS)).alias("region"),
        level(F.lower(F.trim(F.col("tier")))).alias("product_tier"),
        level(F.col("discount_band")).alias("discount_band"),
        level(F.upper(F.trim(F.col("segment")))).alias("segment"),
        level(F.lower(F.trim(F.col("channel")))).alias("channel"),
        F.date_format("order_date", "MMM").alias("order_month_name"),
        F.date_format("order_date", "EEE").alias("weekday"),
        F.coalesce(F.col("discount").cast("double"), F.lit(0.0)).alias("discount_f"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity_f"),
        log_amount(F.col("unit_price")).alias("log_price"),
        log_amount(F.col("revenue_gross")).alias("log_gross"),
        F.coalesce(F.col("ship_cost").cast("double"), F.lit(0.0)).alias("ship_cost_f"),
        F.col("ship_cost").isNull().cast("double").alias("ship_missing"),
        F.col("is_return").cast("double").alias("label"),
    )


def return_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def return_risk(enriched: DataFrame, current_customers: DataFrame, model_dir: str | None = None,
                split: dt.date = RETURN_SPLIT) -> tuple[DataFrame, dict]:
    """Train on lines ordered before ``split``, score the lines from ``split`` on.

    Returns the scored test lines (transaction_id, return_probability) and a
    report with the test AUC, mean probability and return rate.  With
    ``model_dir`` the fitted pipeline and the report are saved there.
    """
    # Each stage of the pipeline reads the lines once more.
    features = stored(return_features(enriched, current_customers), "return-features")
    train = features.where(F.col("order_date") < F.lit(split))
    test = features.where(F.col("order_date") >= F.lit(split))
    fitted = return_pipeline().fit(train)
    scored = fitted.transform(test).select(
        "transaction_id", "label",
        vector_to_array("probability")[1].alias("return_probability"),
    )
    # Scored once: the metrics and the caller read the checkpoint, not the model again.
    ensure_checkpoint_dir(enriched.sparkSession)
    scored = scored.checkpoint(eager=True)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="return_probability",
                                              metricName="areaUnderROC")
    stats = scored.agg(F.avg("return_probability").alias("mean_probability"),
                       F.avg("label").alias("return_rate"), F.count(F.lit(1)).alias("lines")).first()
    report = {
        "test_auc": evaluator.evaluate(scored),
        "mean_probability": stats["mean_probability"],
        "return_rate": stats["return_rate"],
        "test_lines": stats["lines"],
        "split": split.isoformat(),
    }
    if model_dir:
        fitted.write().overwrite().save(model_dir.rstrip("/") + "/pipeline")
        enriched.sparkSession.createDataFrame([(json.dumps(report),)], "report string").write.mode(
            "overwrite"
        ).text(model_dir.rstrip("/") + "/report")
    return scored.select("transaction_id", "return_probability"), report


def load_return_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(model_dir.rstrip("/") + "/pipeline")


def customer_segments(fact: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means segment of each buying customer from scaled log recency, frequency and value."""
    # Scaling, clustering and the result each read the summary.
    summary = stored(customer_summary(fact), "customer-summary")
    # A buyer without a dated line counts as the longest absent one.
    oldest = summary.agg(F.max("recency_days")).first()[0] or 0
    feats = summary.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.coalesce("recency_days", F.lit(oldest)).cast("double"), F.lit(0.0))).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    assembled = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    data = scaled.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(data)
    return model.transform(data).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


def monthly_forecast(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Net revenue forecast for the ``horizon`` months after the last month with sales."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue_net").cast("double").alias("revenue"))
    )
    index = (F.year("month") * 12 + F.month("month")).cast("double")
    history = monthly.select("month", index.alias("t"), F.date_format("month", "MM").alias("moy"), "revenue")
    indexer = StringIndexer(inputCol="moy", outputCol="moy_ix", handleInvalid="keep").fit(history)
    encoder = OneHotEncoder(inputCols=["moy_ix"], outputCols=["moy_oh"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["t", "moy_oh"], outputCol="features")
    pipeline = Pipeline(stages=[indexer, encoder, assembler,
                                LinearRegression(featuresCol="features", labelCol="revenue", solver="normal")])
    fitted = pipeline.fit(history)
    future = monthly.agg(F.max("month").alias("last")).select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last"
    ).select(F.add_months("last", F.col("step")).alias("month"))
    future = future.select("month", index.alias("t"), F.date_format("month", "MM").alias("moy"))
    return fitted.transform(future).select(
        F.col("month").alias("forecast_month"),
        money(F.col("prediction").cast("decimal(20,4)")).alias("revenue_forecast"),
    )

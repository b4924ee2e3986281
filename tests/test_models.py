"""Models: held-out quality of the return model, shapes of segments and forecast."""

from pyspark.sql import functions as F

from tillbook.plans import customer_value, models
from tillbook.plans.analytics import customer_summary
from tillbook.plans.model import RetailModel


def test_return_model_quality(spark, small_tables):
    import os

    folder = os.path.join(os.path.dirname(small_tables), "sf0.01")
    m = RetailModel.from_folder(spark, folder)
    scored, report = models.return_risk(m.enriched, m.current_customers)
    assert scored.count() == report["test_lines"]
    assert scored.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0
    assert abs(report["mean_probability"] - report["return_rate"]) <= 0.02
    if report["test_lines"] >= 5000:
        assert report["test_auc"] >= 0.62


def test_segments_cover_every_dated_buyer(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    segments = models.customer_segments(fact, k=4)
    buyers = customer_summary(fact).where(F.col("recency_days").isNotNull()).count()
    assert segments.count() == buyers
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_forecast_has_twelve_following_months(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    out = models.monthly_forecast(fact).orderBy("forecast_month").collect()
    last = fact.agg(F.max("order_date")).first()[0]
    assert len(out) == 12
    assert (out[0].forecast_month.year, out[0].forecast_month.month) == (
        (last.year, last.month + 1) if last.month < 12 else (last.year + 1, 1))


def test_segments_and_forecast_repeat_exactly(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    first = sorted(map(tuple, models.customer_segments(fact, k=4, seed=7).collect()))
    again = sorted(map(tuple, models.customer_segments(fact, k=4, seed=7).collect()))
    assert first == again
    f1 = sorted(map(tuple, models.monthly_forecast(fact).collect()))
    f2 = sorted(map(tuple, models.monthly_forecast(fact).collect()))
    assert f1 == f2


def test_return_scores_repeat_exactly(spark, small_tables):
    m = RetailModel.from_folder(spark, small_tables)
    first, _ = models.return_risk(m.enriched, m.current_customers)
    again, _ = models.return_risk(m.enriched, m.current_customers)
    a = sorted((r.transaction_id, round(r.return_probability, 12)) for r in first.collect())
    b = sorted((r.transaction_id, round(r.return_probability, 12)) for r in again.collect())
    assert a == b


def watched(df):
    """The same rows, and a counter of how many were read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def rows(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(rows, df.schema), read


def test_return_model_reads_the_lines_once(spark, small_tables):
    m = RetailModel.from_folder(spark, small_tables)
    lines, read = watched(m.enriched)
    models.return_risk(lines, m.current_customers)[0].count()
    assert read.value == m.enriched.count()


def test_segments_read_the_lines_once(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    lines, read = watched(fact)
    models.customer_segments(lines).count()
    assert read.value == fact.count()


def test_value_prediction_reads_the_lines_a_few_times(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    lines, read = watched(fact)
    customer_value.predict_value(lines).count()
    assert read.value <= 5 * fact.count()

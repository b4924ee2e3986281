"""Approximate analytics stay inside their stated error; global ranks are exact."""

import math

from pyspark.sql import functions as F

from tillbook.operators.ranking import strictly_beyond_counts
from tillbook.plans import analytics
from tillbook.plans.model import RetailModel


def test_approx_distinct_within_five_percent(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    approx = {
        (r.order_year, r.order_month, r.region): r.customers_estimate
        for r in analytics.approx_distinct_customers_monthly(fact).collect()
    }
    exact = {
        (r.order_year, r.order_month, r.region): r.n
        for r in fact.groupBy("order_year", "order_month", "region")
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def exact_quantile(values, q):
    values = sorted(values)
    k = math.ceil(q * len(values))
    return values[max(k, 1) - 1]


def test_quantiles_within_one_percent(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    got = {r.category: r for r in analytics.order_value_quantiles(fact).collect()}
    values = {}
    for r in fact.where(F.col("revenue_net").isNotNull()).select("category", "revenue_net").collect():
        values.setdefault(r.category, []).append(float(r.revenue_net))
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        assert got[cat].lines == len(vals)
        for q, est in [(0.5, got[cat].median_net), (0.9, got[cat].p90_net)]:
            truth = exact_quantile(vals, q)
            assert abs(est - truth) <= 0.01 * abs(truth) + 1e-9, (cat, q, est, truth)


def test_beyond_counts_with_a_hot_value(spark):
    # One value holds a third of the rows; NULLs are ignored.
    values = [5] * 300 + list(range(600)) + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "v int")
    less = {r.v: r.n_beyond for r in strictly_beyond_counts(df, "v", "less", buckets=16).collect()}
    more = {r.v: r.n_beyond for r in strictly_beyond_counts(df, "v", "greater", buckets=16).collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert less[v] == sum(1 for x in present if x < v)
        assert more[v] == sum(1 for x in present if x > v)


def test_rfm_scores_in_range(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    rows = analytics.rfm_scores(fact).collect()
    assert rows
    for r in rows:
        assert 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
        assert r.r_score is None or 1 <= r.r_score <= 5


def test_cohort_offset_zero_is_full(spark, small_tables):
    fact = RetailModel.from_folder(spark, small_tables).fact
    for r in analytics.cohort_retention(fact).where("month_offset = 0").collect():
        assert r.active_customers == r.cohort_size and str(r.retention) == "1.0000"


def test_hot_key_split_join_equals_plain_join(spark):
    from tillbook.operators.joins import join_splitting_hot_keys

    # Key "h" holds most rows; a NULL key and an unknown key are included.
    big = spark.createDataFrame([("h", i) for i in range(50)] + [("a", 1), (None, 2), ("z", 3)], "k string, v int")
    dim = spark.createDataFrame([("h", "H"), ("a", "A"), ("b", "B")], "dk string, name string")
    for how in ["left", "inner", "left_anti", "left_semi"]:
        split = join_splitting_hot_keys(big, dim, "k", "dk", how, min_rows=10, max_rows=1)
        plain = big.join(dim, big["k"] == dim["dk"], how)
        assert sorted(map(repr, split.collect())) == sorted(map(repr, plain.collect())), how


def test_beyond_counts_bucket_path_equals_window_path(spark, monkeypatch):
    import tillbook.operators.ranking as ranking

    values = [i % 97 for i in range(3000)] + [5] * 1500
    df = spark.createDataFrame([(v,) for v in values], "v int")
    few = {r.v: r.n_beyond for r in ranking.strictly_beyond_counts(df, "v", "greater").collect()}
    monkeypatch.setattr(ranking, "FEW_VALUES", 10)
    many = {r.v: r.n_beyond for r in ranking.strictly_beyond_counts(df, "v", "greater", buckets=8).collect()}
    assert few == many
    assert few[5] == sum(1 for x in values if x > 5)


def test_approx_distinct_is_close(spark, odd_tables):
    fact = RetailModel.from_folder(spark, odd_tables).fact
    keys = ["order_year", "order_month", "region"]
    got = {tuple(r[k] for k in keys): r.customers_estimate
           for r in analytics.approx_distinct_customers_monthly(fact).collect()}
    exact = {tuple(r[k] for k in keys): r.n
             for r in fact.groupBy(*keys).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(0.05 * n, 0.5) for k, n in exact.items())

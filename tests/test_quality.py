"""Checks find planted violations and pass on clean input."""

import datetime as dt

from tillbook.operators import quality
from tillbook.plans import check_jobs


def test_freshness_boundaries(spark):
    now = dt.datetime(2025, 4, 1, 12, 0)
    ages = {"a": 1, "b": 24, "c": 25, "d": 49, "e": 48}
    tables = {
        name: spark.createDataFrame([(now - dt.timedelta(hours=h),)], "loaded_at timestamp")
        for name, h in ages.items()
    }
    tables["empty"] = spark.createDataFrame([], "loaded_at timestamp")
    got = {r.table_name: r.status for r in quality.freshness(tables, now).collect()}
    assert got == {"a": "pass", "b": "pass", "c": "warn", "d": "error", "e": "warn", "empty": "error"}


def test_row_rules_share_one_pass(spark):
    df = spark.createDataFrame(
        [(1, "x", 5), (None, "y", 13), (3, None, 0), (4, "x", None)], "a int, b string, m int"
    )
    rules = [
        quality.Rule("t", "a", "not_null"),
        quality.Rule("t", "b", "not_null"),
        quality.Rule("t", "m", "accepted_values", values=tuple(range(1, 13))),
        quality.Rule("t", "a", "unique"),
        quality.Rule("t", "b", "unique"),
        quality.Rule("t", "m", "expression", violation="m > 10", name="small_m"),
    ]
    got = {(r.column_name, r.check_name): (r.failures, r.status) for r in quality.run_suite({"t": df}, rules).collect()}
    assert got == {
        ("a", "not_null"): (1, "fail"),
        ("b", "not_null"): (1, "fail"),
        ("m", "accepted_values"): (2, "fail"),
        ("a", "unique"): (0, "pass"),
        ("b", "unique"): (1, "fail"),
        ("m", "small_m"): (1, "fail"),
    }


def test_relationships_ignore_null_keys(spark):
    child = spark.createDataFrame([("t1", "p1"), ("t2", None), ("t3", "p9"), ("t3", "p9")], "id string, k string")
    parent = spark.createDataFrame([("p1",), ("p1",)], "k string")
    assert sorted(r.id for r in quality.orphan_rows(child, "k", parent, "k").collect()) == ["t3", "t3"]


def test_suite_on_odd_tables(spark, odd_tables):
    rows = {(r.table_name, r.column_name, r.check_name): r for r in check_jobs.check_suite(spark, odd_tables).collect()}
    assert rows[("raw.sales_txn", "TransactionID", "unique")].status == "fail"
    assert rows[("raw.sales_txn", "TransactionID", "not_null")].status == "fail"
    assert rows[("staging_sales", "transaction_id", "not_null")].status == "pass"
    assert rows[("staging_sales", "product_id", "relationships")].failures > 0
    assert rows[("staging_sales", "discount", "discount_range")].failures > 0
    assert rows[("revenue_fact", "revenue_net", "no_negative_revenue")].failures > 0
    assert rows[("revenue_fact", "transaction_id", "transaction_id_present")].status == "pass"
    for (table, _, check), r in rows.items():
        if table == "date_dimension":
            assert r.status == "pass", (table, check)
    assert len(rows) == len([r for r in quality.DECLARED_RULES])


def test_accepted_values_report_text(spark):
    df = spark.createDataFrame([(13, True), (13, None), (None, False), (2, True)], "m int, flag boolean")
    out = quality.accepted_value_violations(df, "t", [("m", list(range(1, 13))), ("flag", [True])]).collect()
    assert sorted((r.column_name, r.value, r.violations) for r in out) == [("flag", "false", 1), ("m", "13", 2)]

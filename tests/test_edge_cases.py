"""Hand-worked rows that exercise every branch of the cleaning, line and customer rules.

The raw rows below are made up for these tests; expected values were worked
out by hand from the business rules.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillbook.operators import enrich, staging
from tillbook.operators.dedupe import current_customers, latest_per_key
from tillbook.plans import marts
from tillbook.sources.raw import RAW_SCHEMAS

TS = dt.datetime(2025, 1, 2, 3, 0)


def raw(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    width = len(schema.fields)
    padded = [tuple(r) + (None,) * (width - len(r) - 1) + (TS,) if len(r) < width else r for r in rows]
    return spark.createDataFrame(padded, schema)


@pytest.fixture(scope="module")
def model(spark):
    products = raw(spark, "product_catalog", [
        ("p1", "One", "Cat A", "s", "b", 6.00, 9.0, "Premium"),
        ("p2", "Two", "Cat A", "s", "b", 20.00, 25.0, "Mid-Market"),
        ("p3", "Three", "Cat B", "s", "b", 5.00, 8.0, "Budget"),
        ("p4", "Four", "Cat B", "s", "b", 1.00, 2.0, None),
        (None, None, None, None, None, None, None, None),
    ])
    stores = raw(spark, "store_master", [
        ("s1", "Store 1", "Standard", "Spain", "Spain City 1", "Europe", "2020-01-01", 100.0, "M"),
        ("s2", "Store 2", "Outlet", "Spain", "Spain City 2", "Europe", None, None, None),
        (None, "Nobody", None, None, None, None, None, None, None),
    ])
    mapping = spark.createDataFrame([("Spain City 1", "Madrid"), ("Unused City", "X")], RAW_SCHEMAS["city_remap"])
    sales = raw(spark, "sales_txn", [
        ("x1", "2024-01-06", "p1", "c1", "s1", 1.0, 10.05, 10.0, None, "N", None),
        ("x2", "2024-01-10", "p1", "c1", "s1", 2.0, 100.00, 0.25, "2024-02-09", "Y", None),
        ("x3", "2024-01-10", "p2", "c2", "s2", 1.0, 50.00, 1.0, "2024-02-10", "N", None),
        ("x4", "2024-01-15", "p2", "c2", "s2", 2.5, 20.00, 0.0, None, "Y", None),
        ("x5", "2024-01-20", "p9", "c3", "s9", 1.0, 3000.00, 0.0, "2024-01-20", "Y", None),
        ("x6", "2024-02-01", "p3", "c4", "s1", 1.0, 10.00, None, None, "y", None),
        ("x7", "2024-02-29", "p3", "c4", "s1", 1.0, 10.00, 150.0, "2024-02-27", "N", None),
        (None, "2024-02-29", "p3", "c4", "s1", 1.0, 10.00, 0.0, None, "N", None),
    ])
    customers = raw(spark, "customer_master", [
        ("c1", "Ann", "Bo", None, "B2C", "Gold", "Spain", "Europe", "2024-01-02", "Online"),
        ("c2", None, "Lee", None, "B2C", "Gold", "Spain", "Europe", "2024-01-01", "Online"),
        ("c3", "Cy", "Do", None, "B2B", "Gold", "Spain", "Europe", "2022-01-02", "Phone"),
        ("c4", "Di", "Ek", None, "B2B", "Gold", "Spain", "Europe", "2022-01-01", "Phone"),
        ("c5", "Ed", "Fu", None, "B2B", "Gold", "Spain", "Europe", None, "Phone"),
        (None, "No", "Body", None, None, None, None, None, None, None),
    ])
    s = staging.clean_sales(sales)
    p = enrich.product_tiers(staging.clean_products(products))
    st = staging.clean_stores(stores, mapping)
    c = enrich.customer_tenure(staging.clean_customers(customers))
    e = enrich.enrich_sales(s, p, st)
    return {"sales": s, "products": p, "stores": st, "customers": c, "enriched": e}


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_null_keys_vanish(model):
    assert model["sales"].where(F.col("transaction_id").isNull()).count() == 0
    assert model["products"].count() == 4
    assert model["stores"].count() == 2
    assert model["customers"].count() == 5


def test_discount_and_return_flags(model):
    rows = by_key(model["sales"], "transaction_id")
    assert rows["x1"].discount == D("0.100000")
    assert rows["x3"].discount == D("1.000000")
    assert rows["x7"].discount == D("1.500000")
    assert rows["x6"].discount is None
    assert [rows[x].return_flag for x in ["x1", "x2", "x3", "x4", "x5", "x6", "x7"]] == [0, 1, 1, 1, 1, 0, 1]
    assert rows["x6"].is_return is False


EXPECTED_LINES = {
    # sale: gross, net, cogs, profit, margin, lost, band, days
    "x1": ("10.05", "9.05", "6.00", "3.05", "0.3367", "1.01", "Low", None),
    "x2": ("200.00", "150.00", "12.00", "138.00", "0.9200", "50.00", "Moderate", 30),
    "x3": ("50.00", "0.00", "20.00", "-20.00", None, "50.00", "Heavy", 31),
    "x4": ("50.00", "50.00", "50.00", "0.00", "0.0000", "0.00", "No Discount", None),
    "x5": ("3000.00", "3000.00", None, None, None, "0.00", "No Discount", 0),
    "x6": ("10.00", None, "5.00", None, None, None, "Heavy", None),
    "x7": ("10.00", "-5.00", "5.00", "-10.00", "2.0000", "15.00", "Heavy", -2),
}


def test_line_economics(model):
    rows = by_key(model["enriched"], "transaction_id")
    for sale, (gross, net, cogs, profit, margin, lost, band, days) in EXPECTED_LINES.items():
        r = rows[sale]
        got = (r.revenue_gross, r.revenue_net, r.cogs, r.gross_profit, r.gross_profit_margin,
               r.revenue_lost_to_discount)
        want = tuple(None if v is None else D(v) for v in (gross, net, cogs, profit, margin, lost))
        assert got == want, sale
        assert r.discount_band == band, sale
        assert r.days_to_return == days, sale


def test_enriched_types(model):
    types = dict(model["enriched"].dtypes)
    assert types["revenue_net"] == "decimal(18,2)"
    assert types["gross_profit_margin"] == "decimal(18,4)"
    assert types["order_year"] == "int"


def test_orphans_keep_one_row(model):
    r = by_key(model["enriched"], "transaction_id")["x5"]
    assert r.product_id == "p9" and r.category is None and r.region is None


def test_returns_window(model):
    rows = by_key(marts.returns_detail(model["enriched"], model["products"]), "transaction_id")
    assert rows["x2"].return_window_status == "within_return_window"
    assert rows["x3"].return_window_status == "return_window_expired"
    assert rows["x4"].return_window_status == "return_window_expired"
    assert rows["x5"].return_window_status == "within_return_window"
    assert rows["x5"].product_id is None
    assert rows["x7"].return_window_status == "within_return_window"
    assert "x1" not in rows and "x6" not in rows


def test_city_remap(model):
    cities = {r.store_id: r.city for r in model["stores"].collect()}
    assert cities == {"s1": "Madrid", "s2": "Spain City 2"}


EXPECTED_CUSTOMERS = {
    # customer: tenure, transactions, net, aov, return_rate, margin, name
    "c1": ("New", 2, "159.05", "79.53", "0.5000", "0.8868", "Ann Bo"),
    "c2": ("Developing", 2, "50.00", "25.00", "1.0000", "-0.4000", " Lee"),
    "c3": ("Developing", 1, "3000.00", "3000.00", "1.0000", None, "Cy Do"),
    "c4": ("Established", 2, "-5.00", "-2.50", "0.5000", "2.0000", "Di Ek"),
    "c5": ("Established", 0, None, None, "0.0000", None, "Ed Fu"),
}


def test_customer_revenue(model):
    rows = by_key(marts.customer_revenue(model["customers"], model["enriched"]), "customer_id")
    for cid, (band, tx, net, aov, rr, margin, name) in EXPECTED_CUSTOMERS.items():
        r = rows[cid]
        assert r.tenure_band == band, cid
        assert r.total_transactions == tx, cid
        assert r.revenue_net == (None if net is None else D(net)), cid
        assert r.avg_order_value == (None if aov is None else D(aov)), cid
        assert r.return_rate == D(rr), cid
        assert r.gross_profit_margin == (None if margin is None else D(margin)), cid
        assert r.customer_name == name, cid
        assert r.customer_value_tier == "Bronze", cid


def test_monthly_margin_uses_sums(model):
    rows = marts.revenue_monthly(model["enriched"]).where(
        (F.col("order_month") == 2) & (F.col("category") == "Cat B")
    ).collect()
    assert len(rows) == 1 and rows[0].gross_profit_margin == D("3.0000")


@pytest.mark.parametrize(
    "value,tier",
    [("3000.00", "Bronze"), ("3000.01", "Silver"), ("10000.00", "Silver"), ("10000.01", "Gold"),
     ("25000.00", "Gold"), ("25000.01", "Platinum"), (None, "Bronze"), ("-1.00", "Bronze")],
)
def test_value_tier_limits(spark, value, tier):
    from tillbook.functions.labels import customer_value_tier

    df = spark.createDataFrame([(None if value is None else D(value),)], "v decimal(18,2)")
    assert df.select(customer_value_tier(F.col("v"))).first()[0] == tier


def test_calendar(spark):
    cal = marts.date_dimension(spark)
    assert cal.count() == 1096
    rows = by_key(cal, "date_day")
    first = rows[dt.date(2022, 1, 1)]
    assert (first.day_of_week, first.week_of_year, first.is_weekend) == (6, 52, True)
    assert rows[dt.date(2024, 12, 31)].week_of_year == 1
    assert rows[dt.date(2024, 2, 10)].last_day_of_month == dt.date(2024, 2, 29)
    may = rows[dt.date(2024, 5, 5)]
    assert (may.day_of_week, may.month_name, may.day_name) == (0, "May      ", "Sunday   ")
    assert rows[dt.date(2024, 5, 5)].date_key == 20240505


def test_latest_per_key_is_idempotent_and_breaks_ties(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [("a", "x", t1), ("a", "y", t2), ("a", "b", t2), ("a", None, t2), ("b", "z", t1), ("b", "z", t1),
         (None, "q", t2)],
        "id string, v string, loaded_at timestamp",
    )
    once = latest_per_key(df, "id")
    assert sorted(map(tuple, once.collect())) == [("a", "b", t2), ("b", "z", t1)]
    assert sorted(map(tuple, latest_per_key(once, "id").collect())) == sorted(map(tuple, once.collect()))


def test_current_customers_columns(spark, model):
    staged = model["customers"].select(
        "customer_id", "customer_name", "segment", "tier", "country", "region", "join_date", "channel",
        F.lit(TS).alias("loaded_at"),
    )
    assert current_customers(staged).count() == 5


def test_standardize_is_idempotent(spark):
    from tillbook.functions import text

    # Made-up label variants for the test.
    df = spark.createDataFrame(
        [("  home  and living ",), ("TECH & AUDIO",), ("Outdoor And Fitness",), ("Garden  Tools ",), (None,)],
        "v string",
    )
    once = df.select(text.canonical(F.col("v"), text.CATEGORIES).alias("v"))
    twice = once.select(text.canonical(F.col("v"), text.CATEGORIES).alias("v"))
    assert [r.v for r in once.collect()] == ["Home & Living", "Tech & Audio", "Outdoor & Fitness", "Garden Tools", None]
    assert [r.v for r in twice.collect()] == [r.v for r in once.collect()]


def test_channel_type(spark):
    from tillbook.functions.labels import channel_type

    df = spark.createDataFrame([(" mobile app ",), ("Phone",), ("In-Store",), ("ONLINE",), (None,)], "c string")
    assert [r[0] for r in df.select(channel_type(F.col("c"))).collect()] == [
        "Online", "In-Store", "In-Store", "Online", None]


def test_checks_find_the_planted_rows(model):
    from tillbook.operators import quality

    sales, enriched = model["sales"], model["enriched"]
    orphans_product = quality.orphan_rows(sales, "product_id", model["products"], "product_id")
    orphans_store = quality.orphan_rows(sales, "store_id", model["stores"], "store_id")
    assert [r.transaction_id for r in orphans_product.collect()] == ["x5"]
    assert [r.transaction_id for r in orphans_store.collect()] == ["x5"]
    out_of_range = sales.where((F.col("discount") < 0) | (F.col("discount") > 1))
    assert [r.transaction_id for r in out_of_range.collect()] == ["x7"]
    negative = marts.revenue_fact(enriched).where(F.col("revenue_net") < 0)
    assert [r.transaction_id for r in negative.collect()] == ["x7"]
    costly = enriched.where(F.col("cost_price") >= F.col("unit_price")).select("product_id").distinct()
    assert [r.product_id for r in costly.collect()] == ["p2"]
    buyers = marts.revenue_fact(enriched).select("customer_id").distinct()
    idle = model["customers"].select("customer_id").distinct().join(buyers, "customer_id", "left_anti")
    assert [r.customer_id for r in idle.collect()] == ["c5"]

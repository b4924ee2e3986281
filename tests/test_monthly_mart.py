"""The monthly mart stays equal to one computation over everything, and untouched months keep their files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillbook.operators import staging
from tillbook.operators.merge import MergeTarget, latest_versions
from tillbook.plans import marts
from tillbook.plans.change_jobs import incremental_mart_refresh
from tillbook.plans.model import RetailModel
from tillbook.operators import enrich
from tillbook.sources.raw import read_raw

TABLES = ["sales_txn", "product_catalog", "store_master", "city_remap"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def at_once(spark, folder):
    """The mart in one computation, with the general function for lines that may repeat."""
    m = RetailModel.from_folder(spark, folder)
    sales = latest_versions(staging.clean_sales(m.raw.sales_txn, keep_loaded_at=True)).drop("loaded_at")
    return rows(marts.revenue_monthly(enrich.enrich_sales(sales, enrich.product_tiers(m.current_products), m.current_stores)))


def copy_tables(spark, source, target, **changed):
    for name in TABLES:
        changed.get(name, read_raw(spark, source, name)).write.parquet(f"{target}/{name}.parquet")
    return target


def files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_any_split_gives_the_same_mart(spark, odd_tables, tmp_path):
    expected = at_once(spark, odd_tables)
    assert rows(incremental_mart_refresh(spark, odd_tables)) == expected
    assert rows(incremental_mart_refresh(spark, odd_tables, str(tmp_path), days_per_step=400)) == expected
    before = files(tmp_path / "revenue_monthly")
    assert rows(incremental_mart_refresh(spark, odd_tables, str(tmp_path))) == expected  # the last day again
    assert files(tmp_path / "revenue_monthly") == before


def test_a_correction_rewrites_two_months_only(spark, small_tables, tmp_path):
    sales = read_raw(spark, small_tables, "sales_txn")
    newest = sales.agg(F.max("loaded_at")).first()[0]
    old = copy_tables(spark, small_tables, str(tmp_path / "old"))
    location = tmp_path / "location"
    incremental_mart_refresh(spark, old, str(location))
    before = files(location)
    # Made up for the test: one line of March 2023 turns out to belong to August 2023.
    line = sales.where("OrderDate LIKE '2023-03-%' AND TransactionID IS NOT NULL").orderBy("TransactionID").limit(1).withColumns(
        {"OrderDate": F.lit("2023-08-15"), "ReturnDate": F.lit(None).cast("string"), "loaded_at": F.lit(newest + dt.timedelta(days=2))})
    new = copy_tables(spark, small_tables, str(tmp_path / "new"), sales_txn=sales.union(line))
    assert rows(incremental_mart_refresh(spark, new, str(location))) == at_once(spark, new) != at_once(spark, old)
    written = {name.split("month=")[1][:6] for name in files(location).keys() - before.keys() if "month=" in name}
    assert written == {"202303", "202308"}
    assert all(files(location)[name] == when for name, when in before.items() if "month=" in name)


def test_a_stop_between_merge_and_mart_is_made_up_for(spark, small_tables, tmp_path, monkeypatch):
    from tillbook.plans import monthly_mart

    apply = MergeTarget.apply

    def stopped(self, *batch):
        apply(self, *batch)
        raise KeyboardInterrupt

    monkeypatch.setattr(MergeTarget, "apply", stopped)
    with pytest.raises(KeyboardInterrupt):
        incremental_mart_refresh(spark, small_tables, str(tmp_path))
    monkeypatch.undo()
    assert monthly_mart.MonthlyMart(spark, str(tmp_path / "revenue_monthly")).rows().count() == 0
    assert rows(incremental_mart_refresh(spark, small_tables, str(tmp_path))) == at_once(spark, small_tables)


def test_a_changed_product_reaches_old_months(spark, small_tables, tmp_path):
    old = copy_tables(spark, small_tables, str(tmp_path / "old"))
    incremental_mart_refresh(spark, old, str(tmp_path / "location"))
    catalog = read_raw(spark, small_tables, "product_catalog")
    moved = catalog.withColumn("Category", F.when(F.col("ProductID") == "P00001", "Moved").otherwise(F.col("Category")))
    new = copy_tables(spark, small_tables, str(tmp_path / "new"), product_catalog=moved)
    assert rows(incremental_mart_refresh(spark, new, str(tmp_path / "location"))) == at_once(spark, new)


def test_latest_version_sends_each_column_once(spark):
    from tillbook.operators.dedupe import latest_rank

    rows = spark.createDataFrame([("T1", "a", 1, None)], "id string, name string, n int, loaded_at timestamp")
    fields = rows.select(latest_rank(rows.columns, "id").alias("r")).schema["r"].dataType
    assert [f.dataType.typeName() for f in fields].count("string") == 1

"""Laws of the incremental merge, the history table and the quarantine split."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tillbook.operators import history, quarantine, staging
from tillbook.operators.dedupe import current_customers
from tillbook.operators.merge import MergeTarget, day_batches, latest_versions
from tillbook.plans.model import RetailModel


def staged_sales(spark, folder):
    return staging.clean_sales(RetailModel.from_folder(spark, folder).raw.sales_txn, keep_loaded_at=True)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_is_independent_of_batching_and_restartable(spark, small_tables):
    staged = staged_sales(spark, small_tables)
    expected = rows(latest_versions(staged))
    coarse = MergeTarget(spark, tempfile.mkdtemp(prefix="tillbook-merge-")).run(day_batches(staged, 400))
    assert rows(coarse) == expected
    fine = day_batches(staged, 120)
    folder = tempfile.mkdtemp(prefix="tillbook-merge-")
    target = MergeTarget(spark, folder)
    # Stop after two batches, then start again from the commit log.
    target.run(fine[:2])
    restarted = MergeTarget(spark, folder).run(fine)
    assert rows(restarted) == expected
    # Applying a batch again changes nothing.
    last_id, last_batch = fine[-1]
    again = MergeTarget(spark, folder)
    again.apply(last_id + "-again", last_batch)
    assert rows(again.current()) == expected


def test_merge_takes_up_lines_loaded_later_the_same_day(spark, small_tables, tmp_path):
    from tillbook.plans.change_jobs import incremental_sales_merge
    from tillbook.sources.raw import read_raw

    raw = read_raw(spark, small_tables, "sales_txn")
    newest = raw.agg(F.max("loaded_at")).first()[0]
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    raw.where(F.col("loaded_at") < F.lit(newest)).write.parquet(early + "/sales_txn.parquet")
    # Made up for the test: one more line, loaded a moment after the newest one.
    extra = raw.where(F.col("TransactionID").isNotNull()).limit(1).withColumns(
        {"TransactionID": F.lit("late-line"), "loaded_at": F.lit(newest + dt.timedelta(microseconds=1))})
    raw.unionByName(extra).write.parquet(late + "/sales_txn.parquet")
    target = str(tmp_path / "target")
    incremental_sales_merge(spark, early, target)
    merged = rows(incremental_sales_merge(spark, late, target))
    assert merged == rows(latest_versions(staged_sales(spark, late)))
    assert sum(r[0] == "late-line" for r in merged) == 1


def test_history_table_holds_exactly_its_versions(spark, small_tables, tmp_path):
    from tillbook.plans.change_jobs import customer_history_snapshot

    records = staging.clean_customers(RetailModel.from_folder(spark, small_tables).raw.customer_master,
                                      keep_loaded_at=True)
    for _ in range(2):  # a second run leaves the same table
        returned = rows(customer_history_snapshot(spark, small_tables, str(tmp_path)))
        table = spark.read.parquet(str(tmp_path / "customer_history")).select(history.HISTORY_COLUMNS)
        assert rows(table) == returned == rows(history.build_history(records))


def test_history_current_version_is_the_current_record(spark, odd_tables):
    records = staging.clean_customers(RetailModel.from_folder(spark, odd_tables).raw.customer_master,
                                      keep_loaded_at=True)
    built = history.build_history(records)
    current = built.where("is_current").select("customer_id", *history.ATTRIBUTES)
    expected = current_customers(records).select("customer_id", *history.ATTRIBUTES)
    assert rows(current) == rows(expected)
    assert built.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0


def test_history_merge_equals_one_build(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 6)]

    def rec(cid, tier, ts):
        return (cid, "N", "B2C", tier, "X", "R", None, "Online", ts)

    # Made-up customer loads: a tier change, a change back and exact repeats.
    all_rows = [rec("c1", "Gold", t[0]), rec("c1", "Gold", t[1]), rec("c1", "Silver", t[2]),
                rec("c1", "Gold", t[3]), rec("c2", "Member", t[0]), rec("c2", "Member", t[4]),
                rec("c2", "Member", t[4])]
    schema = "customer_id string, customer_name string, segment string, tier string, country string, " \
             "region string, join_date date, channel string, loaded_at timestamp"
    whole = history.build_history(spark.createDataFrame(all_rows, schema))
    first = history.build_history(spark.createDataFrame(all_rows[:2] + all_rows[4:5], schema))
    merged = history.merge_history(first, spark.createDataFrame(all_rows[2:4] + all_rows[5:], schema))
    assert rows(merged) == rows(whole)
    c1 = sorted((r.valid_from, r.tier, r.valid_to) for r in whole.where("customer_id = 'c1'").collect())
    assert c1 == [(t[0], "Gold", t[2]), (t[2], "Silver", t[3]), (t[3], "Gold", None)]
    assert whole.where("customer_id = 'c2'").count() == 1


def test_quarantine_partitions_the_input(spark, odd_tables):
    m = RetailModel.from_folder(spark, odd_tables)
    flagged = quarantine.rule_failures(m.raw.sales_txn, m.products.select("product_id"),
                                       m.customers.select("customer_id"), m.stores.select("store_id"))
    clean, held = quarantine.split(flagged)
    assert clean.count() + held.count() == m.raw.sales_txn.count()
    assert held.count() > 0 and clean.count() > 0


def test_history_global_sort_path_equals_window_path(spark, odd_tables):
    records = staging.clean_customers(RetailModel.from_folder(spark, odd_tables).raw.customer_master,
                                      keep_loaded_at=True)
    assert rows(history.build_history(records, split_hot=True)) == rows(history.build_history(records, split_hot=False))


def test_consecutive_index_is_dense_and_ordered(spark):
    from tillbook.operators.ranking import consecutive_index

    df = spark.createDataFrame([("a", i % 7) for i in range(500)] + [("b", 3)] * 20, "k string, v int")
    out = consecutive_index(df.repartition(9), [F.col("k"), F.col("v")], "_i").orderBy("_i").collect()
    assert [r._i for r in out] == list(range(520))
    assert [(r.k, r.v) for r in out] == sorted((r.k, r.v) for r in df.collect())

"""Physical plans keep the fact table unshuffled for dimension joins, push filters
into the scan, stay inside the JVM, and give the same rows under any partitioning."""

from tillbook.plans import jobs, marts
from tillbook.plans.model import RetailModel
from tillbook.testing import compare_rows, spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_dimensions(spark, small_tables):
    text = plan_text(RetailModel.from_folder(spark, small_tables).enriched)
    # Products and stores; the city-name join is pruned since no city column is used.
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    assert "Sort [" not in text  # no global sort of the sale lines
    assert "PushedFilters: [IsNotNull(TransactionID)]" in text


def test_scan_reads_only_needed_columns(spark, small_tables):
    df = RetailModel.from_folder(spark, small_tables).sales.select("transaction_id", "order_date")
    text = plan_text(df)
    assert "ReadSchema: struct<TransactionID:string,OrderDate:string>" in text


def test_no_python_in_core_plans(spark, small_tables):
    for name in ["enrich_sales", "revenue_monthly", "customer_revenue", "kpi_overview", "dedupe_by_key"]:
        text = plan_text(getattr(jobs, name)(spark, small_tables))
        for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
            assert node not in text, (name, node)


def test_monthly_mart_has_no_row_expansion(spark, small_tables):
    text = plan_text(jobs.revenue_monthly(spark, small_tables))
    assert "Expand" not in text


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    m = RetailModel.from_folder(spark, small_tables)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(marts.revenue_monthly(m.enriched))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(marts.revenue_monthly(m.enriched))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert compare_rows(few, many) == []


def test_shares_and_totals_agree(spark, small_tables):
    from decimal import Decimal

    m = RetailModel.from_folder(spark, small_tables)
    kpi = jobs.kpi_overview(spark, small_tables).first()
    for dim in ["region", "category", "channel"]:
        rows = jobs.revenue_breakdown(spark, small_tables).where(f"dimension = '{dim}'").collect()
        assert sum(r.revenue for r in rows if r.revenue is not None) == kpi.revenue
        assert abs(sum(r.share for r in rows if r.share is not None) - Decimal(1)) <= Decimal("0.0005") * len(rows)
    monthly = marts.revenue_monthly(m.enriched).agg({"revenue_net": "sum"}).first()[0]
    assert monthly == kpi.revenue
    returns = jobs.returns_detail(spark, small_tables).count()
    total_returns = marts.revenue_monthly(m.enriched).agg({"total_returns": "sum"}).first()[0]
    assert returns >= total_returns


def test_year_slicer(spark, small_tables):
    from pyspark.sql import functions as F

    from tillbook.plans import reports

    fact = RetailModel.from_folder(spark, small_tables).fact
    sliced = reports.kpi_overview(fact, years=2024).first()
    direct = reports.kpi_overview(fact.where(F.col("order_year") == 2024)).first()
    assert sliced == direct
    # Comparisons run on all years before the slicer applies.
    growth = reports.yoy_growth(fact, years=[2024]).collect()
    assert [r.order_year for r in growth] == [2024] and growth[0].prior_revenue is not None


def test_published_fact_prunes_years(spark, small_tables):
    import tempfile

    from tillbook.plans import reports

    target = tempfile.mkdtemp(prefix="tillbook-fact-") + "/revenue_fact"
    published = jobs.revenue_fact(spark, small_tables, target=target)
    kpi = reports.kpi_overview(published, years=2024)
    text = plan_text(kpi)
    assert "PartitionFilters: [isnotnull(order_year" in text and "(order_year#" in text
    direct = reports.kpi_overview(RetailModel.from_folder(spark, small_tables).fact, years=2024).first()
    assert kpi.first() == direct


def test_jobs_agree_when_dimensions_are_large_and_keys_hot(spark, small_tables, monkeypatch):
    import tillbook.operators.joins as joins
    from tillbook.plans import check_jobs

    names = ["revenue_monthly_by_channel", "segment_split", "customer_value_matrix"]
    normal = {n: spark_rows(getattr(jobs, n)(spark, small_tables)) for n in names}
    normal["check_relationships"] = spark_rows(check_jobs.check_relationships(spark, small_tables))
    original = joins.hot_keys
    # Pretend no side is small enough to broadcast and any customer with more
    # than five lines is hot, so every customer join takes the split path.
    monkeypatch.setattr(joins, "is_small", lambda df, max_rows=0: False)
    monkeypatch.setattr(joins, "hot_keys", lambda df, key, min_rows=0: original(df, key, 5))
    for n in names:
        assert compare_rows(spark_rows(getattr(jobs, n)(spark, small_tables)), normal[n]) == [], n
    split = spark_rows(check_jobs.check_relationships(spark, small_tables))
    assert compare_rows(split, normal["check_relationships"]) == []


def test_coverage_reads_the_sales_three_times_at_most(spark, small_tables):
    text = plan_text(jobs.coverage_counts(spark, small_tables))
    assert text.split("== Initial Plan ==")[-1].count("sales_txn.parquet") <= 3


def test_reports_show_the_chosen_years(spark, small_tables):
    every = spark_rows(jobs.yoy_growth(spark, small_tables))
    chosen = jobs.monthly_trend(spark, small_tables, years=[2023])
    assert len(every) > 1 and 0 < chosen.count() <= 12
    parts = [jobs.kpi_overview(spark, small_tables, years=[y]).first().revenue for y in (2022, 2023)]
    assert jobs.kpi_overview(spark, small_tables, years=[2022, 2023]).first().revenue == sum(parts)


def shuffled_columns(df) -> list[str]:
    """The columns that each shuffle of rows by key hands on, as written in the plan."""
    import re

    initial = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", initial)


def test_monthly_marts_share_one_summary(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        enriched = RetailModel.from_folder(spark, tables).enriched
        summary = marts.monthly_summary(enriched)
        assert len([k for k in shuffled_columns(summary) if "transaction_id" in k]) == 1
        assert compare_rows(spark_rows(marts.revenue_monthly_of(summary)), spark_rows(marts.revenue_monthly(enriched))) == []
        assert compare_rows(spark_rows(marts.discount_impact_of(summary)), spark_rows(marts.discount_impact(enriched))) == []


def test_channel_mart_shuffles_lines_to_their_customers_twice(spark, small_tables, odd_tables, monkeypatch):
    import tillbook.operators.joins as joins
    from tillbook.plans import reports

    for tables in (small_tables, odd_tables):
        m = RetailModel.from_folder(spark, tables)
        expected = spark_rows(marts.revenue_monthly(reports.with_customer(m.enriched, m.current_customers, ["channel"]), ["channel"]))
        assert compare_rows(spark_rows(jobs.revenue_monthly_by_channel(spark, tables)), expected) == []
    # As if there were too many customers to broadcast: the lines go to them once for
    # the sums and the customers together, and once for the transactions.
    with monkeypatch.context() as patch:
        patch.setattr(joins, "is_small", lambda df, max_rows=0: max_rows != joins.BROADCAST_MAX_ROWS or "channel" not in df.columns)
        limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            keys = shuffled_columns(jobs.revenue_monthly_by_channel(spark, small_tables))
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len([k for k in keys if k.startswith("customer_id")]) == 2

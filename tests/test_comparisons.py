"""Reports that compare two sides, against plain Python over the same lines."""

import collections
import datetime as dt
import decimal
import itertools

import pytest
from pyspark.sql import functions as F

from tillbook.functions import text
from tillbook.operators import staging
from tillbook.operators.enrich import line_measures
from tillbook.operators.merge import latest_versions
from tillbook.plans import baskets, customer_value, jobs, restatement
from tillbook.plans.model import RetailModel


@pytest.fixture(scope="module")
def model(spark, odd_tables):
    return RetailModel.from_folder(spark, odd_tables)


@pytest.fixture(scope="module")
def fact(model):
    return [r.asDict() for r in model.fact.collect()]


def total(values):
    values = [v for v in values if v is not None]
    return sum(values, decimal.Decimal(0)) if values else None


def grouped(rows, *keys):
    out = collections.defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


def share(part, whole):
    return None if not whole or part is None else (decimal.Decimal(part) / whole).quantize(decimal.Decimal("0.0001"), "ROUND_HALF_UP")


def test_restatement_equals_a_look_back_at_each_month_end(spark, model, odd_tables):
    got = grouped([r.asDict() for r in jobs.revenue_restatement(spark, odd_tables).collect()], "as_of")
    staged = staging.clean_sales(model.raw.sales_txn, keep_loaded_at=True)
    net = line_measures(F.col("unit_price"), F.col("quantity"), F.col("discount"), F.lit(None).cast("decimal(10,2)"))["revenue_net"]
    assert max(got)[0] == dt.date(2025, 3, 31)
    for as_of in (dt.date(2022, 3, 31), dt.date(2023, 12, 31), dt.date(2025, 3, 31)):
        known = latest_versions(staged.where(F.col("loaded_at") < F.lit(str(as_of + dt.timedelta(days=1))).cast("timestamp")))
        lines = [r.asDict() for r in known.where("order_date IS NOT NULL").select(
            F.trunc("order_date", "month").alias("m"), net.alias("net"), "is_return").collect()]
        expected = {m: (len(v), total(r["net"] for r in v), total(r["net"] for r in v if r["is_return"])) for (m,), v in grouped(lines, "m").items()}
        assert {r["order_month"]: (r["lines"], r["revenue_net"], r["revenue_returned"]) for r in got[as_of,]} == expected
        before = {r["order_month"]: r["revenue_net"] for r in got.get((as_of.replace(day=1) - dt.timedelta(days=1),), [])}
        for r in got[as_of,]:
            old = before.get(r["order_month"])
            assert r["revenue_change"] == (None if old is None or r["revenue_net"] is None else r["revenue_net"] - old)


def test_later_loads_leave_earlier_month_ends_alone(spark, model):
    staged = staging.clean_sales(model.raw.sales_txn, keep_loaded_at=True)
    early, end = staged.where("loaded_at < '2024-01-01'"), dt.date(2023, 12, 31)
    whole = restatement.revenue_restatement(staged, F.lit("2025-03-31").cast("timestamp")).where(F.col("as_of") <= F.lit(end))
    assert sorted(whole.collect()) == sorted(restatement.revenue_restatement(early, F.lit("2023-12-31").cast("timestamp")).collect())


@pytest.mark.parametrize("block", [3, baskets.BLOCK_PRODUCTS])
def test_cross_sell_counts_every_pair(spark, block):
    # Made-up baskets: one customer bought everything, some bought twice, some lack an id.
    bought = [("all", f"P{k:02}") for k in range(20)] + [(f"c{k}", f"P{k * j % 7:02}") for k in range(30) for j in range(4)]
    rows = bought + bought[:25] + [(None, "P01"), ("c1", None)]
    got = baskets.cross_sell(spark.createDataFrame(rows, "customer_id string, product_id string"), block).collect()
    people = collections.defaultdict(set)
    for customer, product in bought:
        people[customer].add(product)
    both = collections.Counter(pair for p in people.values() for pair in itertools.combinations(sorted(p), 2))
    each = collections.Counter(x for p in people.values() for x in p)
    assert {tuple(r)[:5] for r in got} == {(a, b, n, each[a], each[b]) for (a, b), n in both.items()} and len(got) == len(both)
    for r in got:
        assert r.lift == pytest.approx(r.customers_both * len(people) / (r.customers_a * r.customers_b))


def test_revenue_bridge_adds_up(spark, odd_tables, fact):
    got = {(r.order_year, r.region): r for r in jobs.revenue_bridge(spark, odd_tables).collect()}
    lines = grouped([r for r in fact if r["order_year"] and r["revenue_net"] is not None], "order_year", "region", "product_id")
    sums = {k: [float(total(r[c] for r in v) or 0) for c in ("quantity", "revenue_gross", "revenue_net")] for k, v in lines.items()}
    regions = {k[:2] for k in sums}
    assert got.keys() == {(y, r) for y, r in regions if (y - 1, r) in regions} and any(r is None for _, r in got)
    for (year, region), row in got.items():
        effects = [0.0] * 4
        for product in {k[2] for k in sums if k[1] == region and k[0] in (year, year - 1)}:
            (q, g, n), (q0, g0, n0) = (sums.get((y, region, product), [0, 0, 0]) for y in (year, year - 1))
            if min(q, g, q0, g0) > 0:
                parts = n0 * (q / q0 - 1), n0 * (g / g0 - q / q0), n - n0 * g / g0, 0
            else:
                parts = 0, 0, 0, n - n0
            effects = [a + b for a, b in zip(effects, parts)]
        assert list(row)[4:] == pytest.approx(effects, abs=0.006)
        assert sum(row[4:]) == pytest.approx(float(row.revenue - row.prior_revenue), abs=0.02)


def test_returns_count_once_whatever_their_notes(spark, odd_tables, model, fact):
    got = jobs.returns_by_reason(spark, odd_tables).collect()
    reasons = {}
    for note in sorted(model.raw.return_notes.collect(), key=lambda n: (n.loaded_at, [-ord(c) for c in (n.Reason or "").strip().lower()] or [-10 ** 9])):
        reasons[note.TransactionID] = (note.Reason or "").strip(" ").lower() or None
    returned = grouped([r | {"reason": reasons.get(r["transaction_id"]) if r["transaction_id"] else None} for r in fact if r["is_return"]],
                       "region", "product_id", "reason")
    lines = {k: len(v) for k, v in grouped(fact, "region", "product_id").items()}
    expected = {(*k, len(v), total(r["revenue_net"] for r in v), total(r["gross_profit"] for r in v), share(len(v), lines[k[:2]]))
                for k, v in returned.items()}
    assert {tuple(r) for r in got} == expected
    assert sum(r.returns for r in got) == sum(r["is_return"] for r in fact)


def test_budget_meets_sales_of_any_spelling(spark, odd_tables, model, fact):
    got = jobs.budget_variance(spark, odd_tables).collect()

    def standard(value, labels):
        key = " ".join((value or "").split()).lower().replace(" and ", " & ")
        return value if value is None else next((x for x in labels if x.lower() == key), " ".join(value.split()))

    sides = collections.defaultdict(lambda: ([], []))
    for r in fact:
        if r["order_date"]:
            key = (r["order_year"], r["order_month"], standard(r["region"], text.REGIONS), standard(r["category"], text.CATEGORIES))
            sides[key][0].append(r["revenue_net"])
    latest = {}
    for r in model.raw.revenue_budget.collect():
        ties = [(v is None, v) if v is not None else (True, "") for v in (r.BudgetMonth, r.Region, r.Category)]
        rank = (-r.loaded_at.timestamp(), ties, r.BudgetRevenue is None, r.BudgetRevenue or 0)
        if r.BudgetLineID not in latest or rank < latest[r.BudgetLineID][0]:
            latest[r.BudgetLineID] = (rank, r)
    for _, r in latest.values():
        if r.BudgetMonth:
            key = (int(r.BudgetMonth[:4]), int(r.BudgetMonth[5:7]), standard(r.Region, text.REGIONS), standard(r.Category, text.CATEGORIES))
            sides[key][1].append(None if r.BudgetRevenue is None else decimal.Decimal(str(r.BudgetRevenue)))
    expected = set()
    for key, (sold, planned) in sides.items():
        revenue, budget = total(sold), total(planned)
        variance = None if revenue is None or budget is None else revenue - budget
        expected.add((*key, revenue, budget, variance, share(variance, budget)))
    assert {tuple(r) for r in got} == expected
    assert any(r.revenue is None for r in got) and any(r.budget is None for r in got)


def test_customer_value_uses_nothing_after_the_cutoff(spark, small_tables, tmp_path):
    fact = RetailModel.from_folder(spark, small_tables.replace("sf0.001", "sf0.01")).fact
    predicted = customer_value.predict_value(fact, str(tmp_path))
    quality = customer_value.prediction_quality(predicted, fact)
    assert quality["customers"] >= 1000 and quality["rank_correlation"] >= 0.6 and abs(quality["total_error"]) <= 0.2
    changed = fact.withColumn("revenue_net", F.when(F.col("order_date") >= F.lit(customer_value.CUTOFF), 0).otherwise(F.col("revenue_net")))
    assert sorted(customer_value.predict_value(changed.where("order_date < '2024-09-01'")).collect()) == sorted(predicted.collect())
    assert {r[0] for r in customer_value.predict_value(fact.where("order_date >= '2024-01-01'")).select("predicted_revenue").distinct().collect()} == {0.0}


def quotient(part, whole, digits="0.0001"):
    return None if not whole or part is None else (decimal.Decimal(part) / decimal.Decimal(whole)).quantize(decimal.Decimal(digits), "ROUND_HALF_UP")


def test_product_classes_follow_the_revenue_above(spark, fact, odd_tables):
    revenue = {p: total(r["revenue_net"] for r in v) or 0 for (p,), v in grouped(fact, "product_id").items() if p is not None}
    whole, expected = sum(revenue.values()), {}
    for product, own in revenue.items():
        higher = [v for v in revenue.values() if v > own]
        above = sum(higher)
        name = "A" if above < whole * decimal.Decimal("0.8") else "B" if above < whole * decimal.Decimal("0.95") else "C"
        expected[product] = (own, len(higher) + 1, quotient(above, whole), name)
    got = {r.product_id: (r.revenue, r.revenue_rank, r.share_above, r.abc_class) for r in jobs.product_abc(spark, odd_tables).collect()}
    assert got == expected


def test_customer_deciles_follow_the_customers_above(spark, fact, odd_tables):
    revenue = [total(r["revenue_net"] for r in v) or 0 for (c,), v in grouped(fact, "customer_id").items() if c is not None]
    deciles = collections.defaultdict(list)
    for own in revenue:
        deciles[1 + 10 * sum(v > own for v in revenue) // len(revenue)].append(own)
    whole = sum(revenue)
    got = {r.decile: r for r in jobs.customer_pareto(spark, odd_tables).collect()}
    assert {d: (r.customers, r.revenue, r.share) for d, r in got.items()} == {
        d: (len(v), sum(v), quotient(sum(v), whole)) for d, v in deciles.items()}
    for d, r in got.items():
        assert abs(r.cumulative_share - sum(sum(v) for k, v in deciles.items() if k <= d) / whole) <= decimal.Decimal("0.0001")


def test_store_performance_covers_every_current_store(spark, model, fact, odd_tables):
    sold = grouped(fact, "store_id")
    stores = [r.asDict() for r in model.current_stores.collect()]
    net = {s["store_id"]: total(r["revenue_net"] for r in sold.get((s["store_id"],), [])) for s in stores}
    got = {r.store_id: r for r in jobs.store_performance(spark, odd_tables).collect()}
    assert got.keys() == net.keys()
    for store in stores:
        name = store["store_id"]
        lines, r = sold.get((name,), []), got[name]
        assert (r.lines, r.transactions) == (len(lines), len({x["transaction_id"] for x in lines} - {None}))
        assert r.revenue == net[name]
        assert r.gross_profit_margin == quotient(total(x["gross_profit"] for x in lines), net[name])
        assert r.return_rate == quotient(sum(bool(x["is_return"]) for x in lines), len(lines))
        assert r.revenue_per_sqft == quotient(net[name], store["square_footage"], "0.01")
        rivals = [net[s["store_id"]] for s in stores if s["region"] == store["region"]]
        assert r.region_rank == 1 + sum(v is not None and (net[name] is None or v > net[name]) for v in rivals)

"""Every report against plain Python over the same sale lines, odd rows included."""

import collections
import datetime as dt
from decimal import Decimal

import pytest

from tillbook.plans import check_jobs, jobs
from tillbook.plans.model import RetailModel


@pytest.fixture(scope="module")
def lines(spark, odd_tables):
    """Enriched sale lines, each with the current record of its customer (``c_`` columns, absent if unknown)."""
    model = RetailModel.from_folder(spark, odd_tables)
    people = {r.customer_id: r for r in model.current_customers.collect()}
    out = []
    for row in model.enriched.collect():
        person = people.get(row.customer_id)
        known = {f"c_{c}": person[c] for c in ("channel", "tier", "region")} if person else {}
        out.append(row.asDict() | {"known": person is not None, "c_channel": None} | known)
    return out


def grouped(rows, *keys):
    out = collections.defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


def total(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values, Decimal(0)) if values else None


def over(part, whole, places=4):
    """A rounded quotient, None where it is undefined."""
    if part is None or not whole:
        return None
    return (Decimal(part) / Decimal(whole)).quantize(Decimal(1).scaleb(-places), "ROUND_HALF_UP")


def net(rows):
    return total(rows, "revenue_net")


def ids(rows, column="transaction_id"):
    return len({r[column] for r in rows} - {None})


def returned(rows):
    return [r for r in rows if r["is_return"]]


def margin(rows):
    return over(total(rows, "gross_profit"), net(rows))


def return_rate(rows):
    return over(len(returned(rows)), len(rows))


def same(job, spark, folder, expected):
    got = collections.Counter(map(tuple, job(spark, folder).collect()))
    expected = collections.Counter(expected)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def shares(lines, whole, part, *between):
    """Rows (whole, part, ..., revenue, share of the whole) for each part of each whole."""
    wholes = grouped(lines, *whole)
    for key, rows in grouped(lines, *whole, *part).items():
        yield (*key, *(f(rows) for f in between), net(rows), over(net(rows), net(wholes[key[:len(whole)]])))


def test_discount_impact(spark, odd_tables, lines):
    def average(rows):
        found = [r["discount"] for r in rows if r["discount"] is not None]
        return over(sum(found), len(found)) if found else None

    def kept(rows):
        cogs, revenue = total(rows, "cogs"), net(rows)
        return None if cogs is None else over(revenue - cogs if revenue else None, revenue)

    same(jobs.discount_impact, spark, odd_tables, (
        (*key, ids(rows), total(rows, "revenue_gross"), net(rows), total(rows, "revenue_lost_to_discount"), total(rows, "gross_profit"),
         kept(rows), average(rows))
        for key, rows in grouped(lines, "order_year", "order_month", "region", "category", "discount_band").items()))


def test_performance_by_category_and_region(spark, odd_tables, lines):
    same(jobs.category_performance, spark, odd_tables, (
        (*key, net(rows), total(rows, "gross_profit"), margin(rows), ids(rows), return_rate(rows))
        for key, rows in grouped(lines, "category").items()))
    same(jobs.region_performance, spark, odd_tables, (
        (*key, net(rows), margin(rows), ids(rows), return_rate(rows)) for key, rows in grouped(lines, "region").items()))


def test_channel_shares(spark, odd_tables, lines):
    same(jobs.channel_by_month, spark, odd_tables, shares(lines, ["order_year", "order_month"], ["c_channel"]))
    same(jobs.channel_by_region, spark, odd_tables, shares(lines, ["region"], ["c_channel"]))
    known = [r for r in lines if r["known"]]
    same(jobs.channel_by_loyalty, spark, odd_tables, shares(known, ["c_tier"], ["c_channel"], lambda rows: ids(rows, "customer_id")))


def test_weekend_share(spark, odd_tables, lines):
    days = [r | {"weekend": None if r["order_date"] is None else r["order_date"].weekday() >= 5} for r in lines]
    same(jobs.weekday_weekend_split, spark, odd_tables, (
        (*key, net(rows), over(net(rows), net(lines))) for key, rows in grouped(days, "weekend").items()))


def test_category_mix_shift(spark, odd_tables, lines):
    dated = [r for r in lines if r["order_year"] is not None]
    years, groups = grouped(dated, "order_year"), grouped(dated, "order_year", "category")

    def share(year, category):
        rows = groups.get((year, category))
        return net(rows) / net(years[year,]) if rows and net(rows) is not None else None

    same(jobs.category_mix_shift, spark, odd_tables, (
        (year, category, net(rows), over(net(rows), net(years[year,])),
         None if None in (share(year, category), share(year - 1, category)) else over(share(year, category) - share(year - 1, category), 1))
        for (year, category), rows in groups.items()))


def test_repeat_customers(spark, odd_tables, lines):
    def repeats(rows):
        return sum(len({(r["order_year"], r["order_month"]) for r in mine if r["order_date"]}) > 1 for mine in grouped(rows, "customer_id").values())

    same(jobs.repeat_customer_rate, spark, odd_tables, (
        (*key, ids(rows, "customer_id"), repeats(rows), over(repeats(rows), ids(rows, "customer_id")))
        for key, rows in grouped([r for r in lines if r["customer_id"] is not None], "region").items()))


def test_revenue_per_customer(spark, odd_tables, lines):
    same(jobs.revenue_per_customer, spark, odd_tables, (
        (*key, net(rows), ids(rows, "customer_id"), over(net(rows), ids(rows, "customer_id"), 2))
        for key, rows in grouped([r for r in lines if r["known"]], "c_region").items()))


def test_seasonality(spark, odd_tables, lines):
    months = {key: net(rows) for key, rows in grouped([r for r in lines if r["order_date"]], "order_year", "order_month").items()}

    def row(year, month, revenue):
        of_year = [v for (y, _), v in months.items() if y == year]
        before = months.get((year - 1, month))
        return (year, month, revenue, over(revenue * len(of_year), sum(of_year)), over(None if before is None else revenue - before, before))

    same(jobs.seasonality, spark, odd_tables, (row(*key, revenue) for key, revenue in months.items()))


def test_region_category_scorecard(spark, odd_tables, lines):
    groups = grouped([r for r in lines if r["order_year"] is not None], "order_year", "region", "category")
    revenue = {key: net(rows) for key, rows in groups.items()}

    def row(key, rows):
        mine, before = revenue[key], revenue.get((key[0] - 1, *key[1:]))
        rank = 1 + sum(k[0] == key[0] and v is not None and (mine is None or v > mine) for k, v in revenue.items())
        return (*key, mine, margin(rows), return_rate(rows), over(None if None in (mine, before) else mine - before, before), rank)

    same(jobs.region_category_scorecard, spark, odd_tables, (row(*item) for item in groups.items()))


def test_returns_concentration(spark, odd_tables, lines):
    same(jobs.returns_concentration, spark, odd_tables, (
        (*key, len(returned(rows)), return_rate(rows), net(returned(rows)), total(returned(rows), "gross_profit"),
         over(net(returned(rows)), net(returned(lines)))) for key, rows in grouped(lines, "category", "region").items()))


def test_net_profit(spark, odd_tables, lines):
    same(jobs.net_profit, spark, odd_tables, (
        (r["transaction_id"], r["gross_profit"], r["ship_cost"], None if r["gross_profit"] is None else r["gross_profit"] - (r["ship_cost"] or 0))
        for r in lines))


def test_top_products(spark, odd_tables, lines):
    groups = grouped([r for r in lines if r["product_id"] is not None and r["order_year"] is not None], "order_year", "region", "product_id")
    revenue = {key: net(rows) for key, rows in groups.items()}
    ranked = ((*key, mine, 1 + sum(k[:2] == key[:2] and v is not None and (mine is None or v > mine) for k, v in revenue.items()))
              for key, mine in revenue.items())
    same(jobs.top_products_by_region, spark, odd_tables, (row for row in ranked if row[-1] <= 10))


def test_rolling_store_revenue(spark, odd_tables, lines):
    stores = grouped([r for r in lines if r["store_id"] is not None and r["order_date"] is not None], "store_id")

    def rows():
        for (store,), sold in stores.items():
            days = {day: net(rows) for (day,), rows in grouped(sold, "order_date").items()}
            for day, revenue in days.items():
                spans = []
                for length in (7, 28):
                    within = [v for back in range(length) if (v := days.get(day - dt.timedelta(days=back))) is not None]
                    spans.append(sum(within) if within else None)
                yield (store, day, revenue, *spans)

    same(jobs.rolling_store_revenue, spark, odd_tables, rows())


def test_custom_checks(spark, odd_tables, lines):
    dear = {r["product_id"] for r in lines if None not in (r["cost_price"], r["unit_price"]) and r["cost_price"] >= r["unit_price"]}
    same(check_jobs.check_cost_below_price, spark, odd_tables, ((p,) for p in dear - {None}))
    same(check_jobs.check_transaction_id, spark, odd_tables, ())
    people = {r.customer_id for r in jobs.clean_customers(spark, odd_tables).collect()}
    same(check_jobs.check_customers_without_sales, spark, odd_tables, ((c,) for c in people - {r["customer_id"] for r in lines}))


def test_customer_value_distribution(spark, odd_tables):
    customers = [r.asDict() for r in jobs.customer_revenue(spark, odd_tables).collect()]
    tiers = grouped(customers, "customer_value_tier")

    def mean(rows, column, places):
        found = [r[column] for r in rows if r[column] is not None]
        return over(sum(found), len(found), places) if found else None

    everyone = sum(ids(rows, "customer_id") for rows in tiers.values())
    same(jobs.customer_value_distribution, spark, odd_tables, (
        (*key, ids(rows, "customer_id"), net(rows), mean(rows, "revenue_net", 2), mean(rows, "total_transactions", 1),
         mean(rows, "avg_order_value", 2), mean(rows, "return_rate", 4), over(net(rows), net(customers)), over(ids(rows, "customer_id"), everyone))
        for key, rows in tiers.items()))

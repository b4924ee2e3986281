"""Line measures and ratios agree with exact decimal arithmetic on generated inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions.money import one_minus_ratio, ratio
from tillbook.operators.enrich import line_measures

CENT = Decimal("0.01")
BP = Decimal("0.0001")


def rnd(x, unit):
    return None if x is None else x.quantize(unit, rounding=ROUND_HALF_UP)


def expected(p, q, d, c):
    gross = None if None in (p, q) else p * q
    net = None if None in (p, q, d) else p * q * (1 - d)
    cogs = None if None in (c, q) else c * q
    profit = None if None in (p, d, c, q) else (p * (1 - d) - c) * q
    lost = None if None in (gross, net) else gross - net
    margin = None if None in (c, q, net) or net == 0 else rnd(1 - (c * q) / net, BP)
    return (rnd(gross, CENT), rnd(net, CENT), rnd(cogs, CENT), rnd(profit, CENT), margin, rnd(lost, CENT))


money_values = st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda n: Decimal(n) / 100))
quantities = st.one_of(st.none(), st.just(Decimal(0)), st.integers(-10**6, 10**6).map(lambda n: Decimal(n) / 1000))
discounts = st.one_of(st.none(), st.sampled_from([Decimal("0.125"), Decimal("1"), Decimal("1.5"), Decimal("-0.05")]),
                      st.integers(-10**6, 2 * 10**6).map(lambda n: Decimal(n) / 10**6))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(money_values, quantities, discounts, money_values), min_size=50, max_size=120))
def test_line_measures_are_exact(spark, rows):
    df = spark.createDataFrame(rows, "p decimal(10,2), q decimal(12,3), d decimal(9,6), c decimal(10,2)")
    m = line_measures(F.col("p"), F.col("q"), F.col("d"), F.col("c"))
    names = ["revenue_gross", "revenue_net", "cogs", "gross_profit", "gross_profit_margin", "revenue_lost_to_discount"]
    got = df.select("p", "q", "d", "c", *[m[n].alias(n) for n in names]).collect()
    for r in got:
        assert tuple(r[n] for n in names) == expected(r.p, r.q, r.d, r.c), tuple(r)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**9, 10**9)), min_size=50, max_size=120))
def test_ratios_round_half_away_from_zero(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = df.select("n", "d", ratio(F.col("n"), F.col("d")).alias("r"),
                    one_minus_ratio(F.col("n"), F.col("d")).alias("m")).collect()
    for r in got:
        want = None if r.d == 0 else rnd(Decimal(r.n) / Decimal(r.d), BP)
        want_m = None if r.d == 0 else rnd((Decimal(r.d) - Decimal(r.n)) / Decimal(r.d), BP)
        assert (r.r, r.m) == (want, want_m), tuple(r)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00"))],
                               "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13")]

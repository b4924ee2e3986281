"""Exact money and ratio arithmetic on decimal columns.

Money is ``decimal(18,2)`` and ratios ``decimal(18,4)``, both rounded half
away from zero (``round`` on decimals uses HALF_UP).  Two rules keep results
exact:

* Line measures are computed from unrounded inputs and rounded once; no
  rounded measure is derived from others.
* Every quotient is taken between operands of bounded precision, so Spark's
  decimal division keeps about 20 fractional digits before the final round.
  With ``decimal(38, x)`` operands Spark would keep only six and a quotient
  could be rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(18, 4)
# Operand type for quotients of sums of money.
_SUM_OPERAND = T.DecimalType(18, 2)
# Operand type for quotients of counts.
_COUNT_OPERAND = T.DecimalType(20, 0)

def one() -> Column:
    """The literal 1 as ``decimal(1,0)``, so ``1 - d`` keeps d's scale without widening."""
    return F.lit(1).cast(T.DecimalType(1, 0))

def money(c: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(18,2)``."""
    return F.round(c, 2).cast(MONEY)

def rounded(c: Column, places: int) -> Column:
    """Round a decimal half away from zero to ``places`` as ``decimal(18, places)``."""
    return F.round(c, places).cast(T.DecimalType(18, places))

def ratio(num: Column, den: Column, places: int = 4, operand: T.DecimalType = _SUM_OPERAND) -> Column:
    """``num / den`` rounded to ``places``; NULL when ``den`` is 0 or either is NULL."""
    q = F.try_divide(num.cast(operand), den.cast(operand))
    return rounded(q, places)

def count_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """Quotient of two counts, rounded; NULL when ``den`` is 0."""
    return ratio(num, den, places, _COUNT_OPERAND)

def money_per_count(money_sum: Column, n: Column, places: int = 2) -> Column:
    """A money sum over a count (an average order value), NULL when the count is 0."""
    q = F.try_divide(money_sum.cast(_SUM_OPERAND), n.cast(_COUNT_OPERAND))
    return rounded(q, places)

def one_minus_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``1 - num/den`` from unrounded operands, rounded once; NULL when ``den`` is 0.

    Rounding ``1 - x`` and rounding ``x`` differ on ties, so the subtraction
    happens before the round.
    """
    n = num.cast(_SUM_OPERAND)
    d = den.cast(_SUM_OPERAND)
    q = F.try_divide((d - n).cast(T.DecimalType(19, 2)), d)
    return rounded(q, places)

def sum_money(c: Column) -> Column:
    """Sum of money values (NULLs skipped, NULL when all are NULL) as ``decimal(18,2)``."""
    return F.sum(c).cast(MONEY)

"""Scores, bands and date arithmetic for the reports.

Decimal results are computed exactly from integers and rounded half away
from zero, so no intermediate rounding (as in a decimal ``avg``) can move a
value across a band threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative bigint ``a`` and positive ``b``:
    the remainder is removed first, so the decimal division is exact."""
    whole = (a - a % b).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("bigint")


def round_ratio(num: Column, den: Column | int, places: int = 2,
                type_: str = "decimal(12,2)") -> Column:
    """``num / den`` for integer columns (``den`` > 0), rounded to ``places``
    decimals half away from zero, as an exact decimal; null when ``den`` is 0
    or null. Integer arithmetic only, so large sums stay exact."""
    num = num.cast("bigint")
    den = F.lit(den).cast("bigint") if isinstance(den, int) else den.cast("bigint")
    scale = 10 ** places
    q = floor_div(F.abs(num) * (2 * scale) + den, den * 2) * F.signum(num).cast("bigint")
    value = (q.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")).cast(f"decimal(38,{places})")
    return F.when(den > 0, value.cast(type_))


def tenths(rating: Column | str) -> Column:
    """A one-decimal rating as an integer number of tenths, null as 0."""
    return F.coalesce((_col(rating) * 10).cast("bigint"), F.lit(0).cast("bigint"))


def band(value: Column, cuts: list[tuple[float, str]], default: str,
         inclusive_upper: bool = False) -> Column:
    """Label by the first threshold met.

    ``inclusive_upper=False``: labels for ``value >= cut``, in the order given.
    ``inclusive_upper=True``: labels for ``value <= cut``. Null gets ``default``.
    """
    out = None
    for cut, label in cuts:
        cond = value <= F.lit(cut) if inclusive_upper else value >= F.lit(cut)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def as_date(d: str | _dt.date | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, _dt.date):
        d = d.isoformat()
    return F.to_date(F.lit(d))


def month_index(d: Column) -> Column:
    """Months since year 0: year * 12 + month."""
    return F.year(d) * 12 + F.month(d)


def calendar_months(d: Column | str, as_of: str | _dt.date | Column) -> Column:
    """Month boundaries crossed from ``d`` to ``as_of``; days are ignored."""
    return month_index(as_date(as_of)) - month_index(_col(d))


def yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(d: Column | str, as_of: str | _dt.date | Column) -> Column:
    """Whole years from ``d`` to ``as_of``: the difference of both dates written
    as yyyymmdd integers, divided by 10000 and truncated toward zero (so
    2020-02-29 to 2021-02-28 is 0)."""
    diff = yyyymmdd(as_date(as_of)) - yyyymmdd(_col(d))
    years = F.when(diff >= 0, F.floor(diff / 10000)).otherwise(-F.floor(-diff / 10000))
    return years.cast("int")


def impact_score(rating: Column | str, air_date: Column | str,
                 as_of: str | _dt.date | Column) -> Column:
    """5 x rating (null as 0) + calendar months / 12, exact, to 2 places:
    with the rating in tenths R, (60 R + 10 months) / 120."""
    months = calendar_months(air_date, as_of).cast("bigint")
    return round_ratio(tenths(rating) * 60 + months * 10, 120)


def longevity_score(rating: Column | str, season: Column | str) -> Column:
    """3 x rating (null as 0) + 2 x season, to 2 places."""
    return round_ratio(tenths(rating) * 3 + _col(season).cast("bigint") * 20, 10)


def consistency_score(rating: Column | str, ratings_sum_tenths: Column, ratings_count: Column) -> Column:
    """10 x |rating - mean|, nulls as 0, to 2 places; the mean is
    ``ratings_sum_tenths / (10 * ratings_count)`` (0 when the count is 0)."""
    r = tenths(rating)
    n = ratings_count.cast("bigint")
    s = F.coalesce(ratings_sum_tenths.cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(n > 0, round_ratio(F.abs(r * n - s), n)).otherwise(round_ratio(F.abs(r), 1))


def seniority(enrollment_date: Column | str, as_of: str | _dt.date | Column) -> Column:
    """Completed years since enrollment (the SQL function's rule)."""
    return completed_years(enrollment_date, as_of)


def trunc_div(x: Column | str, d: int) -> Column:
    """Integer division truncated toward zero, as SQL ``div`` on integers."""
    x = _col(x).cast("bigint")
    return ((x - x % F.lit(d)).cast("decimal(38,0)") / F.lit(d).cast("decimal(38,0)")).cast("bigint")

"""Column builders for the measures the analyses share.

Each returns a ``Column`` and works under any grouping. Ratios are rounded
half-up to two places and are NULL when the divisor is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds credited to the bowler, compared after trimming and lower-casing.
CREDITED_KINDS = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """round_half_up(scale * numerator / denominator, 2); NULL on a zero divisor.

    The integer numerator is scaled before the one division, so the double
    quotient sits as close as possible to the exact value before rounding.
    """
    num = _col(numerator)
    if scale != 1:
        num = num * F.lit(scale)
    return F.round(F.try_divide(num, _col(denominator)), 2)


def is_credited(out_name: Column | str) -> Column:
    """True when a dismissal kind counts as a wicket for the bowler; NULL-safe (false)."""
    return F.coalesce(F.lower(F.trim(_col(out_name))).isin(*CREDITED_KINDS), F.lit(False))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def count_when(cond: Column) -> Column:
    """Rows where the condition holds, as a bigint; 0 on no rows in a group."""
    return F.sum(flag(cond)).cast("bigint")


def batting_strike_rate(runs: Column | str, balls: Column | str) -> Column:
    """Runs per 100 balls."""
    return ratio(runs, balls, 100)


def economy_rate(runs: Column | str, balls: Column | str) -> Column:
    """Runs conceded per six balls."""
    return ratio(runs, balls, 6)


def bowling_strike_rate(balls: Column | str, wickets: Column | str) -> Column:
    """Balls per credited wicket; NULL without a wicket."""
    return ratio(balls, wickets)


def boundary_share(boundary_runs: Column | str, runs: Column | str) -> Column:
    """Percent of runs scored in fours and sixes."""
    return ratio(boundary_runs, runs, 100)


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole."""
    return ratio(part, whole, 100)


def is_boundary(runs: Column | str) -> Column:
    return _col(runs).isin(4, 6)


def allrounder_score(runs: Column | str, wickets: Column | str, weight: int = 20) -> Column:
    """Runs plus ``weight`` per credited wicket."""
    return (_col(runs) + F.lit(weight) * _col(wickets)).cast("bigint")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``; a birthday on ``end`` counts as completed.

    Someone born on 29 February completes a year on 1 March in other years.
    """
    s, e = _col(start), _col(end)
    before_birthday = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return F.year(e) - F.year(s) - F.when(before_birthday, 1).otherwise(0)

"""Column helpers shared by the views, reports and audits.

All helpers build JVM-side Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.  Ratios that are rounded half away from zero are computed
exactly with integral division on decimals/longs instead of rounding a binary double.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reporting date that replaces the clock in ages and tenures.
DEFAULT_AS_OF = date(2026, 12, 1)


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted: ``_deleted`` false or NULL (the form views use)."""
    return df.filter(~F.col("_deleted").eqNullSafe(True))


def strict(df: DataFrame) -> DataFrame:
    """Rows whose ``_deleted`` is false; NULL counts as unknown and is dropped (reports)."""
    return df.filter(F.col("_deleted") == F.lit(False))


def z(c: Column) -> Column:
    """NULL as zero."""
    return F.coalesce(c, F.lit(0))


def n_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def month_of_date(c: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(c, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, whatever the session time zone."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    parts = [F.lpad((seconds / size % most).cast("int").cast("string"), 2, "0")
             for size, most in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), F.concat_ws(":", *parts))


def month_of_timestamp(ts: Column) -> Column:
    """First day of a timestamp's month in UTC, as a date."""
    return F.trunc(utc_date(ts), "month")


def age_in_years(dob: Column, as_of: date = DEFAULT_AS_OF) -> Column:
    """Difference in calendar years between the birth date and ``as_of``."""
    return (F.lit(as_of.year) - F.year(dob)).cast("int")


def mean(c: Column) -> Column:
    """Mean of the non-NULL values as a double: exact sum divided by count; NULL if none."""
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


def _round_ratio_sql(num: str, den: str, places: int) -> str:
    # |num| / den rounded half away from zero: floor((2*10^p*|num| + den) / (2*den)),
    # computed with exact integral division, then the sign of num is restored.
    scale = 10 ** places
    return (
        f"(sign({num}) * ((abs({num}) * {2 * scale} + ({den})) div (2 * ({den}))) / {float(scale)})"
    )


def pct_sql(num: str, den: str, places: int = 2) -> str:
    """SQL text of 100*num/den rounded half away from zero; 0 when den is not positive."""
    return (
        f"CASE WHEN ({den}) > 0 THEN {_round_ratio_sql(f'(({num}) * 100)', den, places)} "
        f"ELSE 0.0 END"
    )


def pct(num: str, den: str, places: int = 2) -> Column:
    """100*num/den rounded half away from zero to ``places``; 0 unless den > 0.

    ``num`` and ``den`` are SQL expressions (column names or aggregates) of decimal or
    integral type; a NULL numerator with a positive denominator gives NULL.
    """
    return F.expr(pct_sql(num, den, places)).cast("double")


def round_ratio(num: str, den: str, places: int) -> Column:
    """num/den rounded half away from zero to ``places`` (NULL when den is 0 or NULL)."""
    return F.expr(
        f"CASE WHEN ({den}) <> 0 THEN {_round_ratio_sql(num, den, places)} END"
    ).cast("double")


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half to even, as pandas and numpy do."""
    m = float(10 ** places)
    return F.rint(x * F.lit(m)) / F.lit(m)


def right_closed_band(c: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the band (edges[i], edges[i+1]] holding ``c``; NULL outside every band."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

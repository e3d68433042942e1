"""Reporting periods as column expressions over tables of report requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col_of

# Named periods and how their start is found from a reference date.
PERIOD_STARTS = (("Today", None), ("This Week", "week"), ("This Month", "month"), ("This Year", "year"))


def period_start(period, ref_date) -> Column:
    """Start of 'Today', 'This Week' (Monday), 'This Month' or 'This Year' for ``ref_date``."""
    p, d = col_of(period), col_of(ref_date)
    out = F.lit(None).cast("date")
    for name, unit in reversed(PERIOD_STARTS):
        out = F.when(p == name, d if unit is None else F.trunc(d, unit)).otherwise(out)
    return out


def month_to_date(ref_date) -> tuple[Column, Column]:
    """The default reporting range: the first of the month to the date itself."""
    d = col_of(ref_date)
    return F.trunc(d, "month"), d


def shifted_date(as_of, frequency, k) -> Column:
    """``as_of`` less k weeks, months, quarters or years; the day is clamped to the month's length.

    An unknown frequency leaves the date unchanged.
    """
    d, f, n = col_of(as_of), col_of(frequency), col_of(k)
    return (
        F.when(f == "Weekly", F.date_sub(d, n * 7))
        .when(f == "Monthly", F.add_months(d, -n))
        .when(f == "Quarterly", F.add_months(d, -3 * n))
        .when(f == "Yearly", F.add_months(d, -12 * n))
        .otherwise(d)
    )


def comparison_periods(requests: DataFrame, as_of: str = "as_of", frequency: str = "frequency", n: str = "n") -> DataFrame:
    """Expand each request row into k = 0..n rows with its k-th earlier as-of date ``period_date``.

    The run fails if a row asks for fewer than 0 or more than 4 earlier periods.
    """
    wrong = F.raise_error(F.concat(F.lit("a report compares 0 to 4 earlier periods, not "), F.col(n).cast("string"))).cast("int")
    k = F.explode(F.sequence(F.lit(0), F.when(F.col(n).between(0, 4), F.col(n)).otherwise(wrong))).alias("k")
    return requests.select("*", k).withColumn("period_date", shifted_date(as_of, frequency, F.col("k")))

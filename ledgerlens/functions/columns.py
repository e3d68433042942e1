"""Column expressions for statuses, aging buckets and display formats.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that make a document not outstanding.
CLOSED_STATUSES = ("draft", "void", "paid")

# Overdue buckets of the receivables/payables aging, counted in days past due.
OVERDUE_LABELS = ("Current", "1-15 days", "16-30 days", "31-45 days", ">45 days")
OVERDUE_COLUMNS = ("current", "days_1_15", "days_16_30", "days_31_45", "days_over_45")

# Due-date buckets of bill settlement, counted in days until due (U+2013 dashes).
DUE_LABELS = ("Overdue", "0–30 days", "31–60 days", "61–90 days", ">90 days")
DUE_COLUMNS = ("overdue", "days_0_30", "days_31_60", "days_61_90", "days_over_90")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(c) -> Column:
    """Trim edge white space, lower-case, and join inner runs of spaces with '_'."""
    s = F.regexp_replace(F.lower(col_of(c)), r"^\s+|\s+$", "")
    return F.regexp_replace(s, r"\s+", "_")


def is_open(status, balance) -> Column:
    """Outstanding: status not draft/void/paid (null counts as open) and balance > 0."""
    st = F.coalesce(col_of(status), F.lit(""))
    return (~st.isin(*CLOSED_STATUSES)) & (col_of(balance) > 0)


def overdue_bucket(days) -> Column:
    """Label of days past due (0 is 'Current'); null days give null."""
    d = col_of(days)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= 0, OVERDUE_LABELS[0])
        .when(d <= 15, OVERDUE_LABELS[1])
        .when(d <= 30, OVERDUE_LABELS[2])
        .when(d <= 45, OVERDUE_LABELS[3])
        .otherwise(OVERDUE_LABELS[4])
    )


def due_bucket(days) -> Column:
    """Label of days until due (negative is 'Overdue'); null days give null."""
    d = col_of(days)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d < 0, DUE_LABELS[0])
        .when(d <= 30, DUE_LABELS[1])
        .when(d <= 60, DUE_LABELS[2])
        .when(d <= 90, DUE_LABELS[3])
        .otherwise(DUE_LABELS[4])
    )


def accounting_amount(c) -> Column:
    """'$1,234.50', '($1,234.50)' for negatives and '$0.00' for zero (half-even cents)."""
    a = col_of(c)
    body = F.format_number(F.abs(a), 2)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 0, F.concat(F.lit("($"), body, F.lit(")")))
        .otherwise(F.concat(F.lit("$"), body))
    )


def signed_amount(c) -> Column:
    """'$-1,234.50' style: the sign after the currency symbol."""
    a = col_of(c)
    return F.when(a < 0, F.concat(F.lit("$-"), F.format_number(F.abs(a), 2))).otherwise(
        F.concat(F.lit("$"), F.format_number(a, 2))
    )


def percent_label(c, places: int = 1) -> Column:
    """'97.5%' from a double percentage rounded half-even; null gives 'N/A'."""
    p = col_of(c)
    return F.when(p.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.bround(p.cast("decimal(38,10)"), places).cast("string"), F.lit("%"))
    )


def zero_if_null(c) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def plain_amount(c) -> Column:
    """'-1,234.50': comma thousands separators, two decimals, sign in front."""
    return F.format_number(col_of(c), 2)


def magnitude(c, places: int = 0) -> Column:
    """'$1,235' or '$1,234.50': the absolute amount with 0 or 2 decimals."""
    return F.concat(F.lit("$"), F.format_number(F.abs(col_of(c)), places))


def iso_date(c) -> Column:
    """'yyyy-MM-dd'."""
    return F.date_format(col_of(c), "yyyy-MM-dd")


def day_month_year(c) -> Column:
    """'dd/MM/yyyy'."""
    return F.date_format(col_of(c), "dd/MM/yyyy")


def indent_label(label, depth, width: int = 4) -> Column:
    """The label prefixed with ``width`` spaces per level of depth."""
    return F.concat(F.repeat(F.lit(" " * width), col_of(depth)), col_of(label))

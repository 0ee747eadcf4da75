"""Scalar expressions of the fleet model.

Each helper returns a Spark ``Column`` made of built-in functions, so it stays
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money in reais with cents, as staged; sums of it widen to (20,2).
MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"

# ISO date or date-time: '2024-05-10', '2024-05-10 08:30:00' or
# '2024-05-10T08:30:00', optionally with a fraction of a second.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
# A plain decimal number such as '7', '-7.0', '.5' or '1e3'.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: dt.date) -> Column:
    """The job's reference date as a date literal (constant-folded)."""
    return F.lit(as_of).cast("date")


def parse_id(c: Column | str) -> Column:
    """Text id to long: trimmed, read as a decimal number and truncated toward
    zero, so '7', '7.0' and ' 7 ' all give 7. NULL for text that is not a
    number or is missing; loaders reject such rows before writing."""
    number = F.regexp_replace(F.trim(_col(c)), r"(\.\d{9})\d+$", "$1")
    return number.try_cast("decimal(38,9)").cast("long")


def parse_double(c: Column | str) -> Column:
    """Decimal text to double; NULL when it is not a number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """ISO date or date-time text to a zone-less timestamp.

    A date alone reads as midnight. Text that is not an ISO value, or names an
    impossible day such as 2024-02-30, gives NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_TIMESTAMP),
                  text.try_cast("timestamp_ntz"))


def engine_flag(c: Column | str) -> Column:
    """'true' or 'false' in any case to a boolean; anything else NULL."""
    text = F.lower(F.trim(_col(c)))
    return (F.when(text == "true", F.lit(True))
            .when(text == "false", F.lit(False)))


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(c), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from start to end, as long."""
    return F.datediff(_col(end), _col(start)).cast("long")


def days_in_month(c: Column | str) -> Column:
    """Length of the date's month, 28 to 31."""
    return F.dayofmonth(F.last_day(_col(c))).cast("long")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double when den > 0, else 0."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100, floored at 0; 100 when whole is not positive."""
    p, w = _col(part), _col(whole)
    return (F.when(w > 0, F.greatest(p.cast("double") / w.cast("double") * 100.0,
                                     F.lit(0.0)))
            .otherwise(F.lit(100.0)))

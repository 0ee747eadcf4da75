"""Column expressions shared by the fleet jobs (all JVM-side built-ins)."""

from fleetspark.functions.expressions import (
    MONEY,
    MONEY_SUM,
    as_of_literal,
    days_between,
    days_in_month,
    engine_flag,
    month_start,
    parse_double,
    parse_id,
    parse_timestamp,
    percentage,
    safe_ratio,
)

"""Data-quality checks of every layer.

Each check returns its violations and passes when there are none:

* ``not_null``: rows where the column is NULL;
* ``unique``: each repeated non-NULL value with its count;
* ``accepted_values``: each non-NULL value outside a list, with its count
  (exact text: case and spaces matter);
* ``relationships``: child rows whose non-NULL key has no parent.

``quality_report`` counts the failures of all declared checks. Not-null
counts of one table come from a single aggregate pass; grouped checks
combine map-side before they shuffle, and relationship checks aggregate the
child by key before the anti-join, so a hot key costs one row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.expressions import as_of_literal

# Accepted values of the enumerated columns, as declared by the source.
ACCEPTED_VEHICLE_TYPES = ["Truck", "Van", "Car"]
ACCEPTED_VEHICLE_STATUSES = ["Active", "Sold", "Totaled"]
ACCEPTED_COST_TYPES = ["Preventiva", "Corretiva"]


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None


def _declared_checks() -> list[Check]:
    c: list[Check] = []
    for col in ["vehicle_id", "plate", "type", "status"]:
        c.append(Check("raw_vehicles", col, "not_null"))
    c += [Check("raw_vehicles", "vehicle_id", "unique"),
          Check("raw_vehicles", "plate", "unique"),
          Check("raw_vehicles", "type", "accepted_values", tuple(ACCEPTED_VEHICLE_TYPES)),
          Check("raw_vehicles", "status", "accepted_values", tuple(ACCEPTED_VEHICLE_STATUSES))]
    for col in ["maintenance_id", "vehicle_id", "cost_type", "amount", "entry_date"]:
        c.append(Check("raw_maintenance_costs", col, "not_null"))
    c += [Check("raw_maintenance_costs", "maintenance_id", "unique"),
          Check("raw_maintenance_costs", "cost_type", "accepted_values",
                tuple(ACCEPTED_COST_TYPES)),
          Check("raw_maintenance_costs", "vehicle_id", "relationships",
                parent="raw_vehicles", parent_column="vehicle_id")]
    for col in ["event_id", "vehicle_id", "timestamp", "odometer_value", "engine_status",
                "speed"]:
        c.append(Check("raw_telemetry", col, "not_null"))
    c += [Check("raw_telemetry", "event_id", "unique"),
          Check("raw_telemetry", "vehicle_id", "relationships",
                parent="raw_vehicles", parent_column="vehicle_id")]
    c += [Check("dim_vehicles", "vehicle_id", "not_null"),
          Check("dim_vehicles", "vehicle_id", "unique"),
          Check("maintenance_facts", "maintenance_id", "not_null"),
          Check("maintenance_facts", "vehicle_id", "not_null"),
          Check("maintenance_facts", "maintenance_id", "unique"),
          Check("telemetry_daily", "vehicle_id", "not_null"),
          Check("telemetry_daily", "date", "not_null"),
          Check("downtime_days", "vehicle_id", "not_null"),
          Check("downtime_days", "date", "not_null"),
          Check("downtime_days", "is_available", "not_null"),
          Check("cost_per_km", "vehicle_id", "not_null"),
          Check("cost_per_km", "cost_per_km", "not_null"),
          Check("fleet_availability", "vehicle_id", "not_null"),
          Check("fleet_availability", "availability_rate", "not_null")]
    return c


DECLARED_CHECKS = _declared_checks()
REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Distinct orphan keys of the child with their row counts."""
    keys = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return (child.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .join(keys, column, "left_anti"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column with its NULL count, from one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table}' as table_name",
        f"stack({len(columns)}, {pairs}) as (column_name, failures)")


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for the not-null rules of the three raw tables."""
    out = None
    for table in ["raw_vehicles", "raw_maintenance_costs", "raw_telemetry"]:
        cols = [c.column for c in DECLARED_CHECKS if c.table == table and c.kind == "not_null"]
        part = null_counts(tables[table], table, cols)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", F.col("failures").cast("long"))


UNIQUE_COLUMNS = [("raw_vehicles", "vehicle_id"), ("raw_vehicles", "plate"),
                  ("raw_maintenance_costs", "maintenance_id"), ("raw_telemetry", "event_id")]
ACCEPTED_COLUMNS = [("raw_vehicles", "type", ACCEPTED_VEHICLE_TYPES),
                    ("raw_vehicles", "status", ACCEPTED_VEHICLE_STATUSES),
                    ("raw_maintenance_costs", "cost_type", ACCEPTED_COST_TYPES)]


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.col(column).cast("string").alias("value"), "occurrences")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated value of a column declared unique, with its count."""
    parts = [_labelled(check_unique(tables[t], c), t, c) for t, c in UNIQUE_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unaccepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each value outside its accepted list, with its count."""
    parts = [_labelled(check_accepted_values(tables[t], c, v), t, c)
             for t, c, v in ACCEPTED_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Vehicle ids of jobs and telemetry missing from the vehicle list."""
    vehicles = tables["raw_vehicles"]
    parts = [check_relationships(tables[t], "vehicle_id", vehicles, "vehicle_id")
             .select(F.lit(t).alias("table_name"), "vehicle_id", "occurrences")
             for t in ["raw_maintenance_costs", "raw_telemetry"]]
    return parts[0].unionByName(parts[1])


def _failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table, column, check, failures) for a grouped check."""
    df = tables[check.table]
    if check.kind == "unique":
        failures = check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "accepted_values":
        failures = (check_accepted_values(df, check.column, list(check.values))
                    .agg(F.count(F.lit(1)).alias("failures")))
    elif check.kind == "relationships":
        failures = (check_relationships(df, check.column, tables[check.parent],
                                        check.parent_column)
                    .agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")))
    else:
        raise ValueError(check.kind)
    return failures.select(F.lit(check.table).alias("table_name"),
                           F.lit(check.column).alias("column_name"),
                           F.lit(check.kind).alias("check_name"),
                           F.col("failures").cast("long"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure counts of the given checks over the given tables."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_table.setdefault(c.table, []).append(c.column)
        else:
            parts.append(_failures(c, tables))
    for table, cols in by_table.items():
        parts.append(null_counts(tables[table], table, cols)
                     .select("table_name", "column_name",
                             F.lit("not_null").alias("check_name"),
                             F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checks_of(table: str) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.table == table]


def with_broken_checks(raw: DataFrame, table: str, kept: dict[str, DataFrame],
                       stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The distinct rows of a raw table with ``broken_checks``, the checks each one breaks.

    A value of a unique column that several distinct rows hold breaks the
    check for all of them. ``kept`` has the parent tables, already checked.

    Only rows whose id occurs again can have copies or share it, so the others
    are not shuffled. ``stored`` writes such a small table under a name and
    reads it back, which shows Spark its size before it plans the joins.
    """
    checks = checks_of(table)
    key = next(check.column for check in checks if check.kind == "unique")
    seen = stored(raw.groupBy(F.col(key).alias("_seen")).count().filter("count > 1").select("_seen"), f"{table}_{key}_seen")
    is_seen = F.col(key).eqNullSafe(F.col("_seen"))
    repeated = stored(raw.join(seen, is_seen, "left_semi").distinct(), f"{table}_repeated")
    rows = raw.join(seen, is_seen, "left_anti").unionByName(repeated)
    marked, broken = rows, []
    for check in checks:
        value, found = F.col(check.column), f"_{check.kind}_{check.column}"
        if check.kind == "not_null":
            breaks = value.isNull()
        elif check.kind == "accepted_values":
            breaks = ~value.isin(list(check.values))
        elif check.kind == "unique":
            shared = check_unique(repeated if check.column == key else rows, check.column)
            marked = marked.join(stored(shared.select(check.column, F.lit(True).alias(found)), f"{table}_{check.column}_shared"),
                                 check.column, "left")
            breaks = F.col(found).isNotNull()
        else:
            parents = kept[check.parent].select(F.col(check.parent_column).alias(check.column)).distinct()
            marked = marked.join(parents.withColumn(found, F.lit(True)), check.column, "left")
            breaks = value.isNotNull() & F.col(found).isNull()
        broken.append(F.when(breaks, F.lit(f"{check.column} {check.kind}")))
    return marked.select(*raw.columns, F.array_compact(F.array(*broken)).alias("broken_checks"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared checks over raw and built tables, with failure counts."""
    return run_checks(tables, DECLARED_CHECKS)


def recent_duplicate_events(readings: DataFrame, as_of: dt.date,
                            lookback_days: int = 7) -> DataFrame:
    """Reading ids held by two or more rows within the recent days only.

    ``identical`` compares the smallest and the largest whole row of an id,
    so it combines map-side.
    """
    lo = F.date_sub(as_of_literal(as_of), lookback_days)
    day = F.to_date("timestamp")
    whole = F.struct(*readings.columns)
    return (readings.filter((day >= lo) & (day <= as_of_literal(as_of)))
            .groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .filter(F.col("occurrences") >= 2)
            .select("event_id", "occurrences",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def future_dated_rows(columns: list[tuple[str, str, DataFrame]], as_of: dt.date) -> DataFrame:
    """Rows dated after as_of per (table, column), with the latest such value."""
    parts = []
    for table, column, df in columns:
        future = F.to_date(column) > as_of_literal(as_of)
        parts.append(df.agg(F.count_if(future).alias("rows"),
                            F.max(F.when(future, F.col(column))).alias("latest"))
                     .select(F.lit(table).alias("table_name"),
                             F.lit(column).alias("column_name"),
                             F.col("rows").cast("long"), "latest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

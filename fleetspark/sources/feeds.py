"""Loading the CSV drops into the typed raw tables.

A drop is a CSV file with a header, or a folder of files with the same one.
Fields belong to columns by the header's names, in any order; further columns
are ignored and a missing one fails the load. Lines with more or fewer fields
than the header go to quarantine with their text. Every field is read as text
(nothing is inferred) and an empty field is NULL. The typing rules:

* ids are trimmed, read as a decimal number and truncated toward zero
  ('7', '7.0' and ' 7 ' give 7); a missing or non-numeric id fails the load;
* ``entry_date`` and ``timestamp`` are ISO dates or date-times (a space or a
  'T' between date and time, a date alone meaning midnight); other non-null
  text fails the load;
* ``return_date`` follows the same format, but unreadable text ('soon',
  '2024-02-30') becomes NULL, so the job reads as open;
* ``amount`` is decimal text (other text fails the load); ``odometer_value``
  and ``speed`` are decimal text (other text reads NULL); ``engine_status``
  is 'true' or 'false' in any case;
* text columns are copied unchanged.

A load is checked before anything is written: a failing load raises and the
stored table stays as it was. A missing file also keeps the stored table.
The same rules drive ``parse_errors``, the quarantine report of every field
the loaders cannot read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.expressions import (
    engine_flag,
    parse_double,
    parse_id,
    parse_timestamp,
)
from fleetspark.sources import schemas
from fleetspark.sources.store import TableStore


class FeedLoadError(ValueError):
    """A drop holds a field that its loader must reject."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # id, text, timestamp, lenient_timestamp, amount, double, flag


@dataclass(frozen=True)
class Feed:
    name: str          # feed name, as in the quarantine report
    table: str         # raw table it replaces
    text_schema: object
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()


VEHICLE_FEED = Feed("vehicle_feed", "raw_vehicles", schemas.VEHICLE_FEED, (
    Field("vehicle_id", "id"), Field("plate", "text"), Field("type", "text"),
    Field("status", "text")))

MAINTENANCE_FEED = Feed("maintenance_feed", "raw_maintenance_costs", schemas.MAINTENANCE_FEED, (
    Field("maintenance_id", "id"), Field("vehicle_id", "id"), Field("cost_type", "text"),
    Field("amount", "amount"), Field("entry_date", "timestamp"),
    Field("return_date", "lenient_timestamp")))

TELEMETRY_FEED = Feed("telemetry_feed", "raw_telemetry", schemas.TELEMETRY_FEED, (
    Field("event_id", "id"), Field("vehicle_id", "id"), Field("timestamp", "timestamp"),
    Field("odometer_value", "double"), Field("engine_status", "flag"),
    Field("speed", "double")), partition_by=("event_date",))

FEEDS = (VEHICLE_FEED, MAINTENANCE_FEED, TELEMETRY_FEED)

# Field kinds whose unreadable values stop a load.
FATAL_KINDS = {"id", "timestamp", "amount"}


def typed_column(field: Field) -> Column:
    c = F.col(field.name)
    if field.kind == "id":
        return parse_id(field.name)
    if field.kind in ("timestamp", "lenient_timestamp"):
        return parse_timestamp(c)
    if field.kind in ("amount", "double"):
        return parse_double(c)
    if field.kind == "flag":
        return engine_flag(c)
    return c


def unreadable(field: Field) -> Column | None:
    """True where the text cannot become a typed value (None for text fields)."""
    raw = F.col(field.name)
    if field.kind == "text":
        return None
    if field.kind == "id":
        return typed_column(field).isNull()
    return raw.isNotNull() & typed_column(field).isNull()


BROKEN_LINE = "_broken_line"


def read_drop(spark: SparkSession, path: str, feed: Feed) -> DataFrame | None:
    """The CSV drop at ``path`` as text columns, or None when it is absent.

    All columns of the file are there. ``_broken_line`` holds the text of lines that don't fit the header, NULL in
    all others. Files whose headers differ stop the read.
    """
    try:
        found = spark.read.option("header", True).csv(path).columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    names = feed.text_schema.fieldNames()
    missing = [name for name in names if found.count(name) != 1]
    if missing:
        raise FeedLoadError(f"{feed.name}: {path} has no single column {missing}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*found, BROKEN_LINE]])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN_LINE).csv(path))


def take_drop(store: TableStore, path: str, feed: Feed) -> DataFrame | None:
    """The readable lines of a drop; broken ones go to the quarantine table ``<feed>_broken_lines``.

    The drop is stored as text first: Spark notices a broken line only where
    all of its fields are read.
    """
    lines = read_drop(store.spark, path, feed)
    if lines is None:
        return None
    store.replace(lines, "state", f"drops/{feed.name}")
    lines = store.read("state", f"drops/{feed.name}")
    broken = lines.filter(F.col(BROKEN_LINE).isNotNull()).select(F.col(BROKEN_LINE).alias("line"))
    store.replace(broken, "quarantine", f"{feed.name}_broken_lines")
    return lines.filter(F.col(BROKEN_LINE).isNull()).select(*feed.text_schema.fieldNames())


def typed(feed: Feed, text: DataFrame) -> DataFrame:
    """The drop's rows with every field typed (one row per input row)."""
    cols = [typed_column(f).alias(f.name) for f in feed.fields]
    out = text.select(*cols)
    if "event_date" in feed.partition_by:
        out = out.withColumn("event_date", F.to_date("timestamp"))
    return out


def parse_errors(feed: Feed, text: DataFrame) -> DataFrame:
    """One row per drop row and field the loader cannot read.

    Columns: table_name, row_id (the row's first field as given),
    column_name and value (the raw text). The candidates of a row are built
    as an array and exploded, so the report is a single narrow pass.
    """
    first = feed.fields[0].name
    candidates = []
    for f in feed.fields:
        bad = unreadable(f)
        if bad is None:
            continue
        candidates.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                               F.col(f.name).alias("value"))))
    found = F.filter(F.array(*candidates), lambda x: x.isNotNull())
    return (text.select(F.col(first).alias("row_id"), F.explode(found).alias("_e"))
            .select(F.lit(feed.name).alias("table_name"), "row_id",
                    F.col("_e.column_name").alias("column_name"),
                    F.col("_e.value").alias("value")))


def all_parse_errors(drops: dict[str, DataFrame]) -> DataFrame:
    """The quarantine report over the drops given by feed name."""
    parts = [parse_errors(feed, drops[feed.name]) for feed in FEEDS if feed.name in drops]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate(feed: Feed, text: DataFrame) -> None:
    """Raise FeedLoadError if any field of a fatal kind is unreadable.

    The scan stops at the first bad row found; only the checked columns
    are parsed.
    """
    fatal = [f for f in feed.fields if f.kind in FATAL_KINDS]
    bad = None
    for f in fatal:
        cond = unreadable(f)
        bad = cond if bad is None else bad | cond
    if bad is None:
        return
    sample = text.filter(bad).select(*[f.name for f in fatal]).limit(1).collect()
    if sample:
        raise FeedLoadError(f"{feed.name}: unreadable row {sample[0].asDict()}")


def load(store: TableStore, feed: Feed, text: DataFrame | None) -> int | None:
    """Replace the feed's raw table with the typed drop; rows written.

    Returns None (table kept) when the drop is absent. Raises FeedLoadError,
    writing nothing, when the drop holds an unreadable id, entry date,
    timestamp or amount.
    """
    if text is None:
        return None
    validate(feed, text)
    store.replace(typed(feed, text), "raw", feed.table, feed.partition_by)
    return store.read("raw", feed.table).count()


def load_file(store: TableStore, feed: Feed, path: str) -> int | None:
    """Load the CSV drop at ``path``; None when the file is absent."""
    return load(store, feed, take_drop(store, path, feed))


LOAD_REPORT_SCHEMA = "table_name string, status string, rows_loaded bigint"


def load_feeds(store: TableStore, drops: dict[str, DataFrame | None]) -> DataFrame:
    """Load the three drops in order (vehicles, jobs, telemetry).

    ``drops`` maps a feed name to its text rows, or None for an absent file.
    Stops at the first failed load; tables loaded before it stay replaced.
    Returns (table_name, status, rows_loaded) with status 'replaced' or 'kept'.
    """
    rows = []
    for feed in FEEDS:
        written = load(store, feed, drops.get(feed.name))
        rows.append((feed.table, "kept" if written is None else "replaced", written))
    return store.spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_feed_files(store: TableStore, paths: dict[str, str]) -> DataFrame:
    """``load_feeds`` over CSV files, given by feed name."""
    drops = {feed.name: take_drop(store, paths[feed.name], feed)
             for feed in FEEDS if feed.name in paths}
    return load_feeds(store, drops)


def write_quarantine(store: TableStore, drops: dict[str, DataFrame]) -> DataFrame:
    """Write the parse-error report beside the raw layer and read it back."""
    store.replace(all_parse_errors(drops), "quarantine", "feed_parse_errors")
    return store.read("quarantine", "feed_parse_errors")

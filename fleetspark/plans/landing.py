"""Land nightly drops of readings so that each reading is stored once.

Which event ids are stored is kept as bitmaps: one bit for each id, in buckets
of 32,768. A night reads its drop and the buckets of the ids in it, and never
the readings stored before. Of these it reads only the dates of readings that
were sent again, to tell true copies from those with other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.plans import daily_refresh as dr
from fleetspark.sources.schemas import TELEMETRY_COLUMNS
from fleetspark.sources.store import TableStore

KNOWN_IDS = ("state", "known_event_ids")
RESENDS = "telemetry_resends"
# Buckets are stored in parts, of which a night rewrites those it adds to.
BUCKETS_IN_PART = 1024


def id_bitmaps(readings: DataFrame) -> DataFrame:
    """The event ids that occur: part, bucket and a bitmap of 32,768 bits."""
    return (readings.groupBy(F.bitmap_bucket_number("event_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("event_id")).alias("ids"))
            .select(F.floor(F.col("bucket") / BUCKETS_IN_PART).alias("part"), "bucket", "ids"))


def build_known_ids(store: TableStore) -> None:
    """Note the ids of all stored readings."""
    store.replace(id_bitmaps(dr.read_readings(store)), *KNOWN_IDS, partition_by=("part",))


def with_known(store: TableStore, drop: DataFrame) -> DataFrame:
    """Add ``known``: whether a reading with the event id is stored."""
    bit = F.bitmap_bit_position("event_id")
    byte = F.conv(F.hex(F.substring("ids", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, CAST(bit % 8 AS INT)) & 1") == 1
    bitmaps = store.read(*KNOWN_IDS).select("bucket", "ids")
    return (drop.withColumn("bucket", F.bitmap_bucket_number("event_id"))
            .join(bitmaps, "bucket", "left").withColumn("byte", byte).withColumn("bit", bit)
            .withColumn("known", F.coalesce(is_set, F.lit(False))).drop("bucket", "ids", "byte", "bit"))


def land_once(store: TableStore, drop: DataFrame, night: int) -> None:
    """Store the readings of a night's drop whose event id is new; all others are resends.

    Of several readings with one new id, the one that arrived first is stored
    (of these the earliest, without a timestamp last). Resends go to the
    quarantine table of the night; ``differs`` marks those whose values are not
    those of a stored reading. What to store is staged before anything else
    changes, so a night can be stopped and repeated at any point.
    """
    staged, done = ("state", f"landings/{night}/drop"), ("state", f"landings/{night}/staged")
    first = Window.partitionBy("event_id").orderBy(
        "arrived_at", F.col("timestamp").asc_nulls_last(), "vehicle_id", "odometer_value", "speed", "engine_status")
    if not store.has_marker(*done):
        ranked = with_known(store, drop).withColumn("nth", F.row_number().over(first))
        store.replace(ranked.select(*drop.columns, (~F.col("known") & (F.col("nth") == 1)).alias("is_new"),
                                    F.to_date("timestamp").alias("event_date")), *staged)
        store.put_marker(*done)
    rows = store.read(*staged)
    new, again = rows.filter("is_new").drop("is_new"), rows.filter("NOT is_new").drop("is_new")
    store.replace(new, "raw", _batch(night), partition_by=("event_date",))
    # Kept by themselves, resends are seen to be few, and stored readings with other ids are not shuffled.
    resent = ("state", f"landings/{night}/resent")
    store.replace(again, *resent)
    again = store.read(*resent)
    copies = _stored_copies(store, again)
    same = F.struct(*[again[name] for name in TELEMETRY_COLUMNS]).eqNullSafe(copies["_stored"])
    store.replace(again.join(copies, same, "left").withColumn("differs", F.col("_stored").isNull()).drop("_stored"),
                  "quarantine", f"{RESENDS}/night={night}")
    _add_known_ids(store, new, night)


def _stored_copies(store: TableStore, again: DataFrame) -> DataFrame:
    """Stored readings that have the event id and a date of some resend."""
    stored = dr.on_dates(dr.read_readings(store), dr.dates_of(again, "event_date"), "event_date")
    ids = again.select(F.col("event_id").alias("_id"))
    return (stored.join(ids, F.col("event_id").eqNullSafe(F.col("_id")), "left_semi")
            .select(F.struct(*TELEMETRY_COLUMNS).alias("_stored")).distinct())


def _batch(night: int) -> str:
    return f"{dr.batches_of(dr.RAW_TELEMETRY)[1]}/stream=drops/batch_id={night}"


def _add_known_ids(store: TableStore, new: DataFrame, night: int) -> None:
    added, merged = id_bitmaps(new), ("state", f"landings/{night}/known")
    parts = added.select("part").distinct()
    both = store.read(*KNOWN_IDS).select("part", "bucket", "ids").join(parts, "part", "left_semi").unionByName(added)
    store.replace(both.groupBy("part", "bucket").agg(F.bitmap_or_agg("ids").alias("ids")), *merged, partition_by=("part",))
    store.replace_partitions(store.read(*merged), *KNOWN_IDS, "part")


def landed_readings(store: TableStore, nights: list[int]) -> DataFrame:
    """The readings that the given nights stored, with their time of arrival."""
    columns = [*TELEMETRY_COLUMNS, "arrived_at", "event_date"]
    found = None
    for night in nights:
        rows = store.read("raw", _batch(night)).select(*columns)
        found = rows if found is None else found.unionByName(rows)
    return found

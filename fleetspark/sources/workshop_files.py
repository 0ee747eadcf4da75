"""Merge the CSV files that workshops send into one table of jobs.

Each file has its own column layout, so fields go by the file's header. Quoted
fields may hold commas, doubled quotes and line breaks; a file is cut into
records where a line ends outside of quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sources import feeds, schemas
from fleetspark.sources.store import TableStore

JOBS = ("raw", "workshop_jobs")
ASIDE = ("quarantine", "workshop_records")
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
RECORD = rf'(?:[^"\r\n]++|{QUOTED})++'
FIELD = rf',({QUOTED}|[^,]*)'
COLUMNS = schemas.MAINTENANCE_FEED.fieldNames()


def fields_of(record: Column) -> Column:
    """The fields of a CSV record as text; an empty field is null."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    inside = F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.transform(inside, lambda f: F.when(f != "", f))


def cut_files(files: DataFrame) -> DataFrame:
    """Each distinct file with its header and its records: file_id, received_at, content, header, records, lacking.

    Of files with the same content the first one counts. Blank lines are
    skipped. ``lacking`` marks files without one of the columns.
    """
    records = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)), lambda r: F.trim(r) != "")
    missing = F.array_except(F.array(*map(F.lit, COLUMNS)), F.coalesce("header", F.array().cast("array<string>")))
    return (files.groupBy("content").agg(F.min(F.struct("received_at", "file_id")).alias("_f"))
            .select("_f.*", "content", records.alias("records"))
            .withColumn("header", fields_of(F.get("records", F.lit(0)))).withColumn("lacking", F.size(missing) > 0))


def read_jobs(cut: DataFrame) -> DataFrame:
    """The records of complete files with their typed fields, and ``reason`` telling why one can't be used."""
    rows = (cut.filter("NOT lacking").select("file_id", "received_at", "header", F.posexplode("records").alias("position", "record"))
            .filter("position > 0").withColumn("fields", fields_of(F.col("record"))))
    text = [F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name) for name in COLUMNS]
    rows = rows.select("file_id", "received_at", "position", "record", (F.size("fields") != F.size("header")).alias("uneven"), *text)
    unreadable = reduce(Column.__or__, [feeds.unreadable(f) for f in feeds.MAINTENANCE_FEED.fields if f.kind in feeds.FATAL_KINDS])
    reason = (F.when(F.col("uneven"), "fields don't match the header")
              .when(unreadable, "unreadable id, amount or entry date"))
    typed = [feeds.typed_column(f).alias(f.name) for f in feeds.MAINTENANCE_FEED.fields]
    return rows.select("file_id", "received_at", "position", "record", reason.alias("reason"), *typed)


def merge_workshop_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Store the current row of every job, and set aside what can't be read.

    A job's last good record in the latest file that has one counts. Files and
    records set aside go to quarantine with their text and the reason. Merging
    the same files again gives the same tables.
    """
    cut = cut_files(files)
    store.replace(read_jobs(cut), "state", "workshop_records")
    records = store.read("state", "workshop_records")
    whole = cut.filter("lacking").select("file_id", F.lit(0).alias("position"), F.col("content").alias("text"),
                                         F.lit("file lacks a column").alias("reason"))
    store.replace(whole.unionByName(records.filter("reason IS NOT NULL").select(
        "file_id", "position", F.col("record").alias("text"), "reason")), *ASIDE)
    latest = Window.partitionBy("maintenance_id").orderBy(F.desc("received_at"), F.desc("file_id"), F.desc("position"))
    jobs = (records.filter("reason IS NULL").withColumn("_nth", F.row_number().over(latest)).filter("_nth = 1")
            .select(*COLUMNS, "file_id"))
    store.replace(jobs, *JOBS)
    return store.read(*JOBS)

"""The layered table store: Parquet folders under one root, one per table.

A table lives at ``<root>/<layer>/<name>``; layers are ``raw``, ``staging``,
``intermediate``, ``marts`` and ``quarantine``. Writing a table creates its
layer. Two ways of writing exist:

* ``replace`` swaps the whole table: the new rows are written beside it and
  take its place once they are complete, so a failed write leaves the old
  table as it was. Where the new rows lie is recorded first, so that a swap
  that stops half-way is finished by the next access. The old table moves to ``<root>/replaced``, where it can be
  deleted when nobody needs it any more; one that the same store object wrote
  is deleted at once;
* ``replace_partitions`` rewrites only the date partitions present in the
  given rows (dynamic overwrite). Spark writes the new partitions into a
  staging folder and moves each into place at commit, so a failed write
  leaves the previous table readable.

A table that was written and is gone raises FileNotFoundError on every access;
it never reads as empty or as not yet written.

Overwrite modes are set on each writer, never through the session, so a
session that sets ``partitionOverwriteMode`` cannot turn a full replace into a
partial one or the reverse.

Partitioned writes first group rows by the partition columns with the
``rebalance`` hint: each partition value is written by few tasks (one file
each, not one per task), and adaptive execution splits a very large value
into several advisory-sized tasks and merges small ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("raw", "staging", "intermediate", "marts", "quarantine", "state")
# In the folder of a table without files: the columns that it would have.
EMPTY = "_EMPTY"


def clustered(df: DataFrame, partition_by: tuple[str, ...] | list[str]) -> DataFrame:
    """``df`` grouped by its partition columns for writing (see above)."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class TableStore:
    """Parquet tables under ``root``, addressed by (layer, name)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table was written and committed.

        A committed batch write leaves a ``_SUCCESS`` marker, checked with
        one file-system call; without the marker (writers configured not to
        leave one) the table is probed by reading its schema.
        """
        path = self._settled(layer, name)
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return False
        if fs.exists(hpath.suffix("/_SUCCESS")):
            return True
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    # Markers: tiny files recording a job's progress (a chosen window, a
    # finished step) or a table's schema, each written with one file-system
    # call instead of a Spark job.
    def put_marker(self, layer: str, name: str, text: str = "",
                   replace: bool = False) -> None:
        """Write a marker. A first write goes to a new file that is renamed
        into place, so the marker is either absent or complete; with
        ``replace`` an existing marker is overwritten in place (readers of
        such markers must tolerate a damaged one)."""
        path = self.path(layer, name)
        fs, hpath = self._fs(path)
        if replace:
            self._write_text(hpath, text)
            return
        tmp = hpath.suffix(f".tmp-{uuid.uuid4().hex}")
        self._write_text(tmp, text)
        if not fs.rename(tmp, hpath):
            # Already written by an earlier attempt: keep it, drop our copy.
            fs.delete(tmp, False)

    def has_marker(self, layer: str, name: str) -> bool:
        fs, hpath = self._fs(self.path(layer, name))
        return fs.exists(hpath)

    def _write_text(self, hpath, text: str) -> None:
        out = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def get_marker(self, layer: str, name: str) -> str:
        return self._text_of(self._fs(self.path(layer, name))[1])

    def _text_of(self, hpath) -> str:
        jvm = self.spark.sparkContext._jvm
        stream = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def partition_values(self, layer: str, name: str, column: str) -> list[str]:
        """Values of the top-level partition column, from the folder names
        (one listing call; the default partition of NULL is left out)."""
        fs, hroot = self._fs(self.path(layer, name))
        if not fs.exists(hroot):
            return []
        prefix = f"{column}="
        names = [st.getPath().getName() for st in fs.listStatus(hroot)]
        return [n[len(prefix):] for n in names
                if n.startswith(prefix) and n != f"{prefix}__HIVE_DEFAULT_PARTITION__"]

    def read_partitions(self, layer: str, name: str, column: str, values: list[str],
                        schema=None, levels_above: int = 0) -> DataFrame | None:
        """Only the partitions ``column`` = one of ``values``, found by a path
        glob, so the rest of the table is never listed; None when none of
        them exists. The column may sit under ``levels_above`` others."""
        root = self.path(layer, name)
        fs, hroot = self._fs(root)
        if not values or not fs.exists(hroot):
            return None
        pattern = f"{root}/" + "*/" * levels_above
        pattern += f"{column}={{{','.join(values)}}}"
        found = fs.globStatus(self._fs(pattern)[1])
        if found is None or len(found) == 0:
            return None
        reader = self.spark.read.option("basePath", root)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(pattern)

    def read(self, layer: str, name: str) -> DataFrame:
        """The stored table; FileNotFoundError if there is none."""
        path = self._settled(layer, name)
        if not self._fs(path)[0].exists(self._fs(path)[1]):
            raise FileNotFoundError(f"no table at {path}")
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            empty = self._without_files(path)
            if empty is None:
                raise
            return empty

    def _without_files(self, path: str) -> DataFrame | None:
        """The table of a folder that was written without rows and has no file to tell its columns."""
        fs, mark = self._fs(f"{path}/{EMPTY}")
        if not fs.exists(mark):
            return None
        return self.spark.createDataFrame([], StructType.fromJson(json.loads(self._text_of(mark))))

    def _settled(self, layer: str, name: str) -> str:
        """The path of a table, after finishing a swap that stopped between its two moves."""
        path, record = self.path(layer, name), ("state", f"written/{layer}/{name}")
        fs, target = self._fs(path)
        if not fs.exists(target) and self.has_marker(*record):
            fresh = self.get_marker(*record)
            if not fresh or not fs.exists(self._fs(fresh)[1]):
                raise FileNotFoundError(f"{path} was written but is gone")
            self._move(fresh, path)
        return path

    def sql_of(self, layer: str, name: str) -> str:
        """A query that reads the stored table from any session."""
        fields = self.read(layer, name).schema
        path = self.path(layer, name)
        if self._has_files(path):
            return f"SELECT {', '.join(f'`{field.name}`' for field in fields)} FROM parquet.`{path}`"
        return f"SELECT {', '.join(f'CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`' for field in fields)} WHERE false"

    def publish_view(self, name: str, sql: str, schema: StructType, over: str) -> DataFrame:
        """Keep a view in the staging layer: its SQL, its columns and the folder it reads, and no rows.

        The session gets it as a temporary view; ``read_view`` opens it again
        in any later session.
        """
        self.put_marker("staging", f"{name}.view", json.dumps({"sql": sql, "schema": schema.jsonValue(), "over": over}), replace=True)
        return self.read_view(name)

    def read_view(self, name: str) -> DataFrame:
        """A view of the staging layer; empty if its table was written without rows."""
        kept = json.loads(self.get_marker("staging", f"{name}.view"))
        if kept["over"].startswith(f"{self.root}/"):
            self._settled(*kept["over"].removeprefix(f"{self.root}/").split("/", 1))
        if self._without_files(kept["over"]) is not None and not self._has_files(kept["over"]):
            view = self.spark.createDataFrame([], StructType.fromJson(kept["schema"]))
        else:
            view = self.spark.sql(kept["sql"])
        view.createOrReplaceTempView(name)
        return view

    def _has_files(self, path: str) -> bool:
        fs, folder = self._fs(path)
        return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: tuple[str, ...] | list[str] = ()) -> str:
        """Write ``df`` as the whole table, dropping every earlier row."""
        path = self.path(layer, name)
        fresh = self.path("state", f"writing/{uuid.uuid4().hex}")
        writer = clustered(df, partition_by).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(fresh)
        if not self._has_files(fresh):
            self._write_text(self._fs(f"{fresh}/{EMPTY}")[1], df.schema.json())
        self.put_marker("state", f"written/{layer}/{name}", fresh, replace=True)
        self.take_place(fresh, path, f"{layer}/{name}")
        return path

    def take_place(self, fresh: str, path: str, name: str) -> None:
        """Move a complete table or partition to its path, and what was there aside."""
        fs, target = self._fs(path)
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            self.set_aside(path, name)
        self._move(fresh, path)
        self._written.add(path)

    def set_aside(self, path: str, name: str) -> None:
        """Move a folder to ``replaced``; one in a table that this store object wrote is deleted."""
        fs, folder = self._fs(path)
        aside = self._fs(f"{self.root}/replaced/{name}-{uuid.uuid4().hex}")[1]
        fs.mkdirs(aside.getParent())
        if not fs.rename(folder, aside):
            raise OSError(f"cannot move {path} aside")
        if any(f"{path}/".startswith(f"{written}/") for written in self._written):
            fs.delete(aside, True)

    def folders(self, path: str) -> list[str]:
        """Names of the folders in a folder that hold data; none if it is missing."""
        fs, folder = self._fs(path)
        if not fs.exists(folder):
            return []
        found = [(st.isDirectory(), st.getPath().getName()) for st in fs.listStatus(folder)]
        return [name for is_folder, name in found if is_folder and not name.startswith(("_", "."))]

    def _move(self, source: str, path: str) -> None:
        fs, target = self._fs(path)
        if not fs.rename(self._fs(source)[1], target):
            raise OSError(f"cannot move the new table to {path}")

    def _recorded(self, layer: str, name: str) -> str:
        """The path of a table to add to; from now on its loss is noticed."""
        path = self._settled(layer, name)
        if not self._fs(path)[0].exists(self._fs(path)[1]):
            self._fs(path)[0].mkdirs(self._fs(path)[1])
        self.put_marker("state", f"written/{layer}/{name}")
        return path

    def empty_partitions(self, layer: str, name: str, partitions: list[str]) -> None:
        """Replace partitions, such as ``date=2024-06-30``, by no rows.

        One file without rows is written and copied to each, as a write of its own takes far longer.
        """
        if not partitions:
            return
        empty = self.path("state", f"writing/{uuid.uuid4().hex}")
        none = self.read(layer, name).drop(partitions[0].split("=")[0]).limit(0)
        none.coalesce(1).write.parquet(empty)
        fs, source = self._fs(empty)
        copy = self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy
        for partition in partitions:
            path = f"{self.path(layer, name)}/{partition}"
            target = self._fs(path)[1]
            if fs.exists(target):
                self.set_aside(path, f"{layer}/{name}/{partition}")
            copy(fs, source, fs, target, False, self.spark.sparkContext._jsc.hadoopConfiguration())

    def replace_partitions(self, df: DataFrame, layer: str, name: str,
                           partition_by: str = "date") -> str:
        """Rewrite only the partitions that occur in ``df``; keep the others.

        ``df`` must hold every row that the rewritten partitions should keep.
        """
        path = self._recorded(layer, name)
        (clustered(df, [partition_by]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(path))
        return path

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: tuple[str, ...] | list[str] = ()) -> str:
        path = self._recorded(layer, name)
        writer = clustered(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

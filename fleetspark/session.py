"""Session helpers: the settings every fleet job expects, and shared folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on: zone-less times are read in UTC, ANSI
# arithmetic raises on overflow (money that does not fit decimal(10,2) must
# fail), and adaptive execution re-plans joins and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# On one machine, listing date folders from the driver beats a Spark job, and
# small partitioned tables are written by all cores, as each folder takes time
# of its own. A cluster keeps Spark's defaults, which avoid many small files.
ONE_MACHINE_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}

AS_OF_CONF = "fleetspark.asOf"
AS_OF_VARIABLE = "FLEETSPARK_AS_OF"
WAREHOUSE_CONF = "fleetspark.warehouse"


def build_session(app_name: str = "fleetspark", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session carrying RECOMMENDED_CONF, and for a local
    ``master`` ONE_MACHINE_CONF."""
    builder = SparkSession.builder.appName(app_name)
    local = {}
    if master:
        builder = builder.master(master)
        local = ONE_MACHINE_CONF if master.startswith("local[") or master == "local" else {}
    for key, value in {**RECOMMENDED_CONF, **local, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The job's reference date, resolved once per run.

    An explicit value wins, then the session setting ``fleetspark.asOf``, then
    the environment variable FLEETSPARK_AS_OF, then today's date on the driver.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    if not as_of:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster it is never a machine-local temporary folder: a job that
    needs one and finds none configured stops with an error. A local-mode
    session without one gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; its own temporary
        # folder is shared by all of its tasks.
        path = tempfile.mkdtemp(prefix="fleetspark-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or fleetspark.warehouse)")
    return path.rstrip("/")


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder of the layered table store.

    An explicit root wins, then ``fleetspark.warehouse``; otherwise a new
    folder under the shared checkpoint folder is taken for this run.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/fleetspark-{uuid.uuid4().hex}"

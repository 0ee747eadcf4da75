"""SQL names for the stored tables, such as ``marts.cost_per_km``.

Every layer is a database of the session's catalog, and every table a view
over its folder. A view reads what the folder holds at the time, new dates
included, and fails when the folder is gone; a catalog table over a lost folder
would read as empty.

With a persistent catalog (a Hive metastore) the names stay for all later
sessions. Without one, they last as long as the application; ``open_warehouse``
gives them to another one. If two stores are published, the names lead to the
later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import staging
from fleetspark.plans.refresh import MODELS
from fleetspark.sources.store import TableStore

REPORT_SCHEMA = "schema_name string, relation_name string, stores_rows boolean, row_count bigint"


def publish_names(store: TableStore) -> list[tuple[str, str]]:
    """Give SQL names to what is stored; returns (database, name) of each relation."""
    named = []
    for model in MODELS:
        if model.layer != "staging" and store.exists(model.layer, model.name):
            named.append((model.layer, model.name, store.sql_of(model.layer, model.name)))
        elif model.layer == "staging" and store.exists("raw", model.name):
            query = store.sql_of("raw", model.name)
            named += [("raw", model.name, query),
                      ("staging", staging.view_name(model.name), staging.view_sql(model.name, f"({query})"))]
    for layer in dict.fromkeys(layer for layer, _, _ in named):
        store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for layer, name, query in named:
        store.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")
    return [(layer, name) for layer, name, _ in named]


def open_warehouse(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Name the tables that an earlier application stored under ``root``."""
    return publish_names(TableStore(spark, root))


def named_relations(spark: SparkSession, relations: list[tuple[str, str]]) -> DataFrame:
    """How many rows SQL finds under each name: schema_name, relation_name, stores_rows, row_count."""
    rows = [(layer, name, layer != "staging", spark.sql(f"SELECT count(*) FROM {layer}.{name}").first()[0])
            for layer, name in relations]
    return spark.createDataFrame(rows, REPORT_SCHEMA)

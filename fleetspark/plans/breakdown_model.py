"""A stored model of the chance that a vehicle needs a corrective repair in a month."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.breakdowns import FEATURES
from fleetspark.sources.store import TableStore

MODEL = "breakdown_model"
REGULARISATION = 0.02


def _as_vectors(months: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(months)


def train(store: TableStore, months: DataFrame, month: dt.date) -> None:
    """Learn from the vehicle months before ``month``, and store the model under its name.

    The model is named once it is complete, so that a stopped training leaves the one before.
    """
    known = _as_vectors(months.filter(F.col("month") < F.lit(month))).withColumn("label", F.col("broke_down").cast("double"))
    model = LogisticRegression(regParam=REGULARISATION).fit(known.select("features", "label"))
    path = store.path("state", f"{MODEL}/{month}-{uuid.uuid4().hex}")
    model.save(path)
    store.put_marker("state", f"{MODEL}/{month}", path, replace=True)


def is_trained(store: TableStore, month: dt.date) -> bool:
    return store.has_marker("state", f"{MODEL}/{month}")


def score(store: TableStore, months: DataFrame, month: dt.date, trained_for: dt.date | None = None) -> DataFrame:
    """The risk of each vehicle in ``month`` by the model stored for it, or for an earlier month."""
    model = LogisticRegressionModel.load(store.get_marker("state", f"{MODEL}/{trained_for or month}"))
    scored = model.transform(_as_vectors(months.filter(F.col("month") == F.lit(month))))
    return scored.select("vehicle_id", vector_to_array("probability")[1].alias("risk"), "broke_down")

"""Answering availability questions as they arrive.

Each micro-batch of questions is answered by the batch rule
(``fleetspark.operators.availability.availability_check``) against the
stored workshop jobs, and the answers are written to
``<results>/batch_id=<id>``. Writing by batch id makes a replayed batch
replace its own answers, so a restart from the checkpoint answers every
question exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetspark.operators import availability as av


class AvailabilityAnswers:
    """Answers a stream of (probe_id, vehicle_id, check_date) questions."""

    def __init__(self, maintenance: DataFrame, results_path: str, as_of: dt.date):
        self.maintenance = maintenance
        self.results_path = results_path.rstrip("/")
        self.as_of = as_of

    def process_batch(self, probes: DataFrame, batch_id: int) -> None:
        answers = av.availability_check(probes, self.maintenance, self.as_of)
        (answers.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.results_path}/batch_id={batch_id}"))

    def start(self, stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def answers(self) -> DataFrame:
        """Every answer written so far."""
        spark = self.maintenance.sparkSession
        return spark.read.parquet(self.results_path).drop("batch_id")

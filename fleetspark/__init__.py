"""fleetspark: vehicle-fleet analytics on Spark.

From a vehicle list, workshop (maintenance) jobs and high-frequency tracker
telemetry, the package computes daily driving per vehicle, workshop downtime,
monthly cost per kilometre, monthly availability and point availability
answers, keeps the daily table current as late telemetry arrives, loads CSV
drops and checks data quality at every layer.

Every job is a plain DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

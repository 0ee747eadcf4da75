"""Structured Streaming jobs of the fleet model.

Arriving telemetry is landed in the raw store and folded into the daily
table; arriving availability questions are answered against the stored
workshop jobs. Every job writes through ``foreachBatch`` keyed by the batch
id, or through the file sink, so a query restarted from its checkpoint
neither loses nor repeats a batch.
"""

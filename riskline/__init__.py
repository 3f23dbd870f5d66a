"""Payment risk analytics on Spark.

Parse, validate and deduplicate payment records from a topic, compute
per-user behaviour features, score every payment with explainable additive
rules, raise alerts, answer monitoring questions and manage the lifecycle of
the scored data (archive, daily profiles, verification, expiry), in batch
and as Structured Streaming jobs.
"""

__version__ = "0.1.0"

"""marketlens: marketplace analytics on Spark.

Cleans raw transaction, shipment and seller feeds into typed, partitioned
Parquet; reports sales by day, category, province and seller; measures
conversion funnels; scores sellers and segments buyers; and keeps hourly
live metrics from an event stream with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can push filters and prune columns down to the
scan.  Jobs in :mod:`marketlens.plans.jobs` wire operators to input tables.
"""

__version__ = "0.1.0"

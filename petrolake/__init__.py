"""petrolake: oil-field operations analytics on Apache Spark.

Loads the operational tables (wells, production, telemetry, pumps, sensors,
failures, deliveries and their dimensions) into a date-partitioned Parquet
lake, cleans them, and builds reporting marts for production KPIs, flow-rate
prediction, pump anomaly detection and failure risk, and delivery cost and
delay. Every job is a composition of DataFrame operators, so Catalyst plans
it and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"

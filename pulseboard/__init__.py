"""pulseboard: product analytics for a social feed and messenger, on Spark.

Daily report tables, KPI comparisons, dashboard metrics, cohort retention,
audience and outage investigations, experiment analysis and 15-minute anomaly
alerts, in batch and Structured Streaming, written as DataFrame plans.
"""

__version__ = "0.1.0"

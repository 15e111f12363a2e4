"""alertflow: security-alert analytics on Spark.

Raw alerts from exports, SIEM pages and endpoint event lines are normalized,
enriched with network ownership and reputation feeds, scored by explicit rules
or a random-forest model, and answered with response tables (blocklist,
tickets, notifications, audit) and operational metrics. The same DataFrame
transforms serve batch jobs and Structured Streaming.
"""

__all__ = ["rules", "schemas"]

"""precinct: incident-record analytics on Spark.

Cleans raw incident extracts, derives time, severity and area-frequency
features, scores risk, publishes dashboard summaries, ingests paged API
responses, and trains a class-weighted random forest, all as Spark
DataFrame jobs.
"""

__all__ = ["config", "schemas"]

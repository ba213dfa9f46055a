"""Subscriber analytics on Spark.

Loads a mobile operator's customer, billing and network-session exports,
deduplicates and cleans them, builds per-customer revenue, ARPU and usage
marts, joins them into one wide customer table and reports on it: top
customers, value segments, churn risk, revenue-versus-usage mismatches, data
quality, trends, streaming updates and approximate summaries.
"""

__version__ = "0.1.0"

"""clickledger: product-analytics queries and repeatable warehouse loads on Apache Spark.

The package computes session, channel, revenue and Net Promoter Score analytics,
ingests landed CSV lines, nested JSON payloads and JDBC tables, checks data
quality, and maintains tables through full refresh, append, keep-latest upsert
and validated publishing. Every job is a DataFrame plan that Spark optimises
and distributes; nothing is collected to the driver except small counts.
"""

__all__ = ["session"]

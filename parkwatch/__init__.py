"""parkwatch: parking-violation analytics on Apache Spark.

Drone reports and ticket exports arrive as CSV; they are published to message
topics as JSON, archived as Parquet with Structured Streaming, routed to an
alert topic and an email outbox, and summarised by batch reports. Every step
is a DataFrame transformation built from Spark SQL expressions, so the same
operators serve batch tables and streams.
"""

from parkwatch.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]

"""legwork: delivery-trip ingest, validation and reporting on Apache Spark.

A *job* is one trip by one driver and a *leg* is one stop on it. The package
turns JSON-lines trip records into the ``jobs`` and ``legs`` tables and reports
on them, using DataFrame and Structured Streaming operations only.
"""

from legwork.session import configure

__all__ = ["configure"]

"""eventide: event analytics as composable Spark DataFrame jobs.

Clickstream, sensor, access-log, search and payment analytics: windowed
counts, rankings, stream joins, reconciliation, per-key alerts, late-data
handling, user-defined functions and delivery to external stores. Every
operator is a ``DataFrame -> DataFrame`` function; jobs in ``eventide.plans``
bind them to stored tables.
"""

__version__ = "0.1.0"

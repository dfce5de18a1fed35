"""Real-user web-performance analytics on Spark.

Reads a web-analytics event export (daily and intraday shards of nested
hits), builds the web-vitals summary (one row per session and measurement,
labelled new/returning and engaged/not), and provides audits, behaviour
tables, percentile reports, stored-table refreshes, streaming jobs and models
over the same data.

Layout: `schema` (declared schemas and names), `sources` (readers, stored
tables), `functions` (column expressions), `operators` (extraction, collapse,
labels, summary, percentiles), `plans` (the jobs), `streaming` (Structured
Streaming jobs), `context` (session and shared-folder settings).
"""

__version__ = "0.1.0"

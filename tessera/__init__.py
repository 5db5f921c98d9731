"""tessera: a layered FX-rate and country-indicator warehouse built on Spark.

Landed API responses become validated staging rows; staging is refined into
production tables with latest-per-key selection, a long-to-wide pivot,
derived metrics and keyed upserts; run logs and table statistics become
PASS/WARN quality checks and report frames.

Packages:
    functions  column expressions shared by the operators (JSON, numbers, text, time)
    sources    readers for landed payloads, CSV files and warehouse tables
    operators  DataFrame -> DataFrame building blocks (filters, ranking, pivot, checks ...)
    sinks      writers: append, write modes and versioned publication of tables
    plans      multi-step batch jobs (ingest, refresh, monitoring, replay)
    streaming  Structured Streaming versions of the ingest and rollup jobs
    jobs       entry points taking (spark, warehouse_root) that read the warehouse tables
"""

__version__ = "0.1.0"

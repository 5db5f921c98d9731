"""Entry points of the warehouse jobs and reports.

Every function here takes ``(spark, root)`` -- a session and the folder holding
the warehouse tables as ``<root>/<table>.parquet`` -- plus keyword parameters,
and returns a DataFrame. Jobs that write (ingest, refresh, monitoring) leave the
warehouse as it is and write to a fresh folder below the session's
``spark.checkpoint.dir``, unless their ``out`` names the warehouse itself.

``as_of`` is the run's logical time: jobs never read the clock, so a run can be
repeated or replayed exactly. It defaults to :data:`DEFAULT_AS_OF`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tessera.session import new_run_dir, use_shared_checkpoints, use_utc
from tessera.sources.tables import Warehouse

DEFAULT_AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def open_warehouse(spark: SparkSession, root: str, writes: str | None = None, out: str | None = None) -> Warehouse:
    """Pin the session to UTC and open the warehouse.

    ``writes`` names a run that writes output: to ``out`` if given, else to a fresh run folder.
    """
    use_utc(spark)
    use_shared_checkpoints(spark)
    return Warehouse(spark, root, out or (new_run_dir(spark, writes) if writes else None))

"""Multi-step batch jobs: ingest, refresh, monitoring and replays.

Each plan composes operators, writes its outputs through ``tessera.sinks`` and
returns DataFrames over what it wrote, so a caller's action does not recompute
the upstream work.
"""

"""Structured Streaming versions of the rate ingest and the rate/run rollups.

Each stream keeps its progress in a checkpoint folder and writes every
micro-batch idempotently (the batch id names what it writes), so a restart
replays an unfinished batch in place: nothing is skipped or counted twice.
"""

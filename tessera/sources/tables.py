"""The warehouse: named tables under one root, grouped into three layers.

A table is the Parquet data of one or more folders. It starts as ``<root>/<name>.parquet``
(a file or a folder of files). Jobs write new rows into new folders and then make them
part of their tables with a commit: a small numbered file that names, for every table
written so far, the folders holding its rows. Readers follow the newest commit, so all
changes of a commit become visible together, and a job that stops before its commit
leaves every table as it was. Nothing is copied to append, and nothing is deleted.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.sinks import storage

COMMITS = "_commits"
_COMMITTING = threading.Lock()


class ChangedTableError(RuntimeError):
    """Another job has replaced a table since this one read it."""


class Warehouse:
    """Table access for one warehouse root; jobs write below ``out``, which may be the root itself.

    A separate output root starts from the tables as they stand under ``root`` and leaves
    those untouched.
    """

    def __init__(self, spark: SparkSession, root: str, out: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.out = out.rstrip("/") if out else None

    def _folders(self) -> dict[str, list[str]]:
        """The folders of every table written so far."""
        for base in (self.out, self.root):
            numbers = storage.list_names(self.spark, f"{base}/{COMMITS}", "") if base else []
            if numbers:
                tables = json.loads(storage.read_text(self.spark, f"{base}/{COMMITS}/{max(numbers)}"))
                return {name: [f if f.startswith("/") or ":/" in f else f"{base}/{f}" for f in folders]
                        for name, folders in tables.items()}
        return {}

    def _original(self, name: str) -> list[str]:
        path = f"{self.root}/{name}.parquet"
        return [path] if storage.exists(self.spark, path) else []

    def paths(self, name: str) -> list[str]:
        """Every folder or file that holds rows of a table; none if the table does not exist."""
        return self._folders().get(name) or self._original(name)

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema (no inference)."""
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} not found under {self.root}")
        return self.read_folders(name, paths)

    def read_folders(self, name: str, paths: list[str]) -> DataFrame:
        schema = schemas.TABLES.get(name)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)

    def read_or_empty(self, name: str) -> DataFrame:
        """A table that need not exist yet (any other error propagates)."""
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], schemas.TABLES[name])

    def new_ids(self, name: str) -> Column:
        """Ids above every one the table holds (unique, not consecutive)."""
        top = self.read(name).agg(F.max("id")).first()[0] if self.exists(name) else None
        return F.monotonically_increasing_id() + F.lit((top or 0) + 1)

    def write(self, name: str, rows: DataFrame, label: str | None = None) -> str:
        """Write rows of a table into a new folder, which readers don't see before a commit.

        With a ``label`` the folder is the same for every attempt at a step, and a later
        attempt replaces what an earlier one left.
        """
        if not self.out:
            raise RuntimeError("this warehouse has no output root")
        folder = f"{self.out}/{name}/{label or uuid.uuid4().hex[:12]}"
        rows.write.mode("overwrite" if label else "errorifexists").parquet(folder)
        return folder

    def commit(self, added: dict[str, str], replaced: dict[str, list[str]] | None = None) -> None:
        """Make new folders part of their tables, in place of the ``replaced`` ones, all at once.

        Rows that others appended since the ``replaced`` folders were read stay in the table.
        """
        with _COMMITTING:
            tables = self._folders()
            for name, folder in added.items():
                before, gone = tables.get(name) or self._original(name), (replaced or {}).get(name, [])
                if not set(gone) <= set(before):
                    raise ChangedTableError(f"{name} was replaced by another job")
                tables[name] = [path for path in before if path not in gone] + [folder]
            own = f"{self.out}/"
            text = json.dumps({name: [f.removeprefix(own) for f in folders] for name, folders in tables.items()})
            numbers = storage.list_names(self.spark, own + COMMITS, "")
            storage.write_new_text(self.spark, f"{own}{COMMITS}/{int(max(numbers, default='0')) + 1:012d}", text)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table, with new ids in front."""
        self.commit({name: self.write(name, rows.select(self.new_ids(name).alias("id"), "*"))})

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Register tables as temporary views under their own names."""
        names = names or list(schemas.WAREHOUSE_LAYERS)
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

"""Words, hashes and intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import new_run_dir


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a text: runs without space, tab or line breaks; none for null."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """XXH64 of words, remembered for up to ``size`` distinct ones."""

    def __init__(self, size: int = 500_000):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.size:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words (empty if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


_tables: dict[str, dict] = {}


def worker_table(make: Callable, *arguments):
    """What ``make`` returns, made once per worker process and kept until the worker turns to another function."""
    kept = next(iter(_tables.values()), {})
    if arguments not in kept:
        kept[arguments] = make(*arguments)
    return kept[arguments]


def begin(function: str) -> None:
    """Forget the tables of the function that this worker process ran before, unless it is the same."""
    if function not in _tables:
        _tables.clear()
        _tables[function] = {}


def map_rows(df: DataFrame, columns: dict[str, Column], schema: str | StructType,
             function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]) -> DataFrame:
    """Run ``function`` over Arrow batches of just the given columns, named as given.

    Worker processes outlive a stage, so they give back what it needed before the next one.
    """
    owner = f"{function.__module__}.{function.__qualname__}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(owner)
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.select(*[column.alias(name) for name, column in columns.items()]).mapInArrow(run, schema)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps then start from stored rows, also after the loss of an executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_marks(keys: DataFrame, bits: int) -> bytes:
    """2^``bits`` bits, of which those are set that the lowest bits of ``keys`` (one column, hashes without nulls) name."""
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    marked = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))
    table = bytearray(1 << bits - 3)
    for bucket, marks in marked.collect():
        table[(bucket - 1) * len(marks):bucket * len(marks)] = marks
    return bytes(table)


def marked(table: bytes, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` have their bit set in a table of :func:`key_marks`."""
    slots = keys & 8 * len(table) - 1
    return np.frombuffer(table, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0


def may_be_in(keys: DataFrame, bits: int = 26) -> Callable[[Column], Column]:
    """A condition on a 64-bit key that holds for all ``keys`` (one column, hashes without nulls) and few others.

    It looks at 2^``bits`` bits (8 MB) whatever the number of keys. For whole tables see
    :func:`rows_with`.
    """
    shared = keys.sparkSession.sparkContext.broadcast(key_marks(keys, bits))

    @F.pandas_udf("boolean")
    def held(column: pd.Series) -> pd.Series:
        return pd.Series(marked(shared.value, column.to_numpy()))

    return held


def rows_with(keys: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """A function that takes a table and its key column, and returns the rows with one of ``keys`` and few others.

    Rows that a later join or count would drop can so go before they are shuffled. ``keys``
    is one column of 64-bit hashes without nulls, stored already, as it is read twice. At
    least 16 bits a key, 32 MB at most, are sent to the executors; beyond 16 million keys
    more other rows stay.
    """
    bits = min(28, max(15, (16 * keys.count()).bit_length()))
    shared = keys.sparkSession.sparkContext.broadcast(key_marks(keys, bits))

    def held(df: DataFrame, key: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(marked(shared.value, batch.column(key).to_numpy())))

        return map_rows(df, {name: df[name] for name in df.columns}, df.schema, run)

    return held


def text_key(*columns: Column) -> Column:
    """A 64-bit key of a text (and what else a verdict depends on), telling apart rows that share an id."""
    return F.xxhash64(*columns)


def join_verdicts(docs: DataFrame, key: Column, verdicts: DataFrame, how: str = "left") -> DataFrame:
    """``doc`` (the whole row as a struct) beside the verdict on its ``doc_id`` and ``text_key``.

    ``verdicts`` holds each pair of them once. Columns of ``docs`` cannot clash with
    those of ``verdicts``, and null ids match each other.
    """
    rows = docs.select(F.struct("*").alias("doc"), docs["doc_id"].alias("doc_id_"), key.alias("text_key_"))
    return rows.join(verdicts, rows["doc_id_"].eqNullSafe(verdicts["doc_id"])
                     & (rows["text_key_"] == verdicts["text_key"]), how)


def with_text(rows: DataFrame, docs: DataFrame, changed: Column, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``rows.doc``, with ``text`` and its length put in where ``changed``."""
    new = {"text": text, "n_chars": F.length(text)}
    return rows.select(*[
        (F.when(changed, new[f.name]).otherwise(F.col("doc")[f.name]).cast(f.dataType) if f.name in new
         else F.col("doc")[f.name]).alias(f.name) for f in docs.schema.fields])

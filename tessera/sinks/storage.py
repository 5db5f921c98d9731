"""File-system access through the Hadoop FileSystem the session already uses.

Paths may be local, HDFS or object-store URIs; nothing here touches a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a one-line file that readers see whole or not at all.

    The text goes to a temporary name first and is renamed to ``path``, which
    must not exist yet; nothing is overwritten or deleted.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}")


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the entries of ``folder`` starting with ``prefix`` (empty if the folder is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p)
            if str(st.getPath().getName()).startswith(prefix) and not str(st.getPath().getName()).endswith(".tmp")]

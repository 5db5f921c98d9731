"""Document quality rules, with line frequencies counted across documents.

A line that many different documents of one host repeat is boilerplate. It is
taken out, and a document of which too little is left is rejected, as are
documents that fail the rules on their own text (too few words, too much of the
text repeated).

Copies of one document are not evidence of boilerplate. Documents with the same words
in the same order, apart from case (A-Z) and white space, therefore count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import WordHashes, join_verdicts, map_rows, materialise, text_key, window_hashes, with_text

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
DIGITS = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    ``min_words``: fewest words of a document. ``max_repeat_pct``: largest share of
    words in repeated windows. ``max_documents``: most different documents of a host
    that may share a line. ``min_left_pct``: smallest share of words outside
    boilerplate lines.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    max_documents: int = 50
    min_left_pct: int = 10


def repeated_words(windows: np.ndarray, width: int = WINDOW) -> int:
    """Words lying in windows that occur twice or more."""
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(windows) + width, np.int64)
    at = np.flatnonzero(again)
    edges[at] += 1
    edges[at + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None, host: str | None, hashes: WordHashes) -> tuple:
    """Statistics of one text, a hash of all its words, and per non-blank line its place, key within the host and words."""
    text = text or ""
    data = text.encode()
    words = data.split()
    windows = window_hashes(hashes.of(words), WINDOW)
    site = b"-" if host is None else b"+" + host.encode()
    seen, repeats, places, keys, sizes = set(), 0, [], [], []
    for place, line in enumerate(data.split(b"\n")):
        own = line.lower().translate(DIGITS).split()
        if own:
            repeats += line in seen
            seen.add(line)
            places.append(place)
            keys.append(xxhash.xxh64_intdigest(b" ".join([site, *own])))
            sizes.append(len(own))
    whole = xxhash.xxh64_intdigest(b" ".join(data.lower().split()))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(windows), whole, places, keys, sizes)


def _measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        found = [measure(text.as_py(), host.as_py(), hashes) for text, host in zip(batch.column(2), batch.column(3))]
        columns = list(zip(*found)) or [()] * 9
        signed = lambda values: np.array(values, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *[pa.array(x, pa.int64()) for x in columns[:5]],
             pa.array(signed(columns[5])), pa.array(columns[6], pa.list_(pa.int32())),
             pa.array([signed(x) for x in columns[7]], pa.list_(pa.int64())),
             pa.array(columns[8], pa.list_(pa.int32()))],
            names=["doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                   "content", "places", "lines", "sizes"])


def judge(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """A row for every row of ``docs`` (``doc_id, text, source``) with its statistics and verdict.

    Returns ``doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, boilerplate_words, boilerplate_lines``; the
    last holds the places of the lines to take out, counted from 0. Null and empty
    texts have no words and are rejected. Documents without a source form a host of
    their own. Copies count as one document.
    """
    measured = materialise(
        map_rows(docs, {"doc_id": docs["doc_id"], "text_key": text_key(docs["text"], docs["source"]), "text": docs["text"],
                        "source": docs["source"].cast("string")},
                 f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, n_words bigint, "
                 "word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, content bigint, "
                 "places array<int>, lines array<bigint>, sizes array<int>", _measure_all)
        .withColumn("row", F.monotonically_increasing_id()), "quality")
    lines = measured.select("row", "content", F.inline(F.arrays_zip("places", "lines", "sizes")))
    frequent = (lines.select("lines", "content").distinct().groupBy("lines").count()
                .where(F.col("count") > rules.max_documents).select("lines"))
    found = lines.join(frequent, "lines").groupBy("row").agg(
        F.sum("sizes").alias("boilerplate_words"), F.collect_list("places").alias("boilerplate_lines"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return measured.join(found, "row", "left").select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (100 * left >= rules.min_left_pct * F.col("n_words"))).alias("kept"),
        F.coalesce("boilerplate_words", F.lit(0)).alias("boilerplate_words"),
        F.coalesce("boilerplate_lines", F.array().cast("array<int>")).alias("boilerplate_lines"))


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``docs`` without rejected documents, and without boilerplate lines in the others.

    All columns and repeated rows are kept; ``n_chars``, if there, follows the text.
    """
    acted = judge(docs, rules).where(~F.col("kept") | (F.size("boilerplate_lines") > 0)).select(
        "doc_id", "text_key", "kept", "boilerplate_lines").dropDuplicates(["doc_id", "text_key"])
    rows = join_verdicts(docs, text_key(docs["text"], docs["source"]), acted).where(F.coalesce("kept", F.lit(True)))
    lines = F.filter(F.split("doc.text", "\n", -1), lambda _, k: ~F.array_contains("boilerplate_lines", k))
    return with_text(rows, docs, F.col("boilerplate_lines").isNotNull(), F.array_join(lines, "\n"))

"""Passages of test questions and answers inside training documents.

A model that has read a benchmark scores too well on it. Every run of ``window`` words of
the benchmark is a pattern of one Aho-Corasick automaton, which finds all of them in one
pass over a document. Matching works on normalised words; what is found is mapped back to
character positions of the original text, so that passages can be shown or cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, materialise

# Words are runs of ASCII letters, digits and non-ASCII characters; of these only A-Z are lower-cased.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

#: Characters of patterns in one automaton, which takes some tens of bytes for each.
PATTERN_CHARS = 8_000_000

SPANS = "array<struct<first_word:int,last_word:int,start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def spaced(words: list[bytes]) -> str:
    """Words with one space around each, so that patterns match whole words only."""
    return f" {b' '.join(words).decode()} "


def windows(window: int):
    """The patterns of each benchmark item: all its runs of ``window`` words, or all its words if fewer."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, spaced(words[at:at + window])) for item, text in zip(*(c.to_pylist() for c in batch.columns))
                     if (words := words_of(text)) for at in range(max(1, len(words) - window + 1))]
            items, patterns = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"item": pa.array(items, pa.string()), "pattern": pa.array(patterns, pa.string())})
    return cut


def all_patterns(items: DataFrame, window: int) -> DataFrame:
    """Every pattern of the benchmark once, with the ids of the items that hold it."""
    columns = {"item": F.coalesce(items["item_id"].cast("string"), F.lit("")), "text": items["text"].cast("string")}
    return materialise(map_rows(items, columns, "item string, pattern string", windows(window))
                       .groupBy("pattern").agg(F.collect_set("item").alias("items")), "patterns")


def automaton_of(patterns: DataFrame) -> ahocorasick.Automaton:
    """An automaton that gives for each match its number of words and its items."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("\n", (0, ()))  # never in normalised words; an automaton can't be empty
    for pattern, names in patterns.collect():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(names)))
    automaton.make_automaton()
    return automaton


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words without overlap, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def scan(shared, last_pass: bool):
    """Add the passages and items that the automaton finds to those found before.

    Texts are handed on to a further pass only.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            for text, before, names in zip(*(batch[name].to_pylist() for name in ("text", "spans", "items"))):
                words = words_of(text)
                line = spaced(words)
                hits = list(automaton.iter(line))
                if hits:
                    gaps = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == ord(" "))
                    last = np.searchsorted(gaps, [end for end, _ in hits]) - 1
                    ranges = {(int(at) - n + 1, int(at)) for at, (_, (n, _)) in zip(last, hits)}
                    ranges |= {(span["first_word"], span["last_word"]) for span in before}
                    places = [match.span() for match in WORD.finditer(text)]
                    before = [{"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]}
                              for a, b in merged(list(ranges))]
                    names = sorted({*names, *(name for _, (_, found) in hits for name in found)})
                counts.append(len(words))
                spans.append(before)
                items.append(names)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(spans, batch["spans"].type),
                 pa.array(items, batch["items"].type), pa.nulls(len(counts), pa.string()) if last_pass else batch["text"]],
                ["doc_id", "n_words", "spans", "items", "text"])
    return search


def leaked_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every document with the benchmark passages it holds.

    Returns ``doc_id``, ``n_words``, ``spans`` (stretches of words inside a passage, by word
    numbers from 0 and by character positions in the text, in order and not overlapping) and
    ``items`` (the sorted ids of the items found). A passage is ``window`` consecutive words
    of an item, or a whole shorter item, and matches whole words without regard to case,
    punctuation and white space.

    Null and empty texts have no words: such items match nothing, such documents hold
    nothing. Items with the same id count as one, a null id as ''. Repeated documents give
    repeated rows; other columns are ignored. Without items every document is clean. A
    benchmark too large for one automaton is searched for in several passes.
    """
    spark = docs.sparkSession
    patterns = all_patterns(items, window)
    size = patterns.agg(F.sum(F.length("pattern") + F.length(F.array_join("items", " ")))).first()[0] or 0
    passes = max(1, -(-size // PATTERN_CHARS))
    rows = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"),
                       F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, spans {SPANS}, items array<string>, text string"
    for number in range(passes):
        rows = rows if number == 0 else materialise(rows, "leaked-passages")
        automaton = automaton_of(patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(passes)) == number))
        rows = rows.mapInArrow(scan(spark.sparkContext.broadcast(automaton), number == passes - 1), schema)
    return rows.drop("text")

"""How far the word use of each source departs from that of the other sources of its language.

Sources with unusual vocabulary -- templates, machine output, another register -- stand
out by the relative frequency of their terms. For a pair of sources that is a sum over
the whole vocabulary. Most terms are rare and share a few small counts, so the sum is
taken over cells of equal counts instead of terms: the terms that a source has ``n``
times form a bitset, an AND of two bitsets followed by a population count gives the
number of terms with that pair of counts, and terms a source lacks are the complement
of all its bitsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, materialise

# Terms are runs of ASCII letters and non-ASCII characters; of these only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

SCALE = 1_000_000_000
HELD_COUNTS = 4_000_000
HELD_TERMS = 1_000_000
HELD_CELLS = 4_000_000


class Numbers(dict):
    """Consecutive numbers for keys, in the order they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and in how many documents it occurs.

    Counts are added up over the documents of a task before they are shuffled.
    """
    groups, terms, keys, counts = Numbers(), Numbers(), [], []

    def flush() -> Iterator[pa.RecordBatch]:
        if keys:
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            n = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
            group, term = found >> 32, pa.array(found & 0xFFFFFFFF)
            langs, sources = (pa.array(names, pa.string()).take(pa.array(group)) for names in zip(*groups))
            names = pa.array(list(terms), pa.binary()).cast(pa.string()).take(term)
            table = pa.table({"lang": langs, "source": sources, "term": names, "n": n, "docs": np.bincount(place)})
            yield from table.to_batches(max_chunksize=65_536)
        for held in (groups, terms, keys, counts):
            held.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.encode().translate(TERM_BYTES).split()
            if not words:
                continue
            ids, n = np.unique(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)), return_counts=True)
            keys.append(ids + (groups[lang, source] << 32))
            counts.append(n)
            held += len(ids)
            if held >= HELD_COUNTS or len(terms) >= HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def share(n: Column, total: Column, size: Column) -> Column:
    """1 + floor(10^9 (n + 1) / (total + size)), exact for any count."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.call_function("div", above, F.greatest(total + size, F.lit(1)).cast("decimal(20,0)")) + 1


def kept_terms(rows: DataFrame, least_docs: int) -> DataFrame:
    """The terms of each language in ``least_docs`` documents or more, with their counts by source.

    ``term_id`` numbers the terms of each partition by falling frequency, so that the 64
    terms of one bitset have similar counts and need few bitsets a source.
    """
    schema = "lang string, source string, term string, n bigint, docs bigint"
    counts = (map_rows(rows, {name: F.col(name) for name in ("lang", "source", "text")}, schema, count_terms)
              .repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = (counts.groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                  F.collect_list(F.struct("source", "n")).alias("sources"))
             .where(F.col("docs") >= least_docs)
             .sortWithinPartitions("lang", F.col("lang_n").desc(), "term")
             .select("lang", "term", "lang_n", "sources", F.monotonically_increasing_id().alias("term_id")))
    return materialise(terms, "terms")


def source_totals(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (language, source) with its kept occurrences, those of the language and the vocabulary size.

    ``place`` numbers the sources of a language; ``absent`` is the share of a term the source lacks.
    """
    by_source = (terms.select("lang", F.explode("sources").alias("s"))
                 .groupBy("lang", F.col("s.source").alias("source")).agg(F.sum("s.n").alias("total")))
    by_lang = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("size"))
    totals = (rows.select("lang", "source").distinct()
              .join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
              .fillna(0, ["total", "lang_total", "size"]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return materialise(totals.select("*", place.alias("place"), share(F.lit(0), F.col("total"), F.col("size"))
                                     .alias("absent")), "source-totals")


def count_bitsets(terms: DataFrame, totals: DataFrame, tile: int) -> DataFrame:
    """One row per language and 64 terms: the bitset of every (source, count), beside all sources.

    Languages without kept terms have one row without bitsets. A language with many sources
    has a row for every ``tile`` of them, whose pairs with all sources are worked out together.
    """
    slot = F.col("term_id").bitwiseAND(F.lit(63)).cast("int")
    levels = (terms.select("lang", F.shiftright("term_id", 6).alias("block"), slot.alias("slot"),
                           F.explode("sources").alias("s"))
              .groupBy("lang", "block", F.col("s.source").alias("source"), F.col("s.n").alias("n"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("slot"))).alias("bits"))
              .join(totals, ["lang", "source"])
              .select("lang", "block", F.struct("place", share(F.col("n"), F.col("total"), F.col("size")).alias("p"),
                                                "bits").alias("level")))
    blocks = levels.groupBy("lang", "block").agg(F.collect_list("level").alias("levels")).drop("block")
    members = totals.groupBy("lang").agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "source", "absent"))).alias("sources"))
    none = F.array().cast(blocks.schema["levels"].dataType)
    rows = blocks.join(members, "lang").unionByName(members.where("size = 0").withColumn("levels", none))
    return rows.select("lang", "sources", "levels",
                       F.explode(F.sequence(F.lit(0), F.size("sources") - 1, F.lit(tile))).alias("first"))


def add_cells(total: np.ndarray, first: int, place: np.ndarray, p: np.ndarray, bits: np.ndarray,
              absent: np.ndarray) -> None:
    """Add the divergences over one block's terms to ``total[source - first, other source]``."""
    held = np.zeros(len(absent), np.uint64)
    np.bitwise_or.at(held, place, bits)
    place = np.concatenate([place, np.arange(len(absent))])
    p = np.concatenate([p, absent])
    bits = np.concatenate([bits, np.bitwise_or.reduce(bits) & ~held])
    mine = np.flatnonzero((place >= first) & (place < first + len(total)) & (bits > 0))
    step = max(1, HELD_CELLS // len(bits))
    for rows in (mine[k:k + step] for k in range(0, len(mine), step)):
        joint = np.bitwise_count(bits[rows, None] & bits)
        row, other = joint.nonzero()
        apart = p[rows[row]] - p[other]
        np.add.at(total, (place[rows[row]] - first, place[other]),
                  joint[row, other].astype(np.int64) * (apart * apart // p[other]))


def pair_values(tile: int):
    """Divergence of source pairs, added up over the blocks of a task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], tuple[list[str], np.ndarray]] = {}
        for batch in batches:
            for lang, sources, levels, first in zip(*batch.columns):
                lang, first = lang.as_py(), first.as_py()
                absent = sources.values.field("absent").to_numpy()
                if (lang, first) not in totals:
                    if sum(total.size for _, total in totals.values()) > HELD_CELLS:
                        yield from pair_rows(totals)
                        totals.clear()
                    totals[lang, first] = (sources.values.field("source").to_pylist(),
                                           np.zeros((min(tile, len(absent) - first), len(absent)), np.int64))
                if len(levels.values):
                    place, p, bits = (levels.values.field(name).to_numpy() for name in ("place", "p", "bits"))
                    add_cells(totals[lang, first][1], first, place, p, bits.view(np.uint64), absent)
        yield from pair_rows(totals)
    return add_up


def pair_rows(totals: dict[tuple[str, int], tuple[list[str], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for (lang, first), (names, total) in totals.items():
        for row, values in enumerate(total, first):
            others = [k for k in range(len(names)) if k != row]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(others), pa.string()),
                "source": pa.array([names[row]] * len(others), pa.string()),
                "item": pa.array([names[k] for k in others], pa.string()), "value": values[others]})


def divergences(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, tile: int = 512) -> DataFrame:
    """Divergence of every (lang, source) from the other sources of its language, and its most telling terms.

    A group's share of a term is p = 1 + floor(10^9 (count + 1) / (N + V)), over the V
    terms that at least ``least_docs`` documents of the language have, N being the group's
    occurrences of them. Two shares diverge by floor((p - q)^2 / q). Rows with ``part``
    'pair' sum this over all terms, q being the share in the source ``item``; rows with
    ``part`` 'term' give it for the terms the source uses more than its language does, q
    being the language's share, for the ``top_terms`` largest values. ``rank`` orders a
    group's rows by falling value, ties by ``item``.

    ``tile`` bounds how many sources of a language one task compares with all others.
    Null texts, languages and sources count as empty ones. Repeated rows count as often as
    they occur. A source without words still has its pairs; a source alone in its language
    has none. Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(docs[name].cast("string"), F.lit("")).alias(name)
                         for name in ("lang", "source", "text")])
    terms = kept_terms(rows, least_docs)
    totals = source_totals(rows, terms)
    schema = "lang string, source string, item string, value bigint"
    pairs = (count_bitsets(terms, totals, tile).mapInArrow(pair_values(tile), schema)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    apart = F.col("p") - F.col("q")
    telling = (terms.select("lang", "term", "lang_n", F.explode("sources").alias("s"))
               .select("lang", "s.source", F.col("term").alias("item"), "lang_n", "s.n")
               .join(totals, ["lang", "source"])
               .select("lang", "source", "item", share(F.col("n"), F.col("total"), F.col("size")).alias("p"),
                       share(F.col("lang_n"), F.col("lang_total"), F.col("size")).alias("q"))
               .where("p > q")
               .select("lang", "source", "item", F.call_function("div", apart * apart, F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns)
            .unionByName(telling.withColumn("part", F.lit("term")).withColumn("rank", rank)
                         .where(F.col("rank") <= top_terms).select(*columns)))

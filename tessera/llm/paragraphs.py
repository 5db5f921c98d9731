"""Repeated paragraphs, found by MinHash banding and exact Jaccard similarity.

Paragraphs are lines of at least ``min_words`` words. Exact copies fall together by
their hash. Different paragraphs that share a band of MinHash values are candidates;
each is compared with one paragraph of the band, then whatever the links found so far
have not joined is compared directly; in large bands only where both differ from that
one paragraph in the same way, as similar ones must. Linked paragraphs form clusters, of
which the first occurrence stays.

A passage set into other text has no line of its own. So pieces of ``PIECE`` words,
chosen by content alone, take part as well, by their hash: any run of ``RUN`` words
that two documents share holds a piece that both have. Each piece is then extended word
by word as far as its surroundings equal those of its first occurrence. The ends of a
shared run lie within ``RUN - PIECE`` words of a piece, so that many are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.collocations import pack, unpack
from tessera.llm.components import connected_components
from tessera.llm.text import (WordHashes, join_verdicts, map_rows, materialise, rows_with, text_key,
                              window_hashes, with_text)

PIECE, RUN = 25, 50
SHINGLE = 5
SIMILARITY = 0.8
#: 8 bands of 3 values find 99.7 % of pairs at a similarity of 0.8, and 99.99 % at 0.88.
BANDS, ROWS = 8, 3
#: Bands of up to so many paragraphs are compared pair by pair.
SMALL_BAND = 32
#: Differences in large bands are counted in 2^24 slots, of which each slice holds 2^20.
SLOT_BITS, SLICE_BITS = 24, 20
SEEDS = np.random.default_rng(7).integers(1, 2**63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def bands_of(shingles: list[np.ndarray]) -> np.ndarray:
    """A row of band keys for each set of shingle hashes."""
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    flat = np.concatenate(shingles)
    smallest = np.empty((len(SEEDS), len(shingles)), np.uint64)
    for k, seed in enumerate(SEEDS):
        mixed = flat * seed
        smallest[k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
    keys = np.zeros((BANDS, len(shingles)), np.uint64)
    for k in range(ROWS):
        keys = (keys + smallest[k::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return (keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T


def word_extents(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end in characters, and the line, of every word of a UTF-8 text."""
    text = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = (text != 32) & ((text < 9) | (text > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    lines = np.searchsorted(np.flatnonzero(text == 10), edges[::2])
    if not data.isascii():
        edges = edges - np.searchsorted(np.flatnonzero((text & 0xC0) == 0x80), edges)
    return edges[::2], edges[1::2], lines


def pieces(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of the chosen pieces: the smallest key of every run of ``RUN`` words.

    Of neighbours with equal keys, as in one word said over and over, the first is taken.
    """
    keys = window_hashes(hashes, PIECE)
    width = RUN - PIECE + 1
    if len(keys) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = np.lib.stride_tricks.sliding_window_view(keys, width).argmin(axis=1)
    at = np.unique(smallest + np.arange(len(smallest)))
    at = at[np.concatenate(([True], keys[at][1:] != keys[at][:-1]))]
    return at, keys[at]


def paragraphs(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Every paragraph with its place, extent in characters, key, shingle hashes and band keys.

    Pieces of running text follow with ``whole`` false; of them only the first ``word`` and
    the key are given, as there are many. Words are compared in lower case (A-Z) and without
    regard to white space.
    """
    names = ["doc_id", "text_key", "paragraph", "word", "start", "end", "n_words", "key", "whole", "shingles", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                places, keys, shingles = [], [], []
                inner, inner_keys = [], []
                for k, text in enumerate(part.column(2).to_pylist()):
                    data = (text or "").encode().lower()
                    words = data.split()
                    if not words:
                        continue
                    of_words = hashes.of(words)
                    starts, ends, lines = word_extents(data)
                    firsts = np.flatnonzero(np.concatenate(([True], lines[1:] != lines[:-1])))
                    for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(words)]):
                        if b - a >= min_words:
                            places.append((k, lines[a], a, starts[a], ends[b - 1], b - a))
                            keys.append(xxhash.xxh64_intdigest(b" ".join(words[a:b])))
                            own = window_hashes(of_words[a:b], min(SHINGLE, b - a))
                            shingles.append(np.unique(own >> np.uint64(32)))
                    chosen, chosen_keys = pieces(of_words)
                    inner.append(np.stack([np.full(len(chosen), k), chosen], axis=1))
                    inner_keys.append(chosen_keys)
                if not inner:
                    continue
                n_pieces = sum(map(len, inner_keys))
                of, line, word, *rest = np.array(places, np.int64).reshape(-1, 6).T
                of, word = np.concatenate([np.stack([of, word], axis=1), *inner]).T
                none = pa.nulls(n_pieces, pa.int64())
                extent = [pa.concat_arrays([pa.array(np.ascontiguousarray(x)), none]) for x in (line, *rest)]
                key = np.concatenate([np.array(keys, np.uint64), *inner_keys]).view(np.int64)
                bands = list(bands_of(shingles).view(np.int64)) if shingles else []
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), part.column(1).take(pa.array(of)),
                     extent[0].cast(pa.int32()), pa.array(np.ascontiguousarray(word)), *extent[1:], pa.array(key),
                     pa.array(np.arange(len(key)) < len(keys)),
                     pa.array([x.astype("<u4").tobytes() for x in shingles] + [None] * n_pieces, pa.binary()),
                     pa.array(bands + [None] * n_pieces, pa.list_(pa.int64()))], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, {"doc_id": docs["doc_id"], "text_key": text_key(docs["text"]), "text": docs["text"]},
                    f"doc_id {kind}, text_key bigint, paragraph int, word bigint, start bigint, end bigint, "
                    "n_words bigint, key bigint, whole boolean, shingles binary, bands array<bigint>", run)


def similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose shingle sets have a Jaccard similarity of 0.8 or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                common = len(x) + len(y) - len(np.union1d(x, y))
                near.append(common >= SIMILARITY * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    left = shingles.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def slots_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all differences (``unlike``) of a batch: their row, themselves and the slot that counts them in their band."""
    unlike = batch.column("unlike")
    row = np.repeat(np.arange(len(batch)), unlike.value_lengths().to_numpy(zero_copy_only=False))
    each = unlike.flatten().to_numpy()
    band = batch.column("band").to_numpy().view(np.uint64)[row]
    mixed = (each.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ band) * np.uint64(0xD6E8FEB86659FD93)
    return row, each, (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)


def commonness(unlike: DataFrame) -> bytes:
    """For each slot, how many paragraphs differ from their centre in it: a byte that is 0 for at most one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, counts = np.unique(slots_of(batch)[2], return_counts=True)
            edges = np.searchsorted(slots, np.arange(0, (1 << SLOT_BITS) + 1, 1 << SLICE_BITS))
            found = [(k, pack(slots[a:b], counts[a:b])) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int32(), pa.binary()))],
                                                 names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(*(column.to_pylist() for column in batch.columns)):
                slots, counts = unpack(packed)
                totals.setdefault(k, np.zeros(1 << SLICE_BITS, np.uint32))[slots & (1 << SLICE_BITS) - 1] += counts.astype(np.uint32)
        for k, total in totals.items():
            level = np.ceil(8 * np.log2(np.maximum(total, 1))).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "level": [level.tobytes()]})

    counts = map_rows(unlike, {"band": F.col("band"), "unlike": F.col("unlike")}, "slice int, counts binary", count)
    levels = bytearray(1 << SLOT_BITS)
    for k, level in counts.repartition("slice").mapInArrow(add, "slice int, level binary").collect():
        levels[k << SLICE_BITS:k + 1 << SLICE_BITS] = level
    return bytes(levels)


def alike(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs (``key, key_b``) of ``members`` of a band that may be similar; no similar one is missing.

    ``members`` (``band, centre, key, cluster``) have been compared with their band's centre.
    Let a set's excess be 9 times its number of differences from the centre, less its size.
    Two sets are similar exactly if their excesses add up to at most 18 times the number of
    differences they share, and a set is similar to the centre if its excess is at most the
    centre's size. So similar sets of different clusters share differences, and how many they
    must share bounds where in a common order the first of these can stand. Rare differences
    come first in it, so that few paragraphs meet at each; only those up to the bound that
    another paragraph of the band may have are joined.
    """

    names = ["band", "key", "cluster", "excess", "size", "reach", "unlike"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, centre in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                x, centre = np.frombuffer(x, "<u4"), np.frombuffer(centre, "<u4")
                unlike = np.setxor1d(x, centre, assume_unique=True).astype(np.int64)
                excess = 9 * len(unlike) - len(x)
                shared = -(-(excess + len(centre) + 1) // 18)
                if excess > len(centre):
                    shared = min(shared, -(-(excess - len(centre)) // 10))
                # Similar sets differ from each other in at most a quarter of their size.
                shared = max(shared, -(-(4 * len(unlike) - len(x)) // 4))
                rows.append((excess, len(unlike), len(unlike) - max(shared, 1) + 1, unlike))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]], names=names)

    sets = members.where("key <> centre").join(shingles, "key").join(
        shingles.select(F.col("key").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
    unlike = materialise(map_rows(
        sets, {name: F.col(name) for name in ("band", "key", "cluster", "shingles", "of_centre")},
        "band bigint, key bigint, cluster bigint, excess bigint, size bigint, reach bigint, unlike array<bigint>", run), "unlike")
    levels = members.sparkSession.sparkContext.broadcast(commonness(unlike))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(levels.value, np.uint8)
        for batch in batches:
            row, each, slots = slots_of(batch)
            level = table[slots]
            order = np.lexsort((each, level, row))
            size, reach = (batch.column(name).to_numpy() for name in ("size", "reach"))
            left = size[row] - np.arange(len(row)) + (np.cumsum(size) - size)[row]
            chosen = (size[row] - left < reach[row]) & (level[order] > 0)
            of = pa.array(row[chosen])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name).take(of) for name in names[:4]], pa.array(each[order][chosen]), pa.array(left[chosen])],
                names=[*names[:4], "difference", "left"])

    marks = materialise(map_rows(
        unlike, {name: F.col(name) for name in names},
        "band bigint, key bigint, cluster bigint, excess bigint, difference bigint, left bigint", first), "differences")
    levels.destroy()
    other = marks.select("band", "difference", *[F.col(name).alias(f"{name}_b") for name in ("key", "cluster", "excess", "left")])
    return marks.join(other, ["band", "difference"]).where(
        "cluster < cluster_b and excess + excess_b <= 18 * least(left, left_b)").select("key", "key_b")


def clusters(found: DataFrame) -> DataFrame:
    """``key, cluster`` for the paragraphs that are similar to a different one."""
    members = found.select("key", "bands").dropDuplicates(["key"]).select(F.explode("bands").alias("band"), "key")
    # The centre is the smallest key after mixing in the band, so that it differs from band to band.
    mixed, in_band = members.select("band", F.expr("key ^ band").alias("mixed")), Window.partitionBy("band")
    shared = materialise(
        mixed.withColumn("least", F.min("mixed").over(in_band)).withColumn("n", F.count("*").over(in_band)).where("n > 1")
        .selectExpr("band", "mixed ^ band as key", "least ^ band as centre"), "bands")
    pair = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    pairs = shared.where("key <> centre").select(*pair("key", "centre")).distinct()
    in_bands = materialise(shared.select("key").distinct(), "band-keys")
    shingles = materialise(rows_with(in_bands)(found.select("key", "shingles"), "key").join(in_bands, "key", "left_semi")
                           .dropDuplicates(["key"]), "shingles")
    links = materialise(similar(pairs, shingles), "similar")
    joined = connected_components(links).select(F.col("node").alias("key"), "component")

    # Bands whose members are still in several clusters: compare across these.
    named = shared.join(joined, "key", "left").select("band", "centre", "key", F.coalesce("component", "key").alias("cluster"))
    open_bands = named.groupBy("band").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.count("*").alias("n")).where(
        "low <> high").select("band", (F.col("n") <= SMALL_BAND).alias("small"))
    rest = materialise(named.join(open_bands, "band"), "apart")
    small, large = rest.where("small"), rest.where("not small")
    other = small.select("band", F.col("key").alias("key_b"), F.col("cluster").alias("cluster_b"))
    across = (small.join(other, "band").where("cluster < cluster_b and key <> centre and key_b <> centre").select("key", "key_b")
              .union(alike(large, shingles)).select(*pair("key", "key_b")).distinct())
    more = materialise(similar(across, shingles), "similar")
    # What the first links joined needs one link a paragraph now.
    links = joined.select(F.col("key").alias("a"), F.col("component").alias("b")).union(more)
    return connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("cluster"))


def surroundings(docs: DataFrame, pieces: DataFrame, removed: DataFrame) -> DataFrame:
    """The given pieces (``doc_id, text_key, word, key``) with the words around them.

    ``left`` and ``right`` are hashes of the words before and after, nearest first;
    ``starts``, ``lines`` and ``ends`` are the extents for 0, 1, 2 and so on of these added.
    Surroundings end at the borders of ``removed`` paragraphs, which no piece may touch.
    """
    names = ["doc_id", "text_key", "word", "key", "left", "right", "starts", "lines", "ends"]
    reach = RUN - PIECE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            of, rows = [], []
            for k, (text, own, gone) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)))):
                data = text.encode().lower()
                codes = (hashes.of(data.split()) >> np.uint64(32)).astype("<u4")
                starts, ends, lines = (x.astype(np.int32) for x in word_extents(data))
                gone = sorted((g["word"], g["word"] + g["n_words"]) for g in gone)
                borders = np.array([0, *(border for extent in gone for border in extent), len(codes)])
                for piece in own:
                    a, b = piece["word"], piece["word"] + PIECE
                    # borders 0 to 1, 2 to 3 and so on enclose text that stays
                    stretch = int(np.searchsorted(borders, a, "right")) - 1
                    low, high = max(a - reach, borders[stretch]), min(b + reach, borders[stretch + 1])
                    of.append(k)
                    rows.append((a, piece["key"], codes[low:a][::-1].tobytes(), codes[b:high].tobytes(),
                                 starts[low:a + 1][::-1], lines[low:a + 1][::-1], ends[b - 1:high]))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.int32())] * 3]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)),
                     *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]], names=names)

    gone = removed.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("word", "n_words")).alias("gone"))
    marks = pieces.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("word", "key")).alias("pieces"))
    same = marks["doc_id"].eqNullSafe(gone["doc_id"]) & (marks["text_key"] == gone["text_key"])
    marks = marks.join(gone, same, "left").select(marks["doc_id"], marks["text_key"], "pieces",
                                                  F.coalesce("gone", F.array()).alias("gone"))
    # Few texts have such pieces; the others go before texts are shuffled.
    texts = materialise(pieces.select("text_key").distinct(), "text-keys")
    docs = materialise(rows_with(texts)(docs.select("doc_id", "text", text_key(docs["text"]).alias("text_key")), "text_key"), "texts")
    rows = join_verdicts(docs, docs["text_key"], marks, "inner")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, {"doc_id": F.col("doc_id_"), "text_key": F.col("text_key_"), "text": F.col("doc.text"),
                           "pieces": F.col("pieces"), "gone": F.col("gone")},
                    f"doc_id {kind}, text_key bigint, word bigint, key bigint, left binary, right binary, "
                    "starts array<int>, lines array<int>, ends array<int>", run)


def shared_pieces(pieces: DataFrame, removed: DataFrame) -> DataFrame:
    """The pieces (``doc_id, text_key, word, key``) that two texts have outside ``removed`` paragraphs.

    Text that goes itself is no reason to cut its copy elsewhere.
    """
    # Removed paragraphs don't overlap, so a piece touches one if the last that starts before its end reaches into it.
    none = F.lit(None).cast("bigint")
    both = pieces.select("doc_id", "text_key", "word", "key", (F.col("word") + PIECE).alias("at"), none.alias("gone")).union(
        removed.select("doc_id", "text_key", "word", none, "word", F.col("word") + F.col("n_words")))
    before = Window.partitionBy("doc_id", "text_key").orderBy("at", F.col("key").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    left = materialise(both.withColumn("gone", F.last("gone", ignorenulls=True).over(before))
                       .where("key is not null and coalesce(gone <= word, true)").select("doc_id", "text_key", "word", "key"), "pieces")
    text = F.struct("doc_id", "text_key")
    shared = left.groupBy("key").agg(F.min(text).alias("low"), F.max(text).alias("high")).where(~F.col("low").eqNullSafe(F.col("high")))
    return materialise(left.join(shared.select("key"), "key", "left_semi").select(left.columns), "shared-pieces")


def extended(docs: DataFrame, pieces: DataFrame, removed: DataFrame) -> DataFrame:
    """Pieces that another document has first and keeps, with all words around them that both have."""

    @F.pandas_udf("int")
    def shared(own: pd.Series, other: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(own, other):
            n = min(len(x), len(y)) // 4
            unlike = np.flatnonzero(np.frombuffer(x, "<u4", n) != np.frombuffer(y, "<u4", n)) if n else []
            found.append(int(unlike[0]) if len(unlike) else n)
        return pd.Series(found, dtype="int32")

    around = materialise(surroundings(docs, shared_pieces(pieces, removed), removed), "surroundings")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", F.col("starts")[0].cast("bigint").alias("start"),
                     "lines", "left", "right")
    grown = around.join(around.groupBy("key").agg(F.min(place).alias("first")), "key").where(
        ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))).withColumn(
        "before", shared("left", "first.left")).withColumn("after", shared("right", "first.right"))
    return grown.select(
        "doc_id", "text_key", F.col("lines")[F.col("before")].cast("int").alias("paragraph"),
        (F.col("word") - F.col("before")).alias("word"),
        F.col("starts")[F.col("before")].cast("bigint").alias("start"), F.col("ends")[F.col("after")].cast("bigint").alias("end"), (F.col("before") + F.col("after") + PIECE).cast("bigint").alias("n_words"),
        F.lit(False).alias("whole"), F.col("key").alias("cluster"),
        F.struct("first.unnamed", "first.doc_id", "first.text_key", "first.start",
                 F.col("first.lines")[F.col("before")].cast("int").alias("paragraph")).alias("first"))


def repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Every passage to remove, beside the first occurrence of its cluster, which stays.

    Returns ``doc_id, text_key, paragraph, start, end, n_words, cluster, kept_doc_id,
    kept_paragraph``; places count from 0, ``start`` and ``end`` are characters. First
    is the smallest ``doc_id`` (null ids last), then the earliest place. Repeated
    paragraphs within a document count too; pieces of running text count if another
    document has them first outside paragraphs that go. Passages that overlap are one row. Null and empty texts
    have none, and rows repeated exactly count as one document.
    """
    found = materialise(paragraphs(docs, min_words), "paragraphs")
    groups = clusters(found.where("whole"))
    # Most paragraphs and pieces occur once and are like no other; they go before their places are shuffled.
    repeated = found.groupBy("key").count().where("count > 1").select("key").union(groups.select("key"))
    held, places = rows_with(materialise(repeated, "repeated-keys")), found.drop("shingles", "bands")
    whole = held(places.where("whole"), "key").join(groups, "key", "left").withColumn("cluster", F.coalesce("cluster", "key"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start", "paragraph")
    first = whole.groupBy("cluster").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last"))).select("cluster", "first")
    elsewhere = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    paragraphs_cut = materialise(whole.join(first, "cluster").where(elsewhere | (F.col("start") != F.col("first.start")))
                                 .drop("key"), "paragraphs-cut")
    inner = extended(docs, held(places.where("not whole").select("doc_id", "text_key", "word", "key"), "key"), paragraphs_cut)
    cut = paragraphs_cut.unionByName(inner)

    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = cut.withColumn("apart", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn(
        "passage", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    chief = F.min(F.struct(~F.col("whole"), "start", "cluster", "first"))
    return apart.groupBy("doc_id", "text_key", "passage").agg(
        F.min("paragraph").alias("paragraph"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max(F.col("word") + F.col("n_words")) - F.min("word")).alias("n_words"), chief.alias("chief")).select(
        "doc_id", "text_key", "paragraph", "start", "end", "n_words", "chief.cluster",
        F.col("chief.first.doc_id").alias("kept_doc_id"), F.col("chief.first.paragraph").alias("kept_paragraph"))


def cut_out(text: str, passages: list[tuple[int, int]]) -> str:
    """``text`` without the given extents, and without lines that this leaves blank."""
    left, start, todo = [], 0, sorted(passages, reverse=True)
    for line in text.split("\n"):
        end, at, kept = start + len(line), start, []
        touched = False
        while todo and todo[-1][0] < end:
            a, b = todo[-1]
            kept.append(text[at:max(a, at)])
            at, touched = min(b, end), True
            if b > end:
                break
            todo.pop()
        kept = "".join([*kept, text[at:end]])
        if not touched or kept.encode().strip():
            left.append(kept)
        start = end + 1
    return "\n".join(left)


def without_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out; documents of which no word is left go.

    All columns are kept; ``n_chars``, if there, follows the text.
    """

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([text if cut is None else cut_out(text, [(p["start"], p["end"]) for p in cut])
                          for text, cut in zip(texts, passages)], dtype=object)

    cut = repeats(docs, min_words).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("cut"))
    rows = join_verdicts(docs, text_key(docs["text"]), cut)
    rows = rows.select("doc", "cut", remaining("doc.text", "cut").alias("left"))
    return with_text(rows.where(r"cut is null or left rlike '[^\\x20\\x09-\\x0D]'"), docs, F.col("cut").isNotNull(), F.col("left"))

"""Phrases whose words occur together far more often than by chance.

Every n-gram of a large corpus can be counted only where memory allows, yet most occur
a few times at most. So the texts are read twice. The first reading sends compact
counts of phrase hashes to hash partitions, each of which keeps a Misra-Gries summary:
with more counters than the partition's occurrences divided by the threshold, no phrase
that reaches the threshold can be lost, however the parts are merged. The second reading
counts exactly the phrases whose hash survived.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import WordHashes, map_rows, materialise

LONGEST = 5
# Sentence punctuation and line breaks end a piece; they become a word of their own, ".".
PIECE_BYTES = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)).lower()
BREAK = b"."

HELD_BYTES = 12_000_000
HELD_COUNTERS = 4_000_000
HELD_PHRASES = 500_000
#: The survivors' hashes are kept in a Bloom filter of fixed size (16 MB).
FILTER_BITS = 27


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of all texts, many texts of one language at a time, with ``BREAK`` between pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text.encode().translate(PIECE_BYTES)
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= HELD_BYTES:
                yield from ((lang, split_words(texts)) for lang, texts in held.items())
                held, size = {}, 0
    yield from ((lang, split_words(texts)) for lang, texts in held.items())


def split_words(texts: list[bytes]) -> list[bytes]:
    return BREAK.join(texts).replace(BREAK, b" . ").split()


def phrase_hashes(lang: str, words: list[bytes], hashes: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``LONGEST``: where phrases within one piece start, and their hashes."""
    codes = hashes.of(words)
    n = len(codes)
    places = np.arange(n)
    stops = np.where(codes == np.uint64(hashes[BREAK]), places, n)
    room = np.minimum.accumulate(stops[::-1])[::-1] - places
    mixed = np.full(n, xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for length in range(1, min(LONGEST, n) + 1):
        mixed = mixed[:n - length + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1:]
        starts = np.flatnonzero(room[:len(mixed)] >= length)
        found = mixed[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        yield length, starts, found ^ (found >> np.uint64(32))


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted 32-bit keys and their counts; steps between keys are small, so most high bytes are zero."""
    steps = np.diff(keys, prepend=np.uint32(0))
    planes = np.concatenate([steps, counts.astype(np.uint32)]).view(np.uint8).reshape(-1, 4).T
    return len(keys).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(pa.decompress(packed[4:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    both = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(both[:n], dtype=np.uint32), both[n:].astype(np.int64)


def count_hashes(bits: int):
    """Phrase counts by hash, cut into 2^``bits`` hash partitions.

    Each partition gets a row with its number of occurrences and one with its packed counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for lang, words in texts_by_language(batches):
            found = np.concatenate([np.empty(0, np.uint64), *(h for _, _, h in phrase_hashes(lang, words, hashes))])
            if not len(found):
                continue
            found.sort()
            first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            counts = np.diff(first, append=len(found))
            found = found[first]
            part = (found >> np.uint64(64 - bits)).astype(np.int64)
            keys = (found >> np.uint64(32 - bits)).astype(np.uint32)
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            for a, b in zip(edges[:-1], edges[1:]):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(part[a])] * 2, pa.int32()), "mass": [int(counts[a:b].sum()), 0],
                    "counts": pa.array([None, pack(keys[a:b], counts[a:b])], pa.binary())})
    return count


def filter_bits(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The three places, of 2^``width``, that a 32-bit key has in its partition's slice of the filter."""
    for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D):
        yield keys * np.uint32(factor) >> np.uint32(32 - width)


class Summary:
    """A mergeable Misra-Gries summary: every key occurs at most ``lost`` times more than its counter says."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting >= max(self.capacity, HELD_COUNTERS):
            self.merge()

    def merge(self) -> None:
        """Add up the parts; if they need more than ``capacity`` counters, lower all by the next largest."""
        keys, counts = (np.concatenate(column) for column in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        if len(keys) > self.capacity:
            least = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(least)
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.parts, self.waiting = [(keys, counts)], 0

    def reaching(self, least: int) -> np.ndarray:
        """Every key that may occur ``least`` times, and few others."""
        self.merge()
        keys, counts = self.parts[0]
        return keys[counts + self.lost >= least]


def summarise(least: int, bits: int):
    """The surviving hashes of each hash partition, as its slice of the filter."""
    width = FILTER_BITS - bits

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, group in groupby(rows, key=lambda row: row[0]):
            # rows without counts come first, so the whole mass is known before the first merge
            mass, summary = 0, None
            for _, occurrences, packed in group:
                if packed is None:
                    mass += occurrences
                else:
                    summary = summary or Summary(mass // least + 1)
                    summary.add(*unpack(packed))
            marks = np.zeros(1 << width, np.uint8)
            for places in filter_bits(summary.reaching(least), width):
                marks[places] = 1
            if marks.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "marks": [np.packbits(marks).tobytes()]})
    return reduce


def survivors(found: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Positions of the hashes that the filter holds."""
    kept = np.arange(len(found))
    width = FILTER_BITS - bits
    first = (found >> np.uint64(64 - bits) << np.uint64(width)).astype(np.int64)
    keys = (found >> np.uint64(32 - bits)).astype(np.uint32)
    for places in filter_bits(keys, width):
        place = first[kept] + places[kept]
        kept = kept[table[place >> 3] << (place & 7).astype(np.uint8) & 0x80 > 0]
    return kept


def count_phrases(marks, bits: int):
    """Exact counts of the phrases whose hash is in the filter, added up over a task; a null phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hashes = np.frombuffer(marks.value, np.uint8), WordHashes()
        totals: dict[str, Counter] = defaultdict(Counter)
        for lang, words in texts_by_language(batches):
            total = totals[lang]
            total[None] += len(words) - words.count(BREAK)
            for length, starts, found in phrase_hashes(lang, words, hashes):
                kept = survivors(found, table, bits)
                _, first, n = np.unique(found[kept], return_index=True, return_counts=True)
                for at, times in zip(starts[kept[first]].tolist(), n.tolist()):
                    total[b" ".join(words[at:at + length])] += times
            if sum(map(len, totals.values())) >= HELD_PHRASES:
                yield from phrase_rows(totals)
                totals.clear()
        yield from phrase_rows(totals)
    return count


def phrase_rows(totals: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, total in totals.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(total), pa.string()),
                                          "phrase": pa.array(list(total), pa.binary()).cast(pa.string()),
                                          "n": list(total.values())})


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Exact counts of all phrases of 1 to 5 words found ``least`` times in their language or more.

    A row with a null phrase holds the number of all words of the language. See
    :func:`collocations` for what a phrase is. The number of summaries follows
    ``spark.sql.shuffle.partitions``; each holds the partition's occurrences divided by
    ``least`` counters at most. Phrases are told apart by 64-bit hashes within a task.
    """
    spark = docs.sparkSession
    columns = {"lang": F.coalesce(docs["lang"].cast("string"), F.lit("und")),
               "text": F.coalesce(docs["text"].cast("string"), F.lit(""))}
    bits = min(20, max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()))
    slices = (map_rows(docs, columns, "part int, mass bigint, counts binary", count_hashes(bits))
              .repartition("part").sortWithinPartitions("part", F.col("counts").isNotNull())
              .mapInArrow(summarise(least, bits), "part int, marks binary"))
    size = 1 << FILTER_BITS - bits - 3
    marks = bytearray(size << bits)
    for part, marked in slices.collect():
        marks[part * size:(part + 1) * size] = marked
    shared = spark.sparkContext.broadcast(bytes(marks))
    counts = (map_rows(docs, columns, "lang string, phrase string, n bigint", count_phrases(shared, bits))
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
              .where(F.col("phrase").isNull() | (F.col("n") >= least)))
    counts = materialise(counts, "phrases")
    shared.destroy()
    return counts


def part_of(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language that hold together best.

    Texts are lower-cased (A-Z only) and cut into pieces at sentence punctuation and line
    breaks, pieces into words at spaces and tabs. A phrase found ``a`` times, cut into parts
    found ``l`` and ``r`` times, scores floor(1000 a n / (l r)), ``n`` being all words of
    the language; its weakest cut counts (ties: the first). Phrases that always occur
    inside one longer frequent phrase are left out. ``rank`` orders by falling score, then
    falling ``a``, then phrase.

    A null language counts as 'und', a null text as empty. Repeated rows count as often as
    they occur, other columns are ignored, and an empty table gives no rows.
    """
    counts = frequent_phrases(docs, least)
    phrases = counts.where(F.col("phrase").isNotNull())
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("words_total"))
    candidates = (phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
                  .withColumnRenamed("n", "a"))

    size = F.size("words")
    cuts = (candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part_of(1, F.col("k")).alias("left"),
                    part_of(F.col("k") + 1, size - F.col("k")).alias("right")))
    above = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * F.col("words_total").cast("decimal(17,0)")
    below = F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)")
    weakest = (cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
               .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
               .join(totals, "lang")
               .groupBy("lang", "phrase", "a", F.col("words_total").alias("n"))
               .agg(F.min(F.struct(F.call_function("div", above, below).alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: part_of(start, length))))
    covered = (candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase"))
    return (weakest.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .select("lang", rank.cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
            .where(F.col("rank") <= top))

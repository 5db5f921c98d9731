"""Near-duplicate documents by SimHash, found with a covering code.

A fingerprint's low 46 bits are read as two words of 23 bits. The anchors are
all pairs of codewords of the perfect binary Golay code, which covers every
23-bit word within three bits. Each fingerprint has one home anchor, the nearest
one, and is also sent to every anchor within that covering radius plus the
allowed distance. Two fingerprints close enough to link therefore meet at the
home anchor of either, and only fingerprints that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text import join_verdicts, map_rows, materialise, text_key, words_of

WORD_BITS = 23
RADIUS = 3
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Groups up to this size are compared by expanding pairs at once, larger ones by a search.
SMALL_GROUP = 64


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = words_of(text)
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, seed) for run in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: equal for words that differ by a codeword."""
    out = words.astype(np.int64)
    for bit in range(WORD_BITS - 1, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GENERATOR << (bit - 11)), out)
    return out


@cache
def _errors(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome the error words of up to radius + ``reach`` bits, lightest first, and their excess.

    The excess is the number of bits beyond the covering radius; unused places hold an excess of 99.
    """
    patterns = [sum(1 << b for b in bits) for w in range(RADIUS + reach + 1)
                for bits in combinations(range(WORD_BITS), w)]
    errors = np.array(patterns, np.int64)
    excess = np.maximum(np.bitwise_count(errors).astype(np.int64) - RADIUS, 0)
    syndromes = _syndromes(errors)
    order = np.argsort(syndromes, kind="stable")
    starts = np.searchsorted(syndromes[order], np.arange(2049))
    place = np.arange(len(order)) - np.repeat(starts[:-1], np.diff(starts))
    table = np.zeros((2048, place.max() + 1), np.int64)
    over = np.full(table.shape, 99, np.int64)
    table[syndromes[order], place] = errors[order]
    over[syndromes[order], place] = excess[order]
    return table, over


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor each fingerprint goes to: row numbers, anchors, and whether it is the home anchor."""
    table, over = _errors(distance)
    mask = np.uint64((1 << WORD_BITS) - 1)
    low = (fingerprints & mask).astype(np.int64)
    high = (fingerprints >> np.uint64(WORD_BITS) & mask).astype(np.int64)
    s, t = _syndromes(low), _syndromes(high)
    rows, left, right = np.nonzero(over[s][:, :, None] + over[t][:, None, :] <= distance)
    anchor = (low[rows] ^ table[s[rows], left]) | (high[rows] ^ table[t[rows], right]) << WORD_BITS
    return rows, anchor, (left == 0) & (right == 0)


def _spread(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 2_000):
                part = values[at:at + 2_000]
                rows, anchor, home = anchors(part, distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(part[rows].view(np.int64)), pa.array(home)],
                    names=["anchor", "fingerprint", "home"])
    return run


def _search(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest of distinct points: each is compared only with those not yet reached."""
    a, b, rest, queue = [], [], points, []
    while len(rest):
        if queue:
            point = queue.pop()
        else:
            point, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ point) <= distance
        if near.any():
            found = rest[near]
            rest = rest[~near]
            queue.extend(found)
            a.append(np.full(len(found), point))
            b.append(found)
    empty = [np.empty(0, np.uint64)]
    return np.concatenate(a or empty), np.concatenate(b or empty)


def _compare(distance: int):
    """Link fingerprints that share an anchor; rows arrive sorted by anchor."""

    def links(anchor: np.ndarray, points: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        size, start = np.repeat(sizes, sizes), np.repeat(starts, sizes)
        own = np.flatnonzero(home & (size > 1) & (size <= SMALL_GROUP))
        left = np.repeat(own, size[own])
        right = np.arange(len(left)) - np.repeat(np.cumsum(size[own]) - size[own], size[own]) + start[left]
        near = (np.bitwise_count(points[left] ^ points[right]) <= distance) & (left != right)
        a, b = [points[left[near]]], [points[right[near]]]
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            group = slice(starts[k], starts[k] + sizes[k])
            if home[group].any():
                x, y = _search(points[group], distance)
                a.append(x)
                b.append(y)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            part = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64),
                    batch.column(2).to_numpy(zero_copy_only=False)]
            if not len(part[0]):
                continue
            last = int(np.searchsorted(part[0], part[0][-1]))
            if last or held and held[-1][0][-1] != part[0][-1]:
                whole = [np.concatenate(x) for x in zip(*held, [x[:last] for x in part])]
                if len(whole[0]):
                    yield links(*whole)
                held = []
            held.append([x[last:] for x in part])
        if held:
            yield links(*[np.concatenate(x) for x in zip(*held)])
    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (bigint) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                names=["doc_id", "text_key", "fingerprint"])

    return map_rows(docs, {"doc_id": docs["doc_id"].cast("bigint"), "text_key": text_key(docs["text"]),
                           "text": docs["text"]},
                    "doc_id bigint, text_key bigint, fingerprint bigint", run)


def link_fingerprints(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` holds each fingerprint once. Within an anchor that many share,
    a spanning forest of the links is returned instead of every pair.
    """
    spread = distinct.select("fingerprint").mapInArrow(
        _spread(distance), "anchor bigint, fingerprint bigint, home boolean")
    return spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each row's fingerprint and near-duplicate group.

    Returns ``doc_id, text_key, fingerprint, component_id`` for every row of
    ``docs``; ``component_id`` is the smallest ``doc_id`` that a chain of links of
    at most ``distance`` differing bits reaches. Null, empty and blank texts have
    fingerprint zero and link like any other; a null ``doc_id`` never names a
    group unless no row in it has an id. Repeated rows are all returned.
    """
    rows = materialise(fingerprints(docs, shingle), "fingerprints")
    distinct = materialise(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(link_fingerprints(distinct, distance))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(of, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, the one with the smallest ``doc_id``.

    Between rows that share that id the smaller text key stays; a row repeated
    exactly stays once. All columns of ``docs`` are kept as they are.
    """
    groups = near_duplicates(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    lone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = groups.groupBy("component_id", lone.alias("lone")).agg(F.min(order).alias("first")).select("first.*")
    once = join_verdicts(docs, text_key(docs["text"]), kept, "inner").dropDuplicates(["doc_id_", "text_key_"])
    return once.select("doc.*")

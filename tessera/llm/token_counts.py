"""Token counts that follow edits of documents.

A document is kept as leaves, runs of whole pre-tokens, under a binary tree of
character and token sums. An edit descends by characters to the leaves it touches,
re-encodes only those (and a neighbour, if a pre-token may now reach across the
border), and updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows

#: Pre-tokens of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in Unicode. No pre-token runs from another character into it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
STARTS_FREE = re.compile(f"[{SPACE}]")
#: Units in a new leaf.
LEAF_UNITS = 64


class UnitCounts(dict):
    """Tokens of pieces of text between borders that no pre-token crosses, remembered for up to ``size``."""

    def __init__(self, ranks: bytes, size: int = 150_000):
        import tiktoken

        super().__init__()
        pairs = map(bytes.split, ranks.splitlines())
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.size = size

    def __missing__(self, unit: str) -> int:
        if len(self) >= self.size:
            self.clear()
        value = self[unit] = len(self.encoding.encode_ordinary(unit))
        return value

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, UNIT.findall(text)))


@cache
def unit_counts(ranks: bytes) -> UnitCounts:
    """One table for all tasks that run in this process."""
    return UnitCounts(ranks)


def leaves_of(text: str) -> list[str]:
    units = UNIT.findall(text)
    return ["".join(units[k:k + LEAF_UNITS]) for k in range(0, len(units), LEAF_UNITS)] or [""]


class TokenTree:
    """One document's leaves and sums; node k has the children 2k and 2k + 1, the root is 1."""

    def __init__(self, leaves: list[str], tokens: list[int], counts: UnitCounts):
        self.leaves, self.counts, self.encoded = list(leaves), counts, 0
        self.width = 1 << (len(leaves) - 1).bit_length()
        pad = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(leaf) for leaf in leaves] + pad
        self.tokens = [0] * self.width + list(tokens) + pad
        for k in range(self.width - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        k = 1
        while k < self.width:
            k *= 2
            if char >= self.chars[k] and self.chars[k + 1]:
                char -= self.chars[k]
                k += 1
        return k - self.width, char

    def _set(self, leaf: int, text: str) -> None:
        if self.leaves[leaf] == text:
            return
        self.leaves[leaf] = text
        k = leaf + self.width
        self.chars[k], self.tokens[k] = len(text), self.counts.count(text)
        self.encoded += len(text)
        while k > 1:
            k //= 2
            self._add_up(k)

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``; both are held within the text."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        first, left = self._find(start)
        last, right = self._find(end)
        text = self.leaves[first][:left] + replacement + self.leaves[last][right:]
        # A border stays one only between a character that is no white space and one that is.
        while first and not (self.leaves[first - 1] and not STARTS_FREE.match(self.leaves[first - 1][-1])
                             and STARTS_FREE.match(text)):
            first -= 1
            text = self.leaves[first] + text
        while last + 1 < len(self.leaves) and not (text and not STARTS_FREE.match(text[-1])
                                                   and STARTS_FREE.match(self.leaves[last + 1])):
            last += 1
            text += self.leaves[last]
        for k in range(first + 1, last + 1):
            self._set(k, "")
        self._set(first, text)


def build_trees(docs: DataFrame, ranks: str, *kept: str) -> DataFrame:
    """``doc_id, leaves, tokens`` and the columns ``kept`` for every row of ``docs``.

    ``tokens`` holds the count of each leaf. The table can be stored and edited later.
    ``ranks`` is the path of a file of byte-level BPE ranks, read on the driver. A null
    or empty text is one empty leaf.
    """
    with open(ranks, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", *kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = unit_counts(table.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                leaves = [leaves_of(text or "") for text in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(leaves, pa.list_(pa.string())),
                     pa.array([[counts.count(leaf) for leaf in own] for own in leaves], pa.list_(pa.int64()))],
                    names=[*names, "leaves", "tokens"])

    types = "".join(f"`{name}` {docs.schema[name].dataType.simpleString()}, " for name in names)
    return map_rows(docs, {"text": docs["text"], **{name: docs[name] for name in names}},
                    types + "leaves array<string>, tokens array<bigint>", run)


def apply_edits(trees: DataFrame, edits: Column, ranks: str) -> DataFrame:
    """Apply each row's ``edits`` in order: an array of structs ``start, length, replacement``.

    Returns ``doc_id, n_tokens_before, n_tokens, n_chars, n_edits, n_chars_encoded,
    leaves, tokens`` for every row; the last two are the edited tree. Positions count
    characters of the text as the edits before left it, and are held within it. A null
    array has no edits; a null replacement is empty.
    """
    with open(ranks, "rb") as file:
        table = trees.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_edits", "n_chars_encoded", "leaves", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = unit_counts(table.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for leaves, tokens, changes in zip(*(part.column(k).to_pylist() for k in (1, 2, 3))):
                    tree = TokenTree(leaves, tokens, counts)
                    before = tree.tokens[1]
                    for change in changes or []:
                        tree.edit(change["start"] or 0, change["length"] or 0, change["replacement"] or "")
                    rows.append((before, tree.tokens[1], tree.chars[1], len(changes or []), tree.encoded, tree.leaves,
                                 tree.tokens[tree.width:tree.width + len(leaves)]))
                kinds = [*[pa.int64()] * 5, pa.list_(pa.string()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]], names=names)

    kind = trees.schema["doc_id"].dataType.simpleString()
    return map_rows(trees, {"doc_id": trees["doc_id"], "leaves": trees["leaves"], "tokens": trees["tokens"],
                            "edits": edits},
                    f"doc_id {kind}, n_tokens_before bigint, n_tokens bigint, n_chars bigint, n_edits bigint, "
                    "n_chars_encoded bigint, leaves array<string>, tokens array<bigint>", run)


def edited_counts(docs: DataFrame, ranks: str) -> DataFrame:
    """Token counts of every row of ``docs`` before and after its ``edits``, without the trees."""
    trees = build_trees(docs, ranks, "edits")
    return apply_edits(trees, F.col("edits"), ranks).drop("leaves", "tokens")

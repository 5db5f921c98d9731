"""Best-fit packing of tokenised documents into fixed-length sequences.

Packing runs in bulk steps. Documents are range-sorted by length, longest first,
and open gaps by size. In a step all documents of one length take their successor
gap, the smallest that still holds them; if there are more documents than such
gaps, those of lower rank come first and the rest go on to the next larger gap.
Then the gaps shrink and the next step follows. Since equal lengths and equal gaps
are interchangeable, a step needs only how many there are of each, which Spark
counts: at most ``capacity`` numbers. Which document takes which place follows
from its rank in the distributed sort.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress
from operator import add
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, materialise, worker_table

END = 1
#: Bits that monotonically_increasing_id() leaves for the place within a partition.
PLACE_BITS = 33


class WordIds:
    """Token ids of a tokenizer that ignores case and white space, looked up by word.

    ``size`` bounds the words remembered between texts; beyond it only those met again
    stay. Most new words are a run of letters, perhaps with signs behind it. Their parts
    are encoded by the vocabulary alone, each distinct part once.
    """

    #: Written between words to encode many at once; a token of its own in the result.
    BREAK = "\0"
    #: Signs that may end a plain word; an apostrophe is none, since it may begin a contraction.
    SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
    #: A tokenizer is taken only if it cuts this into the same tokens as its parts.
    PROBE = "\tIt's  Über\n\ngut!?* ok."
    PROBE_PARTS = ("it's", "über", "gut", "!?*", "ok", ".")

    def __init__(self, definition: str, size: int = 150_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.size = size
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        whole, *parts = self.raw_ids([self.PROBE, *self.PROBE_PARTS])
        if whole.tolist() != np.concatenate(parts).tolist():
            raise ValueError("the tokenizer must ignore case and white space and part letters from signs")
        self.broken = self.raw_ids([self.BREAK])[0]
        rules = json.loads(definition)
        suffix = rules["model"].get("end_of_word_suffix")
        self.bare = None
        if suffix:
            spaces, last = {"type": "WhitespaceSplit"}, rules["pre_tokenizer"]["pretokenizers"][-1]
            self.bare = Tokenizer.from_str(json.dumps(rules | {
                "normalizer": None, "added_tokens": [],
                "pre_tokenizer": {"type": "Sequence", "pretokenizers": [spaces, last]}}))
            vocabulary = rules["model"]["vocab"]
            self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
            self.closes[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True

    def raw_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, the plain ones by their parts."""
        whole = [word.decode() for word in words]
        letters = [word.rstrip(self.SIGNS) for word in whole]
        plain = [self.bare is not None and part.isalpha() and (
            part.isascii() and part.islower() or is_folded(part)) for part in letters]
        if not all(plain):
            self.learn_odd([word for word, known in zip(words, plain) if not known])
            words, whole, letters = (list(compress(x, plain)) for x in (words, whole, letters))
        signs = [word[len(part):] for word, part in zip(whole, letters)]
        parts = set(letters).union(signs)
        if len(self.parts) > self.size:
            self.parts = {part: self.parts[part] for part in parts & self.parts.keys()}
        self.parts[""] = b""
        new = list(parts.difference(self.parts))
        if new:
            ids = np.array(self.bare.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            self.parts.update(zip(new, cut_ids(ids, np.flatnonzero(self.closes[ids]) + 1)))
        of = self.parts.__getitem__
        self.recent.update(zip(words, map(add, map(of, letters), map(of, signs))))

    def learn_odd(self, words: list[bytes]) -> None:
        """Encode words by the whole tokenizer, all as one text unless a word holds the break itself."""
        ids = self.raw_ids([f" {self.BREAK} ".join(word.decode() for word in words)])[0]
        breaks = np.flatnonzero(ids == self.broken[0]) if len(self.broken) == 1 else []
        if len(breaks) == len(words) - 1:
            found = [part[:-4] for part in cut_ids(np.append(ids, self.broken), np.append(breaks, len(ids)) + 1)]
        else:
            found = [x.tobytes() for x in self.raw_ids([word.decode() for word in words])]
        self.recent.update(zip(words, found))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers, closed by the end id."""
        # Upper case is folded first to meet fewer different words, unless it may be part of a special token.
        cut = [data.split() if b"<|" in data else data.lower().split() for data in (text.encode() for text in texts)]
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent
        new = set().union(*cut).difference(self.recent)
        again = new & self.older.keys()
        self.recent.update((word, self.older[word]) for word in again)
        if len(again) < len(new):
            self.learn(list(new - again))
        end = np.array([END], "<u4").tobytes()
        for words in cut:
            yield b"".join([*map(self.recent.__getitem__, words), end])


def is_folded(word: str) -> bool:
    """Whether a tokenizer that lower-cases and composes characters leaves the word as it is."""
    return word == word.lower() and is_normalized("NFC", word)


def cut_ids(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of 32-bit ids, cut after each of the places ``ends``."""
    data, ends = ids.tobytes(), (4 * ends).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Tokenise ``docs.text`` and cut what is longer than ``capacity``.

    ``tokenizer`` is the path of a tokenizers JSON file, read on the driver. Returns
    ``doc_id, piece, start, length, ids_crc32``, one row per piece. A null or empty
    text is one piece holding just the end id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(WordIds, definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [(k, i, start, min(len(ids) // 4 - start, capacity),
                         zlib.crc32(ids[4 * start:4 * (start + capacity)]))
                        for k, ids in enumerate(table.encode([text or "" for text in part.column(1).to_pylist()]))
                        for i, start in enumerate(range(0, len(ids) // 4, capacity))]
                of, piece, *rest = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(of), piece.cast(pa.int32()), *rest], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, {"doc_id": docs["doc_id"], "text": docs["text"]},
                    f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint", run)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` documents of each length.

    Returns one row per step: rank of its first document (longest first), its first
    sequence, and the offset there. The documents of a step go to consecutive
    sequences, one each.
    """
    gaps: list[int] = []  # sizes of open gaps, ascending
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> first sequence and number of sequences
    steps, rank, opened = [], 0, 0

    def put(size: int, first: int, number: int) -> None:
        if not ranges[size]:
            insort(gaps, size)
        ranges[size].append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                number = -(-left // (capacity // max(length, 1)))
                put(capacity, opened, number)
                opened += number
            size = gaps[at]
            first, number = ranges[size].pop()
            if not ranges[size]:
                del gaps[at]
            taken = min(left, number)
            steps.append((rank, first, capacity - size))
            if taken < number:
                put(size, first + taken, number - taken)
            if size > length:
                put(size - length, first, taken)
            rank += taken
            left -= taken
    return np.array(steps, np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is at most ``capacity``.

    Sequences are filled without gaps from offset 0. All columns and rows are kept.
    """
    spark = pieces.sparkSession
    pieces = materialise(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece of {max(counts)} tokens is longer than a sequence of {capacity}")
    order = [F.col("length").desc(), F.xxhash64(*pieces.columns)]
    ranked = materialise(pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("__place", F.monotonically_increasing_id()), "ranked")
    sizes = dict(ranked.groupBy(F.shiftright("__place", PLACE_BITS)).count().collect())
    first = np.zeros(max(sizes, default=0) + 2, np.int64)
    first[[k + 1 for k in sizes]] = list(sizes.values())
    plan = spark.sparkContext.broadcast((np.cumsum(first), best_fit(counts, capacity)))
    kinds = ranked.drop("__place").schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, steps = plan.value
        for batch in batches:
            place = batch.column(batch.num_columns - 1).to_numpy()
            rank = starts[place >> PLACE_BITS] + (place & (1 << PLACE_BITS) - 1)
            step = steps[np.searchsorted(steps[:, 0], rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(step[:, 1] + rank - step[:, 0]), pa.array(step[:, 2])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(run, kinds)

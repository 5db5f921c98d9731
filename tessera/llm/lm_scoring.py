"""Log probabilities of whole texts under a language model learned from the corpus.

A text's words are looked up by the id of their leading subword, and ids are grouped
into classes. A causal self-attention model gives the probability of each word's class
from the words before it; how often the corpus has the word gives its probability
within the class, and words that it does not have are spelled by subwords. The model
learns from every word of the texts. Long texts are scored in overlapping windows that
count every word once.

The vocabulary grows with the corpus. Words above a frequency that keeps their table
within ``TABLE`` entries are looked up in it; all others get their counts by a join.
Pairs of subwords, by which words are spelled, are kept in the same way.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import attention as net
from tessera.llm.text import map_rows, materialise
from tessera.llm.token_counts import SPACE, unit_counts

#: Most words, and most pairs of subwords, in the tables that every task gets.
TABLE = 1_000_000
#: Texts whose words are looked up together.
TEXTS = 1000
#: Stands for the end of a word among its subwords; vocabularies have fewer ids.
STOP = 2**16 - 1
#: Classes: the most frequent leading ids have one each, the others share; the last is the end of a text.
OWN, SHARED = 95, 32
CLASSES = OWN + SHARED + 1
END = CLASSES - 1
#: Where a subword could reach from one word into the next: white space on both sides of the border.
OPEN_BORDER = re.compile(f"([{SPACE}]) (?=[{SPACE}])")


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words (see ``words_of``) of all texts, the place of each word among them, and the words by text."""
    data = [(text or "").encode().lower() for text in texts.to_pylist()]
    joined = b" ".join([b"", *data, b""])
    flat = np.frombuffer(joined, np.uint8)
    inside = (flat != 32) & (flat - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    borders = np.concatenate([[0], np.cumsum(edges[1::2] - edges[::2])]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [
        None, pa.py_buffer(borders), pa.py_buffer(joined.translate(None, b" \t\n\v\f\r"))]).dictionary_encode()
    ends = np.cumsum([len(text) + 1 for text in data])
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), np.diff(np.searchsorted(edges[::2], ends), prepend=0)


def keys_of(words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return (hashes ^ np.uint64(2**63)).view(np.int64)


@cache
def subword_sizes(ranks: bytes) -> np.ndarray:
    """Bytes of each subword, by id."""
    sizes = np.zeros(STOP, np.int64)
    for token, rank in map(bytes.split, ranks.splitlines()):
        sizes[int(rank)] = len(base64.b64decode(token))
    return sizes


def subwords(words: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all ``words``, each with a space before it, and their number by word.

    Words are encoded together, which takes far less time than a call for each.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text = b" ".join(words).decode()
    parts = [text] if text.isascii() else OPEN_BORDER.sub("\\1\n", text).split("\n")
    encode = unit_counts(ranks).encoding.encode_to_numpy
    ids = np.concatenate([encode(" " + part) for part in parts]).astype(np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    return ids, np.diff(np.searchsorted(np.cumsum(subword_sizes(ranks)[ids]), ends) + 1, prepend=0)


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids and their number by word from a column of ``ids``."""
    packed = column.to_pylist()
    return (np.frombuffer(b"".join(packed), np.uint16).astype(np.int64),
            np.fromiter(map(len, packed), np.int64, len(packed)) // 2)


def count_words(texts: DataFrame, ranks) -> DataFrame:
    """``key, lead, ids, n``: distinct words with their leading id, all their ids (16 bits each) and frequency."""

    def rows(found: list[pa.Table]) -> pa.RecordBatch:
        counts = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")])
        words = counts["word"].to_numpy().tolist()
        ids, sizes = subwords(words, ranks.value)
        ends = np.cumsum(sizes)
        borders = np.concatenate([[0], 2 * ends]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(borders), pa.py_buffer(ids.astype(np.uint16))])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys_of(words)), pa.array(ids[ends - sizes]), packed, counts["n_sum"].combine_chunks()],
            names=["key", "lead", "ids", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                words, places, _ = distinct_words(batch.column(0).slice(at, TEXTS))
                found.append(pa.table({"word": pa.array(words, pa.binary()), "n": np.bincount(places, minlength=len(words))}))
                if sum(map(len, found)) > 600_000:
                    yield rows(found)
                    found.clear()
        if found:
            yield rows(found)

    return map_rows(texts, {"text": texts["text"]}, "key bigint, lead bigint, ids binary, n bigint", run).groupBy(
        "key", "lead", "ids").agg(F.sum("n").alias("n"))


def pairs_of(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys of the pairs of neighbours in each word's subwords and its end."""
    after = np.append(ids[1:], STOP)
    after[np.cumsum(sizes) - 1] = STOP
    return ids << 16 | after


def count_pairs(words: DataFrame) -> DataFrame:
    """``pair, n``: how often subwords follow each other in the distinct ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = np.unique(pairs_of(*unpack(batch.column(0))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["pair", "n"])

    return map_rows(words, {"ids": words["ids"]}, "pair bigint, n bigint", run).groupBy("pair").agg(F.sum("n").alias("n"))


class Lexicon:
    """What every task knows of the corpus: classes, subword frequencies and the frequent words."""

    def __init__(self, leads: np.ndarray, pairs: np.ndarray, before: np.ndarray, after: np.ndarray, texts: int,
                 frequent: np.ndarray, vocabulary: int):
        order = leads[np.argsort(-leads[:, 1], kind="stable"), 0]
        self.classes = OWN + np.arange(vocabulary) % SHARED
        self.classes[order[:OWN]] = np.arange(min(OWN, len(order)))
        tokens, types = np.zeros(vocabulary), np.ones(vocabulary)
        tokens[leads[:, 0]], types[leads[:, 0]] = leads[:, 1], leads[:, 2] + 1
        #: Tokens and distinct words by class.
        self.tokens, self.types = (np.bincount(self.classes, x, CLASSES) for x in (tokens, types))
        self.lead = np.log10(types / self.types[self.classes])
        #: Frequent pairs of subwords in order, one that no word has at the end, and whether these are all.
        pairs = np.concatenate([pairs[np.argsort(pairs[:, 0])], [[2**62, 0]]])
        self.pairs, self.pair_counts = pairs[:, 0].copy(), pairs[:, 1].copy()
        self.has_all_pairs = len(pairs) - 1 == before[:, 2].sum()
        #: Over all pairs, per subword: how often it is followed, by how many different ones, and its own share.
        self.followed, self.followers, share = np.zeros(vocabulary, np.int64), np.ones(vocabulary, np.int64), np.ones(vocabulary)
        self.followed[before[:, 0]], self.followers[before[:, 0]] = before[:, 1], before[:, 2] + 1
        share[after[:, 0]] += after[:, 1]
        self.share = share / share.sum()
        frequent = frequent[np.argsort(frequent[:, 0])]
        self.keys, self.counts = frequent[:, 0].copy(), frequent[:, 1].copy()
        #: Class and spelling (log10) of each frequent word, put in by ``put_spellings``.
        self.kinds, self.spellings = np.zeros(len(frequent), np.uint8), np.zeros(len(frequent))
        self.texts = texts

    def spell(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class, spelling and open pairs of words given by their subwords.

        A spelling is the probability (log10) of a word's subwords and its end within the class,
        by the pairs in the table. Open are the pairs that the table lacks; a word without has None.
        """
        pairs, ends, of = pairs_of(ids, sizes), np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
        at = np.searchsorted(self.pairs, pairs)
        known = self.pairs[at] == pairs
        d = self.followers[ids]
        steps = np.log10((np.where(known, self.pair_counts[at], 0) + d * self.share[pairs & STOP]) / (self.followed[ids] + d))
        leads, missing = ids[ends - sizes], np.full(len(sizes), None)
        if not self.has_all_pairs:
            words, starts = np.unique(of[~known], return_index=True)
            for word, own in zip(words.tolist(), np.split(pairs[~known], starts[1:])):
                missing[word] = own.tolist()
        return self.classes[leads], self.lead[leads] + np.bincount(of, steps, len(sizes)), missing

    def put_spellings(self, keys: np.ndarray, kinds: np.ndarray, spellings: np.ndarray) -> None:
        at = np.searchsorted(self.keys, keys)
        self.kinds[at], self.spellings[at] = kinds, spellings

    def describe(self, words: list[bytes], ranks: bytes) -> tuple[np.ndarray, ...]:
        """Key, class, count, two scores (log10), weight and open pairs of words.

        The scores are the logarithm of the count plus one and the word's probability within
        its class. Where the table lacks the word, the count is -1, the scores are 0 and its
        spelling, and open are the pairs that their table lacks. The weight is that of the class.
        """
        keys = keys_of(words)
        classes, spelling = np.empty(len(words), np.uint8), np.empty(len(words))
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        counts, missing = np.full(len(words), -1), np.full(len(words), None)
        at = at[known]
        counts[known], classes[known], spelling[known] = self.counts[at], self.kinds[at], self.spellings[at]
        new = np.flatnonzero(~known)
        if len(new):
            classes[new], spelling[new], missing[new] = self.spell(*subwords([words[k] for k in new.tolist()], ranks))
        mass = self.types[classes]
        weight = self.tokens[classes] + mass
        within = np.log10(np.where(known, counts + mass * 10.0 ** spelling, 1) / np.where(known, weight, 1))
        return (keys, classes, counts, np.log10(np.where(known, counts, 0) + 1),
                np.where(known, within, np.log10(mass) + spelling), weight, missing)


def spellings(words: DataFrame, lexicon) -> DataFrame:
    """``key, class, spelling`` (log10, by the pairs in the table) of words given by their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            kinds, spelled, _ = lexicon.value.spell(*unpack(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds, pa.int32()), pa.array(spelled)],
                                             names=["key", "class", "spelling"])

    return map_rows(words, {"key": words["key"], "ids": words["ids"]}, "key bigint, class int, spelling double", run)


def pair_gains(pairs: DataFrame, lexicon) -> DataFrame:
    """``pair, gain``: what the count of each of ``pairs`` adds to a spelling (log10) made without it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followers, share = lexicon.value.followers, lexicon.value.share
        for batch in batches:
            pair, n = (x.to_numpy() for x in batch.columns)
            gain = np.log10(1 + n / (followers[pair >> 16] * share[pair & STOP]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gain)], names=["pair", "gain"])

    return map_rows(pairs, {"pair": pairs["pair"], "n": pairs["n"]}, "pair bigint, gain double", run)


def word_gains(words: DataFrame, gains: DataFrame) -> DataFrame:
    """``key, gain`` of the words (``key, pairs``) that have open pairs with a count."""
    return words.where(F.size("pairs") > 0).distinct().select("key", F.explode("pairs").alias("pair")).join(
        gains, "pair").groupBy("key").agg(F.sum("gain").alias("gain"))


def frequent_gains(words: DataFrame, gains: DataFrame, lexicon) -> DataFrame:
    """``word_gains`` of words given by their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            missing = lexicon.value.spell(*unpack(batch.column(1)))[2].tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(missing, pa.list_(pa.int64()))], names=["key", "pairs"])

    return word_gains(map_rows(words, {"key": words["key"], "ids": words["ids"]}, "key bigint, pairs array<bigint>", run), gains)


def cut_windows(classes: list[np.ndarray], context: int = net.CONTEXT, chosen=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts: inputs with targets, which places to score, and the text of each window.

    All but a text's first window begin with ``context`` places that the one before has scored.
    ``chosen`` tells which windows to cut, given the text of each; by default all are.
    """
    step = net.WINDOW - context
    sizes = np.array([len(own) for own in classes])
    windows = np.maximum(-(-(sizes - context) // step), 1)
    texts = np.repeat(np.arange(len(classes)), windows)
    starts = (np.arange(len(texts)) - np.repeat(np.cumsum(windows) - windows, windows)) * step
    if chosen:
        own = chosen(texts)
        texts, starts = texts[own], starts[own]
    # every text follows the sign of its start; what a window has beyond its text's end is not scored
    flat = np.concatenate([*chain.from_iterable(([CLASSES], own) for own in classes), np.full(net.WINDOW, END)])
    firsts = np.cumsum(sizes + 1) - sizes - 1
    place = np.arange(net.WINDOW + 1)
    left = (sizes[texts] - starts)[:, None]
    rows = np.where(place <= left, flat[np.minimum((firsts[texts] + starts)[:, None] + place, len(flat) - 1)], END)
    scored = (place[:-1] < left) & ((place[:-1] >= context) | (starts == 0)[:, None])
    return rows, scored, texts


def fit_attention(texts: DataFrame, rounds: int = 3) -> dict[str, np.ndarray]:
    """Train on every word of ``texts`` (``pick, classes``), in parallel.

    The windows of all texts are dealt over the rounds. In each round every task starts
    from the same weights and trains on its own windows; the weights of the next round
    are the mean, weighted by their number.
    """
    weights = net.new_weights(CLASSES)
    for k in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], turn=k) -> Iterator[pa.RecordBatch]:
            total = 0

            def windows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                nonlocal total
                for batch in batches:
                    for at in range(0, len(batch), 200):
                        part = batch.slice(at, 200)
                        pick = part.column(0).to_numpy()
                        rows, real, _ = cut_windows([np.frombuffer(x, np.uint8) for x in part.column(1).to_pylist()], 0,
                                                    lambda of: (np.arange(len(of)) + pick[of]) % rounds == turn)
                        total += len(rows)
                        yield rows, real

            own = net.train(shared.value, windows(), CLASSES, 0.01 / (1 + 2 * turn))
            if total:
                yield pa.RecordBatch.from_arrays([pa.array([net.flatten(own).astype(float)]), pa.array([total])],
                                                 names=["weights", "n"])

        mean = (map_rows(texts, {"pick": texts["pick"], "classes": texts["classes"]}, "weights array<double>, n bigint", learn)
                .select("n", F.posexplode("weights").alias("place", "weight")).groupBy("place")
                .agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).orderBy("place").toPandas())
        if len(mean):
            weights = net.unflatten(mean["weight"].to_numpy(), weights)
    return weights


def read_texts(rows: DataFrame, ranks, lexicon) -> DataFrame:
    """What the scores of texts take from their words, all but the classes' probabilities.

    ``classes`` has a byte for each word and the end. Words outside the lexicon's table
    follow with their number of occurrences, so that their counts can be joined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, end = lexicon.value.texts, bytes([END])
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                words, places, sizes = distinct_words(part.column(3))
                keys, classes, counts, base, score, weight, missing = lexicon.value.describe(words, ranks.value)
                of = np.repeat(np.arange(len(part)), sizes)
                edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
                packed = classes[places].tobytes()
                known = counts[places] >= 0
                add = lambda values: np.bincount(of, values, len(part)).astype(float)
                rare, repeats = np.unique(of[~known] * len(keys) + places[~known], return_counts=True)
                offsets = pa.array(np.searchsorted(rare, np.arange(len(part) + 1) * len(keys)).astype(np.int32))
                rare = rare % max(len(keys), 1)
                lists = [pa.array(x) for x in (keys[rare], repeats, score[rare], weight[rare])]
                lists.append(pa.array(missing[rare].tolist(), pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([packed[a:b] + end for a, b in zip(edges, edges[1:])], pa.binary()),
                     pa.array(sizes + 1), pa.array(add(known).astype(np.int64) + bool(texts)),
                     pa.array(add(base[places]) + np.log10(texts + 1)), pa.array(add(np.where(known, score[places], 0))),
                     *[pa.ListArray.from_arrays(offsets, x) for x in lists]],
                    names=["doc_id", "held_out", "pick", "classes", "n_tokens", "n_known", "base", "score",
                           "key", "n", "mass", "total", "pairs"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, {name: F.col(name) for name in ("doc_id", "held_out", "pick", "text")},
                    f"doc_id {kind}, held_out boolean, pick bigint, classes binary, n_tokens bigint, n_known bigint, "
                    "base double, score double, key array<bigint>, n array<bigint>, mass array<double>, "
                    "total array<double>, pairs array<array<bigint>>", run)


def add_context(texts: DataFrame, weights) -> DataFrame:
    """``texts`` without their ``classes``, whose probabilities by the attention model are in ``score`` then."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context = []
            for at in range(0, len(batch), 200):
                part = [np.frombuffer(x, np.uint8) for x in batch.column(0).slice(at, 200).to_pylist()]
                windows, scored, text = cut_windows(part)
                found, opens = np.zeros(len(part)), scored[:, 0]
                for own, first in ((np.flatnonzero(opens), 0), (np.flatnonzero(~opens), net.CONTEXT)):
                    for k in range(0, len(own), 32):
                        some = own[k:k + 32]
                        logs = net.log_probabilities(weights.value, windows[some, :-1], np.minimum(windows[some, 1:], END), first)
                        found += np.bincount(text[some], (logs * scored[some, first:]).sum(1), len(part))
                context.append(found / np.log(10))
            score = batch.column(1).to_numpy() + np.concatenate([np.empty(0), *context])
            yield pa.RecordBatch.from_arrays([pa.array(score), *batch.columns[2:]], names=["score", *rest])

    rest = [name for name in texts.columns if name not in ("classes", "score")]
    schema = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in ("score", *rest))
    return map_rows(texts, {name: texts[name] for name in ("classes", "score", *rest)}, schema, run)


def smallest_fitting(counts: DataFrame) -> int:
    """The smallest frequency ``n`` from which on the rows fit into a table of ``TABLE`` entries."""
    sizes = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    above = np.cumsum([row["count"] for row in sizes])
    return min((row["n"] for row, size in zip(sizes, above) if size <= TABLE), default=2**62)


def score_texts(docs: DataFrame, held_out: Column, ranks: str) -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows that are not ``held_out``.

    ``ranks`` is the path of a file of byte-level BPE ranks, read on the driver. Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: tokens are
    words and an end, known ones occur in the rows learned from, and the scores are log10
    probabilities of the text, by add-one word frequencies and by the model. A null or
    empty text is just an end.
    """
    spark = docs.sparkSession
    with open(ranks, "rb") as file:
        table = spark.sparkContext.broadcast(file.read())
    rows = docs.select(docs["doc_id"], docs["text"], F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.pmod(F.xxhash64(docs["text"]), F.lit(2**31)).alias("pick"))
    learned = rows.where("not held_out")
    words = materialise(count_words(learned, table), "words")
    pairs = materialise(count_pairs(words), "pairs")
    texts = learned.count()
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = tokens + texts, types + bool(texts)

    least, least_pair = smallest_fitting(words), smallest_fitting(pairs)
    numbers = lambda frame: np.column_stack([x.to_numpy() for x in frame.toArrow().columns]).astype(np.int64)
    before, after = F.shiftright("pair", 16).alias("id"), F.col("pair").bitwiseAND(STOP).alias("id")
    known = Lexicon(
        numbers(words.groupBy("lead").agg(F.sum("n"), F.count("*"))), numbers(pairs.where(F.col("n") >= least_pair)),
        numbers(pairs.groupBy(before).agg(F.sum("n"), F.count("*"))), numbers(pairs.groupBy(after).agg(F.sum("n"))),
        texts, numbers(words.where(F.col("n") >= least).select("key", "n")), STOP + 1)
    lexicon = spark.sparkContext.broadcast(known)
    frequent = words.where(F.col("n") >= least)
    spelled = spellings(frequent, lexicon)
    if not known.has_all_pairs:
        gains = materialise(pair_gains(pairs.where(F.col("n") < least_pair), lexicon), "pair-gains")
        spelled = spelled.join(frequent_gains(frequent, gains, lexicon), "key", "left").select(
            "key", "class", F.col("spelling") + F.coalesce("gain", F.lit(0.0)))
    known.put_spellings(*[x.to_numpy() for x in spelled.toArrow().columns])
    lexicon = spark.sparkContext.broadcast(known)

    read = materialise(read_texts(rows, table, lexicon).withColumn("row", F.monotonically_increasing_id()), "read")
    weights = spark.sparkContext.broadcast(fit_attention(read.where("not held_out").select("pick", "classes")))
    scored = materialise(add_context(read.select(
        "row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "classes"), weights), "scored")
    rare = read.select("row", F.inline(F.arrays_zip("key", "n", "mass", "total", "pairs")))
    if not known.has_all_pairs:
        rare = rare.join(word_gains(rare.select("key", "pairs"), gains), "key", "left").withColumn(
            "mass", F.col("mass") + F.coalesce("gain", F.lit(0.0)))
    rare = rare.select("row", "key", "n", "mass", "total").join(
        words.where(F.col("n") < least).select("key", F.col("n").alias("found")), "key", "left").withColumn(
        "found", F.coalesce("found", F.lit(0)))
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("found") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.col("found") + 1)).alias("more_base"),
        F.sum(F.col("n") * (F.when(F.col("found") > 0, F.log10(F.col("found") + F.pow(F.lit(10.0), "mass")))
                                .otherwise(F.col("mass")) - F.log10("total"))).alias("more_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        plus("score", "more_score").alias("score"))

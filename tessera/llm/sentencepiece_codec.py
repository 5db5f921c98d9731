"""SentencePiece encoding and decoding through a table of distinct chunks.

In a vocabulary whose pieces never run from a word into the white space after it,
a text can be cut before every run of white-space markers, and each chunk has the
same pieces wherever it stands. Each task therefore segments every distinct chunk
once, with the library, and joins the ids back by position.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text import map_rows

MARK = "▁"
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class ChunkTable:
    """Ids and decoded text of distinct chunks for one model.

    ``size`` bounds the chunks remembered between batches of texts.
    """

    def __init__(self, model: bytes, size: int = 100_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(k) for k in range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("this model has pieces that cross white space; its texts can't be cut into chunks")
        self.size = size
        self.ids: dict[str, str] = {}
        self.texts: dict[str, str] = {}
        self.end = str(self.model.eos_id())

    def chunks(self, text: str) -> list[str]:
        """The chunks of a text, each without its first marker."""
        if MARK in text or "  " in text or text[:1] == " ":
            return [chunk[1:].replace(MARK, " ") for chunk in CHUNK.findall(MARK + text.replace(" ", MARK))]
        return text.split(" ") if text else []

    def learn(self, chunks: set[str]) -> None:
        """Segment the chunks not seen yet."""
        if len(self.ids) > self.size:
            self.ids.clear()
            self.texts.clear()
        new = [chunk for chunk in chunks if chunk not in self.ids]
        mark = [self.model.piece_to_id(MARK)]
        found = [ids if chunk else mark for chunk, ids in zip(new, self.model.encode(new, num_threads=1))]
        self.texts.update(zip(new, self.model.decode(found, num_threads=1)))
        self.ids.update((chunk, " ".join(map(str, ids))) for chunk, ids in zip(new, found))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Per text its ids, joined by spaces and closed by the end id, and the text they decode to."""
        cut = [self.chunks(text) for text in texts]
        self.learn(set().union(*cut))
        for chunks in cut:
            yield " ".join([*map(self.ids.__getitem__, chunks), self.end]), " ".join(map(self.texts.__getitem__, chunks))


@cache
def chunk_table(model: bytes) -> ChunkTable:
    """One table for all tasks that run in this process."""
    return ChunkTable(model)


def encode_texts(docs: DataFrame, model: str, outputs: dict[str, tuple[str, Callable]]) -> DataFrame:
    """Encode and decode ``docs.text`` with the SentencePiece model file at path ``model``.

    Returns ``doc_id`` and the columns of ``outputs``: name -> (type, function of the
    ids as decimal text and the decoded text). Null and empty texts have just the end
    id and decode to an empty text. The model file is read on the driver, so it need
    not be on the executors.
    """
    with open(model, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())
    functions = [function for _, function in outputs.values()]
    types = {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    kinds = [types[kind] for kind, _ in outputs.values()]
    names = ["doc_id", *outputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(proto.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part.column(1).to_pylist()]
                rows = [[f(ids, text) for f in functions] for ids, text in table.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, {"doc_id": docs["doc_id"], "text": docs["text"]},
                    ", ".join([f"doc_id {kind}", *[f"{name} {t}" for name, (t, _) in outputs.items()]]), run)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``."""
    return encode_texts(docs, model, {
        "n_tokens": ("bigint", lambda ids, text: ids.count(" ") + 1),
        "ids_sha256": ("string", lambda ids, text: sha256(ids)),
        "decoded_sha256": ("string", lambda ids, text: sha256(text)),
    })


def token_ids(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``."""
    return encode_texts(docs, model, {
        "ids": ("array<int>", lambda ids, text: [int(x) for x in ids.split(" ")]),
        "decoded": ("string", lambda ids, text: text),
    })

"""The stages from raw documents to packed sequences, on a small corpus made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

COOKIES = "accept our biscuits to read on"
#: An invented insult, so that no real one is needed.
INSULT = "grumblenose"


def prose(draw: random.Random, n: int) -> str:
    """Words of random letters, so that texts share hardly any."""
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables, and the text each document should be packed with."""
    draw = random.Random(11)
    passage = prose(draw, 70)
    texts, want, toxic = [], {}, {}

    def put(text: str | None, left: str | None = None) -> int:
        texts.append(text)
        if left is not None:
            want[len(texts) - 1] = left
        return len(texts) - 1

    for k in range(60):
        own = prose(draw, 90)
        toxic[put(f"{own}\n{COOKIES}", own)] = 0
    for k in range(40):
        own = prose(draw, 90)
        toxic[put(own, own)] = 0
    for k in range(20):
        number = put(f"{prose(draw, 40)} {INSULT} {prose(draw, 40)} {INSULT}" + f"\n{COOKIES}" * (k % 2))
        if k < 15:
            toxic[number] = 1
    first, second = prose(draw, 90), prose(draw, 90)
    put(f"{first}\n{passage}", f"{first}\n{passage}")
    put(f"{second}\n{passage}", second)
    put(want[3].upper())
    put(f"{first}\n{passage}")
    put("far too short")
    put("go " * 200)
    put(None)
    put("")
    long = prose(draw, 3_000)
    put(long, long)

    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, "en", "one host", len(text or "")) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.repartition(4).write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1, mark) for k, mark in toxic.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, want


def test_every_stage_drops_what_it_should_and_nothing_else(spark, corpus):
    from tokenizers import Tokenizer

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root, want = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, root).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.doc_id] += row.length
    assert sizes == {k: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for k, text in want.items()}
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096


def test_stages_return_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus[0]).schema == docs.schema, name

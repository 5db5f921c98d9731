"""Cutting repeated text loses no passage. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import paragraphs
from tessera.llm.components import connected_components
from tessera.llm.text import may_be_in, rows_with

SCHEMA = "doc_id bigint, text string, n_chars bigint, source string, key string, cluster int"


def passage(name: str, n: int) -> str:
    """Words that no other passage has."""
    return " ".join(f"{name}{k}" for k in range(n))


def cut(spark, texts):
    rows = [(k, text, len(text or ""), "s", "clash", 1) for k, text in enumerate(texts)]
    left = paragraphs.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert left.columns == ["doc_id", "text", "n_chars", "source", "key", "cluster"]
    return {row.doc_id: row.text for row in left.collect()}


def test_a_passage_stays_when_the_paragraph_that_had_it_first_goes(spark):
    p, n = passage("p", 400), passage("n", 70)
    left = cut(spark, [p, f"{p} {n}", f"{passage('a', 60)} {n} {passage('b', 60)}"])
    assert left == {0: p, 2: f"{passage('a', 60)} {n} {passage('b', 60)}"}


def test_extension_ends_at_the_border_of_a_paragraph_that_goes(spark):
    p, q, m = passage("p", 200), passage("q", 60), passage("m", 60)
    near = f"{p} {passage('x', 20)}"
    left = cut(spark, [p, f"{near}\n{q}", f"{m} {passage('x', 20)} {q} {passage('y', 40)}"])
    assert left[0] == p and left[1] == q
    assert left[2].split() == f"{m} {passage('x', 20)} {passage('y', 40)}".split()


@pytest.mark.parametrize("seed", [1, 2])
def test_every_passage_survives_somewhere_and_long_repeats_go(spark, seed):
    draw = random.Random(seed)
    pool = [passage(f"w{k}x", draw.randint(60, 110)) for k in range(14)]
    texts = ["\n".join(" ".join(draw.sample(pool, draw.randint(2, 4))) for _ in range(draw.randint(1, 2))) for _ in range(16)]
    texts += [None, "", texts[0], texts[3].upper(), f"{passage('long', 3000)} {pool[0]}"]
    left = " ".join(text or "" for text in cut(spark, texts).values()).lower().split()
    before = " ".join(text or "" for text in texts).lower().split()
    assert set(left) == set(before)
    assert len(left) < 1.35 * len(set(before)) < len(before)


def test_large_bands_compare_only_what_may_be_similar(spark):
    draw = np.random.default_rng(5)
    new = lambda n: draw.integers(0, 2**32, n, np.uint64).tolist()
    centre = new(100)
    sets = [set(centre)]
    for _ in range(60):
        own = {*draw.permutation(centre)[:75].tolist(), *new(25)}
        sets += [{*sorted(own)[k:], *new(3 * k)} for k in range(5)]
    shingles = [(k, np.array(sorted(x), "<u4").tobytes()) for k, x in enumerate(sets)]
    members = spark.createDataFrame([(1, 0, k, k) for k in range(len(sets))],
                                    "band bigint, centre bigint, key bigint, cluster bigint")
    got = {tuple(sorted(row)) for row in paragraphs.alike(
        members, spark.createDataFrame(shingles, "key bigint, shingles binary")).collect()}
    similar = {(a, b) for b in range(1, len(sets)) for a in range(1, b)
               if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    assert len(similar) >= 300 and similar <= got and len(got) < 2 * len(similar)


def test_only_pieces_that_two_texts_keep_are_looked_up(spark):
    # Texts 1 and 2 have key 7; in text 3 it touches a paragraph that goes, in text 4 it ends where one begins.
    pieces = spark.createDataFrame(
        [(1, 1, 0, 7), (None, 2, 40, 7), (3, 3, 10, 7), (4, 4, 5, 7), (5, 5, 0, 8), (6, 6, 60, 8), (7, 7, 0, 9), (7, 7, 30, 9)],
        "doc_id bigint, text_key bigint, word bigint, key bigint")
    removed = spark.createDataFrame([(3, 3, 34, 20), (4, 4, 30, 20), (6, 6, 0, 30), (6, 6, 30, 31)],
                                    "doc_id bigint, text_key bigint, word bigint, n_words bigint")
    kept = paragraphs.shared_pieces(pieces, removed).collect()
    assert sorted((row.text_key, row.word, row.key) for row in kept) == [(1, 0, 7), (2, 40, 7), (4, 5, 7)]


def test_differences_are_counted_in_their_band_without_a_row_for_each(spark):
    sets = [(1, [5, 6]), (1, [5, 7]), (1, [5, 6, 8]), (2, [5, 9])]
    unlike = spark.createDataFrame(sets, "band bigint, unlike array<bigint>")
    level = np.frombuffer(paragraphs.commonness(unlike.repartition(3)), np.uint8)
    batch = pa.RecordBatch.from_pydict({"band": [band for band, _ in sets], "unlike": [x for _, x in sets]})
    row, each, slots = paragraphs.slots_of(batch)
    found = {(sets[r][0], d): int(n) for r, d, n in zip(row, each.tolist(), level[slots])}
    assert found == {(1, 5): 13, (1, 6): 8, (1, 7): 0, (1, 8): 0, (2, 5): 0, (2, 9): 0}
    assert np.count_nonzero(level) == 2


def test_the_key_filter_holds_every_key_and_few_others(spark):
    keys = [-2**63, -1, 0, 1, 32767, 32768, 2**26 - 1, 2**63 - 1, *np.random.default_rng(3).integers(-2**63, 2**63 - 1, 500).tolist()]
    held = may_be_in(spark.createDataFrame([(k,) for k in keys], "key bigint").repartition(3))
    assert spark.createDataFrame([(k,) for k in keys], "other bigint").where(held("other")).count() == len(keys)
    assert spark.range(100_000, 200_000).where(held("id")).count() < 20
    none = may_be_in(spark.createDataFrame([], "key bigint"))
    assert spark.range(10).where(none("id")).count() == 0


def test_rows_without_a_wanted_key_go_before_a_shuffle(spark):
    wanted = [-2**63, -1, 0, 7, 2**63 - 1]
    rows = [(None if k % 2 else k, f"text {k}", key) for k, key in enumerate([*wanted, *wanted, *range(1000, 9000)])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, text_key bigint")
    left = rows_with(spark.createDataFrame([(k,) for k in wanted], "key bigint"))(table, "text_key")
    assert left.schema == table.schema and "Exchange" not in left._jdf.queryExecution().executedPlan().toString()
    got = {tuple(row) for row in left.collect()}
    assert set(rows[:10]) <= got <= set(rows) and len(got) < 20
    none = rows_with(spark.createDataFrame([], "key bigint"))
    assert none(table, "text_key").count() == 0


def test_links_found_first_are_not_read_again_one_by_one(spark, monkeypatch):
    words = passage("w", 100).split()
    texts = [" ".join([*words[:k], "other", *words[k + 1:]]) for k in range(10, 50)]
    found = paragraphs.paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    given = []

    def counted(links):
        given.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(paragraphs, "connected_components", counted)
    groups = paragraphs.clusters(found.where("whole")).collect()
    assert len(groups) == 40 and len({row.cluster for row in groups}) == 1
    assert given[0] > 80 and given[1] <= 40


def test_components_are_named_by_their_smallest_node(spark):
    draw = random.Random(4)
    nodes = draw.sample(range(-10**9, 10**9), 300)
    links = [(nodes[k], nodes[k + 1]) for k in range(99)] + [(nodes[150], x) for x in nodes[100:150]]
    links += [tuple(draw.sample(nodes[151:], 2)) for _ in range(70)] + [(nodes[299], nodes[299])]
    names = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in names:
        for a, b in links:
            if a != b:
                names[a] = names[b] = min(names[a], names[b])
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(3)).collect()
    assert {row.node: row.component for row in got} == names and len(got) == len(names)

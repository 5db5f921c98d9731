"""Source divergence, collocations and benchmark leaks against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import collocations, decontamination, jobs, source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint, item string, words string, value double"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts in two languages and several sources, one of which holds most rows."""
    draw = random.Random(8)
    vocabulary = ["The", "of", "new", "York", "ciudad", "été", "x-1", "a", "ÀB", "3rd", "naïve", "end"]
    rows = []
    for k in range(120):
        words = draw.choices(vocabulary, weights=range(12, 0, -1), k=draw.randint(0, 60))
        marks = draw.choices([" ", "  ", ", ", ".\n", "\t", " - "], weights=[12, 1, 2, 1, 1, 1], k=len(words))
        text = "".join(word + mark for word, mark in zip(words, marks))
        rows.append((k, text, draw.choice(["en", "en", "fr", None]), draw.choice(["hot", "hot", "hot", "b", "c", None])))
    rows += [(200, None, "en", "silent"), (201, "", "zz", "only"), (202, "", "zz", "other"), (203, "once upon", "yy", "q"),
             (204, "in new york city " * 3000, "en", "long"), rows[5], rows[5]]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 7, "clash", "clash", 0.5) for row in texts], SCHEMA).repartition(5)


def expected_divergences(texts, least_docs: int, top: int):
    docs_with, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in texts:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        docs_with[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, found in docs_with.items():
        kept = [term for term, n in found.items() if n >= least_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 1) // (total + len(kept)) for term in kept}

        every = shares(sum(groups.values(), Counter()))
        by_source = {source: shares(count) for source, count in groups.items()}
        for source, p in by_source.items():
            pairs = [(other, sum((p[t] - q[t]) ** 2 // q[t] for t in kept))
                     for other, q in by_source.items() if other != source]
            terms = [(t, (p[t] - every[t]) ** 2 // every[t]) for t in kept if groups[source][t] and p[t] > every[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                yield from ((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked))


@pytest.mark.parametrize("tile", [512, 2])
def test_divergences_match_sums_over_terms(docs, texts, tile):
    got = source_divergence.divergences(docs, least_docs=3, top_terms=4, tile=tile).collect()
    assert sorted(map(tuple, got)) == sorted(expected_divergences(texts, 3, 4))


def test_cells_equal_sums_over_terms_for_many_counts():
    draw = np.random.default_rng(1)
    counts = draw.poisson(3, (5, 64))
    shares = 1 + 10**7 * (counts + 1)
    source, count = np.nonzero([np.isin(np.arange(1, 20), row) for row in counts])
    bits = np.array([sum(1 << int(t) for t in np.flatnonzero(counts[s] == n + 1)) for s, n in zip(source, count)], np.uint64)
    total = np.zeros((5, 5), np.int64)
    source_divergence.add_cells(total, 0, source, 1 + 10**7 * (count + 2), bits, np.full(5, 1 + 10**7))
    assert total.tolist() == [[int(((p - q) ** 2 // q).sum()) for q in shares] for p in shares]


def expected_collocations(texts, least: int, top: int):
    found, words_total = defaultdict(Counter), Counter()
    for _, text, lang, _ in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    for lang, f in found.items():
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            inside = any(len(other) > len(phrase) and b >= a and any(other[k:k + len(phrase)] == phrase for k in range(len(other)))
                         for other, b in candidates.items())
            if not inside:
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * words_total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                rows.append((" ".join(phrase), a, left, right, words_total[lang], score))
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, k + 1, *row) for k, row in enumerate(rows[:top]))


def test_collocations_match_plain_counts(docs, texts):
    got = collocations.collocations(docs, least=5, top=40).collect()
    want = sorted(expected_collocations(texts, 5, 40))
    assert sorted(map(tuple, got)) == want and len(want) > 50


def test_summaries_lose_no_frequent_key():
    draw = np.random.default_rng(2)
    parts = [np.unique(np.concatenate([np.repeat(np.arange(20, dtype=np.uint32), 5), draw.integers(100, 60_000, 2000)])
                       .astype(np.uint32), return_counts=True) for _ in range(20)]
    mass = sum(int(counts.sum()) for _, counts in parts)
    summary = collocations.Summary(mass // 100 + 1)
    for keys, counts in parts:
        packed = collocations.pack(keys, counts)
        summary.add(*collocations.unpack(packed))
        summary.merge()
    kept = summary.reaching(100)
    assert summary.lost > 0 and set(range(20)) <= set(kept.tolist()) and len(kept) <= summary.capacity


def expected_leaks(texts, items, window: int):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    for doc_id, text, *_ in texts:
        have, hit, ids = words(text), set(), set()
        for item, other in items:
            wanted = words(other)
            for k in range(max(1, len(wanted) - window + 1) if wanted else 0):
                run = wanted[k:k + window]
                for at in range(len(have) - len(run) + 1):
                    if have[at:at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        ids.add(str(item) if item is not None else "")
        yield doc_id, len(have), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


ITEMS = [(3, "Who, then: went to the OLD mill by the river at noon on été 3rd?"), (20, "went to the old mill by the river at noon"),
         (100, "short one"), (100, "new york"), (5, None), (6, ""), (7, "?!"), (None, "été"), (3, "Who, then: went to the old mill")]


@pytest.fixture(scope="module")
def leaky(texts):
    """Made-up documents that hold whole items, parts of them and near misses."""
    return [*texts[:12], (300, "x WHO then went\nto the old mill by-the-river, at noon on été 3RD y short   one", "en", "a"),
            (301, "went to the old mill by the river at dusk", "en", "a"), (302, "shorty one short", "en", "a"),
            (303, "", "en", "a"), (304, None, "en", "a"), (305, "went to the old mill by the river at noon " * 400, "en", "a")]


@pytest.mark.parametrize("pattern_chars", [8_000_000, 300])
def test_leaks_match_window_search(spark, leaky, monkeypatch, pattern_chars, tmp_path):
    monkeypatch.setattr(decontamination, "PATTERN_CHARS", pattern_chars)
    docs = spark.createDataFrame([(*row, 7, "clash", "clash", 0.5) for row in leaky], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = jobs.benchmark_leaks(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected_leaks(leaky, ITEMS, 10))


def test_passages_are_mapped_to_the_original_text(spark, leaky):
    docs = spark.createDataFrame([(*row, 7, "clash", "clash", 0.5) for row in leaky], SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = {row.doc_id: row for row in decontamination.leaked_passages(docs, items).where(F.size("spans") > 0).collect()}
    text = dict((row[0], row[1]) for row in leaky)[300]
    assert [text[s.start:s.end] for s in found[300].spans] == [
        "WHO then went\nto the old mill by-the-river, at noon on été 3RD", "short   one"]


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id bigint, text string")
    assert source_divergence.divergences(none).count() == 0
    assert collocations.collocations(none).count() == 0
    assert decontamination.leaked_passages(none, items).count() == 0
    clean = decontamination.leaked_passages(docs, items)
    assert clean.count() == docs.count() and clean.where(F.size("items") > 0).count() == 0

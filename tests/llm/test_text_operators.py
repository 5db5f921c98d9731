"""The text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import (attention, ball_tree, html_text, lm_scoring, packing, paragraphs, quality_rules,
                         sentencepiece_codec, simhash, token_counts, toxicity)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string, component_id int"


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(("ka", "lo", "mi", "Re", "su", "té"), k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: plain, copied, edited, empty, blank, null, very long, with odd white space and signs."""
    draw = random.Random(3)
    base = [prose(draw, n) for n in (1, 2, 3, 19, 20, 60, 200)]
    copies = [base[6], base[6].replace("kakaka", "x"), base[6] + " end", base[5].upper()]
    return [*base, *copies, None, "", "  ", "\n\t\n", "a\n\na\nb  c\n a", "#$% | <b>\x00 　 x▁y", "go " * 30,
            prose(draw, 30) + "\n" + base[5], base[5] + "\n" + prose(draw, 9000), "x" * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "xx", "host", len(text or ""), "clash", 7) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, texts[5], None, None, None, None, None)], SCHEMA)


def fingerprint(text: str | None) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, text)
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[k:k + 3]), seed=42).intdigest() for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    prints = [fingerprint(row.text) for row in rows]
    groups = {k: k for k in range(len(rows))}
    for a in groups:
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and groups[a] != groups[b]:
                groups = {k: groups[b] if g == groups[a] else g for k, g in groups.items()}
    smallest = {g: min((rows[k].doc_id for k in groups if groups[k] == g and rows[k].doc_id is not None), default=None)
                for g in set(groups.values())}
    want = Counter((row.doc_id, prints[k], smallest[groups[k]]) for k, row in enumerate(rows))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_every_close_pair_of_fingerprints_meets_at_an_anchor():
    draw = np.random.default_rng(5)
    points = draw.integers(0, 2**64, 300, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (300, 2)).astype(np.uint64)
    near = points ^ flips[:, 0] ^ flips[:, 1]
    rows, anchor, home = simhash.anchors(points, 2)
    at_home = dict(zip(rows[home], anchor[home]))
    rows, anchor, _ = simhash.anchors(near, 2)
    reached = set(zip(rows, anchor))
    assert all((k, at_home[k]) in reached for k in range(300))


def test_quality_figures_match_plain_counting(docs):
    def figures(text):
        text = text or ""
        words, seen, again = re.findall(WORD, text), set(), 0
        for line in text.split("\n"):
            if re.search(WORD, line):
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered),
                len(words) < 20 or 100 * len(covered) > 30 * len(words))

    got = quality_rules.judge(docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed").collect()
    assert Counter(map(tuple, got)) == Counter(figures(row.text) for row in docs.collect())


def test_boilerplate_goes_and_copies_are_no_boilerplate(spark):
    draw = random.Random(1)
    notice, story = prose(draw, 12), "\n".join(prose(draw, 30) for _ in range(4))
    rows = [(k, f"{prose(draw, 40)}\n{notice}", "a") for k in range(12)] + [(100 + k, story, "a") for k in range(12)]
    rows.append((200, f"{notice}\n{notice}", "a"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(docs, quality_rules.Rules(max_documents=8)).collect()}
    assert kept == {k: text.removesuffix("\n" + notice) for k, text, _ in rows if k < 200}


def test_documents_count_apart_however_much_they_share(spark):
    draw = random.Random(4)
    shared = "\n".join(prose(draw, 30) for _ in range(10))
    rows = [(k, f"{shared}\n{prose(draw, 25)}", "a") for k in range(60)]
    story = f"{prose(draw, 40)}\n{prose(draw, 40)}"
    rows += [(100 + k, story.replace("\n", "\n" * (k % 3 + 1)).replace("R", "rR"[k % 2]), "a") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdicts = quality_rules.judge(docs).collect()
    assert {r.doc_id for r in verdicts if r.kept} == set(range(100, 160))
    assert {r.boilerplate_words for r in verdicts if r.doc_id < 100} == {300}


def test_repeated_paragraphs_keep_their_first_occurrence(spark):
    draw = random.Random(2)
    passage = prose(draw, 60)
    edited = passage.replace(passage.split()[30], "other", 1)
    rows = [(1, prose(draw, 30) + "\n" + passage), (2, passage.upper().replace("É", "é") + "\n" + prose(draw, 30)),
            (3, edited), (4, prose(draw, 50)), (5, None), (6, "short\nshort")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = paragraphs.repeats(docs).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in found} == {(2, 0, 1, 1), (3, 0, 1, 1)}
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1].split("\n")[1], 4: rows[3][1], 5: None, 6: "short\nshort"}


def test_passages_inside_other_text_are_found(spark):
    draw = random.Random(5)
    passage = prose(draw, 50)
    wrapped = passage.split()
    rows = [(1, prose(draw, 40) + " é " + passage + " " + prose(draw, 70)),
            (2, prose(draw, 90) + " " + passage + " " + prose(draw, 40)),
            (3, prose(draw, 9) + "\n" + "\n".join(" ".join(wrapped[k:k + 8]) for k in range(0, 50, 8)) + "\nlast words"),
            (4, prose(draw, 150)), (5, "go " * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = dict(rows)
    found = paragraphs.repeats(docs).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(2, 1), (3, 1)}
    for row in found:
        words = texts[row.doc_id][row.start:row.end].split()
        assert len(words) == row.n_words >= paragraphs.PIECE and " ".join(words) in passage
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert {k: left[k] for k in (1, 4, 5)} == {k: texts[k] for k in (1, 4, 5)}
    for row in found:
        assert len(left[row.doc_id].split()) == len(texts[row.doc_id].split()) - row.n_words
    assert left[3].endswith("\nlast words") and "\n\n" not in left[3]


def test_passages_inside_other_text_go_whole(spark):
    draw = random.Random(6)
    rows, want = [], {}
    for k, n in enumerate((50, 51, 77, 130, 400)):
        passage = prose(draw, n)
        wrapped = re.sub(r"((?:\S+ ){7}\S+) ", r"\1\n", passage)
        rows += [(10 * k, f"{prose(draw, 40)} one {passage} two {prose(draw, 30)}"),
                 (10 * k + 1, f"{prose(draw, 12)} three {passage} four {prose(draw, 60)}"),
                 (10 * k + 2, f"five\n{wrapped}\nsix")]
        want[10 * k + 1] = want[10 * k + 2] = n
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.n_words for r in paragraphs.repeats(docs).collect()} == want
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert all(left[10 * k + 2] == "five\nsix" and "three  four" in left[10 * k + 1] for k in range(5))


def test_cutting_extents_out_of_a_text():
    text = "one two\nthree\n\nfour five\nsix"
    assert paragraphs.cut_out(text, []) == text
    assert paragraphs.cut_out(text, [(8, 13)]) == "one two\n\nfour five\nsix"
    assert paragraphs.cut_out(text, [(4, 19), (25, 28)]) == "one \n five"
    assert paragraphs.cut_out(text, [(0, len(text))]) == ""


def test_sentencepiece_ids_and_texts_are_the_library_s(spark, docs):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentencepiece_codec.token_ids(docs, path).collect()
    want = [(row.doc_id, model.encode(row.text or "", add_eos=True)) for row in docs.collect()]
    assert [(r.doc_id, r.ids, r.decoded) for r in got] == [(k, ids, model.decode(ids)) for k, ids in want]


def test_packing_fills_sequences_without_gaps(docs):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, 512), 512).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.doc_id] += row.length
    want = Counter()
    for row in docs.collect():
        want[row.doc_id] += len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) + 1
    assert sizes == want
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1


def test_pieces_are_consecutive_cuts_of_the_token_ids(docs):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start:start + 64], "<u4")
            want[row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(map(tuple, packing.token_pieces(docs, path, 64).collect())) == want


def test_word_table_refuses_a_tokenizer_that_keeps_white_space():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with pytest.raises(ValueError, match="white space"):
        packing.WordIds(definition)


def test_word_table_gives_the_ids_of_whole_texts():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        table = packing.WordIds(file.read(), size=5)
    texts = ["", "one", "it's 12ab, One\ntwo", "a\0b \0 c", " \0 ", "A <|endoftext|> b<|startoftext|>C", "e \u0301x \u0130", "one two",
             "Éa éa. e\u0301a ΑΣ ας. ΑΣ! ﬁx. ǅa \uf900b, 中文。 don't. 'tis x's' (y) z'-", "one. one!? two... ONE.\u00a0two\u2003x\x1cy"]
    for batch in ([text] for text in texts), [texts], [texts[::-1]]:
        for part in batch:
            want = [table.tokenizer.encode(text, add_special_tokens=False).ids + [packing.END] for text in part]
            assert [np.frombuffer(ids, "<u4").tolist() for ids in table.encode(part)] == want


def test_edited_trees_count_like_whole_texts():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        counts = token_counts.UnitCounts(file.read())
    whole = lambda text: len(counts.encoding.encode_ordinary(text))
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choices("ab' \n\t　s1!é", k=draw.randint(0, 900)))
        leaves = token_counts.leaves_of(text)
        tree = token_counts.TokenTree(leaves, [counts.count(leaf) for leaf in leaves], counts)
        for _ in range(5):
            start, length = draw.randint(0, len(text)), draw.randint(0, 200)
            new = "".join(draw.choices("ab' \n", k=draw.randint(0, 9)))
            text = text[:start] + new + text[start + length:]
            tree.edit(start, length, new)
            assert "".join(tree.leaves) == text and tree.tokens[1] == whole(text)


def test_top_vectors_match_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = {k: draw.normal(0, 0.2, 8).tolist() for k in range(300)} | {k: [0.1] * 8 for k in range(300, 400)}
    odd = [(900, None), (901, [math.nan] * 8), (902, [None] * 8), (None, [1.0] * 8), (5, vectors[5])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    found = ball_tree.top_k(ball_tree.whole_vectors(table, "embedding"), F.col("vec_id") % 20 == 0, 5, shard=90, block=9)
    whole = {k: [math.floor(64 * x) for x in v] for k, v in vectors.items()}
    want = set()
    for q in range(0, 400, 20):
        best = sorted((-sum(x * y for x, y in zip(whole[q], v)), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == want


def test_main_text_leaves_out_everything_else():
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='with-sidebar'><header>Site</header>"
            "<nav><ul><li>Menu</ul></nav><div class='ad'>Buy. Now!</div><article><h1>Ti&amp;tle</h1><p>One,\n two.<br>Three"
            "<p><b>Four &lt;five&gt;.</p><aside>See also</aside><ul><li>six<li>seven</ul><form>Name</form></article>"
            "<section id='comments'><p>Great!</p></section><script>var t='</p>';</script><footer>&copy;</footer></body>")
    assert html_text.main_text(page) == "Ti&tle\n\nOne, two. Three\n\nFour <five>.\n\nsix\n\nseven"
    assert [html_text.main_text(x) for x in (None, "", "<nav>x</nav>", "<p", "plain")] == ["", "", "", "", "plain"]


@pytest.mark.parametrize("outer", ["<article>{}</article>", "<main>{}</main>", "<main><h1>Top</h1><article>{}</article></main>"])
def test_short_parts_of_a_long_article_stay(outer):
    draw = random.Random(9)
    long = [prose(draw, 300) + "." for _ in range(3)]
    inside = ("<h2>Headline</h2><p>A lead.</p>" + "".join(f"<section><p>{text}</p></section>" for text in long)
              + "<section><section><p>Deep.</p></section></section>"
              + "<table><tr><th>Year<th>Sum<tr><td>2001<td>17</table>")
    page = f"<body><section><p>Elsewhere</p></section>{outer.format(inside)}</body>"
    want = [*["Top"] * ("Top" in outer), "Headline", "A lead.", *long, "Deep.", "Year", "Sum", "2001", "17"]
    assert html_text.main_text(page).split("\n\n") == want


def test_toxicity_holds_on_texts_not_trained_on(spark):
    draw = random.Random(8)
    bad = ["idiot", "scum", "worthless", "moron"]
    rows = [(k, prose(draw, 40) + (f" {draw.choice(bad)}, {prose(draw, 3)}" if k % 5 == 0 else ""), int(k % 5 == 0))
            for k in range(600)]
    table = spark.createDataFrame([*rows, (None, "", None), (999, None, None)], "doc_id bigint, text string, toxic int")
    labels = table.where("doc_id < 400").select("doc_id", "toxic")
    chain = toxicity.fit(table.select("doc_id", "text"), labels)
    got = {r.doc_id: r.toxic for r in toxicity.score(table, chain).collect()}
    assert len(got) == 602 and all(got[k] == bool(toxic) for k, _, toxic in rows if k >= 400)


def test_attention_gradients_match_differences():
    weights = {name: x.astype(float) for name, x in attention.new_weights(9).items()}
    rows = np.random.default_rng(0).integers(0, 9, (2, attention.WINDOW + 1))
    slopes = attention.gradients(weights, rows[:, :-1], rows[:, 1:], np.ones((2, attention.WINDOW)))
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-4, -2e-4):
            weights[name][at] += step
            losses.append(-attention.log_probabilities(weights, rows[:, :-1], rows[:, 1:]).mean())
        weights[name][at] += 1e-4
        assert math.isclose((losses[0] - losses[1]) / 2e-4, slope[at], rel_tol=1e-3)


def test_windows_score_every_place_once():
    texts = [np.arange(n) % 50 for n in (1, 16, 63, 64, 65, 112, 113, 1000)]
    rows, scored, of = lm_scoring.cut_windows(texts)
    for k, text in enumerate(texts):
        assert rows[of == k][:, 1:][scored[of == k]].tolist() == text.tolist()


def test_attention_learns_from_all_of_a_text(spark):
    text = bytes([3, 9] * 1500 + [50, 70] * 1500 + [lm_scoring.END])
    weights = lm_scoring.fit_attention(spark.createDataFrame([(5, text)] * 40, "pick bigint, classes binary").coalesce(1))
    rows, scored, _ = lm_scoring.cut_windows([np.frombuffer(text, np.uint8)], 0)
    logs = attention.log_probabilities(weights, rows[:, :-1], np.minimum(rows[:, 1:], lm_scoring.END))
    assert scored.sum() == len(text) and logs[:45].mean() > -1.5 and logs[50:90].mean() > -1.5


def test_base_scores_match_add_one_frequencies(docs):
    got = lm_scoring.score_texts(docs, F.col("doc_id") % 4 == 2, vocabulary("byte_bpe_50k.tiktoken")).collect()
    words = lambda text: [*(text or "").encode().lower().split(), None]
    rows = docs.collect()
    counts = Counter(w for row in rows if row.doc_id is None or row.doc_id % 4 != 2 for w in words(row.text))
    total = counts.total()
    want = sorted(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(row.text)) for row in rows)
    assert np.allclose(sorted(r.base_score for r in got), want)
    assert {r.train_tokens for r in got} == {total} and all(r.score <= 0 for r in got)


def test_scores_do_not_depend_on_table_sizes(docs, monkeypatch):
    score = lambda: {(r.doc_id, r.n_tokens): (r.n_known, r.base_score, r.score) for r in lm_scoring.score_texts(
        docs, F.col("doc_id") % 4 == 2, vocabulary("byte_bpe_50k.tiktoken")).collect()}
    whole = score()
    monkeypatch.setattr(lm_scoring, "TABLE", 150)
    small = score()
    assert small.keys() == whole.keys()
    assert all(np.allclose(small[k], whole[k], rtol=1e-6) for k in whole)


def test_words_encoded_together_equal_words_encoded_alone():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encode = token_counts.unit_counts(ranks).encoding.encode_ordinary
    draw = random.Random(5)
    # words made up for the test, many with white space that does not part words
    words = ["".join(draw.choices("ab'é1#\xa0\u3000\x85\x1c漢", k=draw.randint(1, 5))).encode() for _ in range(3000)]
    ids, sizes = lm_scoring.subwords(words, ranks)
    assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == [encode(" " + word.decode()) for word in words]


def test_words_of_many_texts_keep_their_places(texts):
    words, places, sizes = lm_scoring.distinct_words(pa.array(texts))
    want = [(text or "").encode().lower().split() for text in texts]
    assert [words[k] for k in places] == [word for own in want for word in own] and len(set(words)) == len(words)
    assert sizes.tolist() == [len(own) for own in want]


def test_pairs_of_subwords_are_counted_over_distinct_words(spark, docs):
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encode = token_counts.unit_counts(ranks).encoding.encode_ordinary
    want = Counter()
    for word in {w for row in docs.collect() for w in (row.text or "").encode().lower().split()}:
        ids = encode(" " + word.decode())
        want.update(x << 16 | y for x, y in zip(ids, [*ids[1:], lm_scoring.STOP]))
    table = spark.sparkContext.broadcast(ranks)
    assert dict(lm_scoring.count_pairs(lm_scoring.count_words(docs.repartition(5), table)).collect()) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0 and simhash.keep_one_per_group(none).count() == 0
    assert quality_rules.keep_good(none).count() == 0 and paragraphs.without_repeats(none).count() == 0
    assert packing.pack(packing.token_pieces(none, vocabulary("word_bpe_49k.json"))).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.keep_clean(docs, toxicity.fit(none, labels)).count() == docs.count()
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert ball_tree.top_k(ball_tree.whole_vectors(vectors, "embedding"), F.lit(True)).count() == 0
    assert lm_scoring.score_texts(none, F.lit(False), vocabulary("byte_bpe_50k.tiktoken")).count() == 0

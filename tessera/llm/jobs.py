"""The text operators applied to the whole tables below one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (ball_tree, collocations, decontamination, html_text, lm_scoring, packing, paragraphs,
                         quality_rules, sentencepiece_codec, simhash, source_divergence, toxicity)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group at two or fewer differing bits."""
    groups = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    verdicts = quality_rules.judge(table(spark, root, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "boilerplate_words")


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return sentencepiece_codec.token_digests(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract(table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")))


def repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph that an earlier document or place has already, beside that first occurrence."""
    found = paragraphs.repeats(table(spark, root, "documents"))
    return found.select("doc_id", "kept_doc_id", "paragraph", "kept_paragraph", "start", "end", "n_words", "cluster")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity verdict and category probabilities."""
    docs = table(spark, root, "documents")
    return toxicity.score(docs, toxicity.fit(docs, table(spark, root, "labels"))).drop("text_key")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product with every twentieth one."""
    vectors = ball_tree.whole_vectors(table(spark, root, "embeddings"), "embedding")
    return ball_tree.top_k(vectors, F.col("vec_id") % 20 == 0)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability by a language model that a seventh of the documents is kept out of."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 7 == 2
    return lm_scoring.score_texts(docs, held_out, tokenizer_file("byte_bpe_50k.tiktoken"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's word use departs from its language's other sources, and by which terms."""
    return source_divergence.divergences(table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages and a digest of the items."""
    found = decontamination.leaked_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))

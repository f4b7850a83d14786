"""Corpus jobs over the tables of one folder: ``job(spark, base_dir) -> DataFrame``.

Each applies one operator of this package, with its default parameters, to the
whole table and returns a digest of what it did to every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm import (
    dart_minhash,
    disclosure,
    edit_join,
    language_id,
    language_model,
    repeated_spans,
    source_mix,
    token_blocks,
    toxicity,
    weak_supervision,
    winnowing,
)
from equilens.llm.common import corpus_table
from equilens.session import shared_path


def word_tokenizer() -> str:
    """The tokenizer file used for token output, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    docs = corpus_table(spark, base_dir, "documents")
    return language_id.identify_languages(docs, language_id.fit_trigram_models(docs, "doc_id", "text", "lang"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each web page, from its text, its markup and its address."""
    docs = corpus_table(spark, base_dir, "documents")
    pages = language_id.page_evidence(corpus_table(spark, base_dir, "pages"))
    models = language_id.fit_trigram_models(docs, "doc_id", "text", "lang")
    return language_id.identify_languages(pages, models, "page_id", "text", "declared", "url")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return dart_minhash.near_duplicate_classes(corpus_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the keep decision of the voting rules."""
    return weak_supervision.judge_quality(corpus_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return winnowing.contamination(
        corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark")
    )


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id blocks; place, length and checksum of each, read back."""
    path = token_blocks.write_token_blocks(
        corpus_table(spark, base_dir, "documents"), shared_path(spark, "llm", "token-blocks"), word_tokenizer()
    )
    return token_blocks.read_token_index(spark, path)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights takes."""
    return source_mix.taken_words(corpus_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document, and of terms that disclose it."""
    return disclosure.span_digest(corpus_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic.  A fifth of the ids is never learnt from."""
    docs = corpus_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, corpus_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with a word, its class of nearly equal lines, and whether it is the class's first."""
    return edit_join.line_classes(corpus_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left without long strings that occur elsewhere."""
    return repeated_spans.remove_repeats(corpus_table(spark, base_dir, "documents")).drop("kept_text")


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is under a model of the others.  A fifth of the ids is never learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = language_model.score_texts(corpus_table(spark, base_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

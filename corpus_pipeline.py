"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes the documents that the one before it kept and applies its own
decisions to them; between stages the documents are written as Parquet and read
again, so a failure never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm import dart_minhash, language_id, source_mix, token_blocks, winnowing
from equilens.llm.common import corpus_table
from equilens.llm.queries import word_tokenizer
from equilens.session import shared_path

#: Names a row also where ids are null or repeated.
KEY = "_document"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    same = docs[KEY].eqNullSafe(rejected[KEY])
    return docs.join(rejected, same, "left_anti").drop(KEY)


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; the others go."""
    docs = _keyed(docs)
    models = language_id.fit_trigram_models(docs, "doc_id", "text", "lang")
    found = language_id.identify_languages(docs, models, id_col=KEY)
    return _without(docs, found.where(~F.col("kept")).select(KEY))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    docs = _keyed(docs)
    keepers = dart_minhash.near_duplicate_classes(docs, id_col=KEY).where("keeper").select(KEY)
    kept = docs.join(keepers, docs[KEY].eqNullSafe(keepers[KEY]), "left_semi")
    if not docs.groupBy(KEY).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([KEY])  # rows that repeat another's id and text
    return kept.drop(KEY)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    docs = _keyed(docs)
    found = winnowing.contamination(docs, corpus_table(spark, base_dir, "benchmark"), id_col=KEY)
    return _without(docs, found.where("contaminated").select(KEY))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources with target weights takes them."""
    return source_mix.mixed_documents(_keyed(docs), KEY).drop(KEY)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents as token ids; returns place, length and checksum of each."""
    path = token_blocks.write_token_blocks(docs, shared_path(spark, "llm", "token-blocks"), word_tokenizer())
    return token_blocks.read_token_index(spark, path)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, "llm", "pipeline", name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

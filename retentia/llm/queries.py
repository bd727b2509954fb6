"""The corpus operators applied to whole tables, with their production settings.

Each function takes a session and a folder of tables.  Tokenizer files are
looked up in the folder that TOKENIZER_DIR names unless one is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.collocations import mine_collocations
from retentia.llm.embedding_dedup import near_duplicate_vectors
from retentia.llm.exact_dedup import exact_duplicates
from retentia.llm.language_id import identify_languages
from retentia.llm.lm_scoring import score_texts
from retentia.llm.mixing import mix_sources
from retentia.llm.packing import pack_documents
from retentia.llm.simhash_dedup import simhash_groups
from retentia.llm.token_counts import count_tokens, read_ranks
from retentia.llm.topk_search import top_k_search
from retentia.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from retentia.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECES = "byte_bpe_50k.tiktoken"
LONG_TEXT_CHARS = 4000
URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file, read where the job starts and sent to the tasks."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text()


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts of the corpus."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five closest vectors of every fiftieth vector, by exact search."""
    return top_k_search(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file(PACKING_TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_size", "step_group")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, source_dir, "documents"))


def text_length_class() -> Column:
    """Documents name no domain, so long and short texts are the domains of the mix."""
    return F.when(F.length("text") >= LONG_TEXT_CHARS, F.lit("long")).otherwise(F.lit("short"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is read when all languages and sources weigh the same."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"), [text_length_class(), F.col("lang"), F.col("source")])
    return mixed.select("doc_id", F.col("level_0").alias("domain"), F.col("level_1").alias("lang"), F.col("level_2").alias("source"), F.col("mix_tokens").alias("tokens"), "copies")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; one document in four is never learned from."""
    held_out = in_fold(4, 2)
    found = identify_languages(read_table(spark, source_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; one document in five is never learned from."""
    scored = score_texts(read_table(spark, source_dir, "documents"), ~in_fold(5, 1))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and word-piece counts of every document."""
    return count_tokens(read_table(spark, source_dir, "documents"), read_ranks(tokenizer_file(PIECES)))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def near_duplicate_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every vector, where vectors with a cosine of 0.95 or more are near duplicates."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def frequent_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return mine_collocations(read_table(spark, source_dir, "documents"))

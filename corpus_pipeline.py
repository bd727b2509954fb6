"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns documents again, but
for the last, which returns the pieces of packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.exact_dedup import drop_exact_duplicates
from retentia.llm.language_id import UNDETERMINED, identify_languages
from retentia.llm.mixing import mix_sources
from retentia.llm.packing import pack_documents
from retentia.llm.queries import PACKING_TOKENIZER, read_table, text_length_class, tokenizer_file
from retentia.llm.simhash_dedup import drop_near_duplicates
from retentia.llm.storage import stored

#: Tokens to keep of all that are left, before packing.
MIX_SHARE = 0.8


def choose_rows(docs: DataFrame, needed: set[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` returns, with the columns of ``docs``.

    Columns that aren't ``needed`` get other names meanwhile, so that those
    which ``choose`` adds can't replace them.
    """
    names = [c if c.lower() in needed else f"input_{i}" for i, c in enumerate(docs.columns)]
    return choose(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def detect_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in no language and put the detected language in ``lang``."""

    def choose(given: DataFrame) -> DataFrame:
        found = identify_languages(given, F.lit(True)).filter(F.col("lang_pred") != UNDETERMINED)
        return found.withColumn("lang", F.col("lang_pred"))

    return choose_rows(docs, {"doc_id", "text", "lang"}, choose)


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Trim languages and sources that outweigh the others; no document is repeated."""
    levels = [text_length_class(), F.col("lang"), F.col("source")]

    def choose(given: DataFrame) -> DataFrame:
        return mix_sources(given, levels, total_share=MIX_SHARE, max_epochs=1).filter("copies > 0")

    return choose_rows(docs, {"doc_id", "text", "lang", "source"}, choose)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences, as the pieces of documents they hold."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("language identification", detect_language),
    ("exact deduplication", remove_copies),
    ("near-duplicate removal", remove_near_copies),
    ("source mixing", balance_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)

"""Prepares the table ``documents`` for training: filters, deduplicates, masks, mixes and encodes it.

Each stage reads what the one before has written, so a stage that fails can start again alone.  Every stage turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, mixing, near_duplicates, pretokens, quality, secrets
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import read_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, with their repeated rows; null, empty and very short texts go."""
    return quality.keep_good(docs, quality.language_references(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, once; documents without words all stay."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows, with credentials masked; null and empty texts stay as they are."""
    masked = secrets.mask_secrets(docs, secrets.learn_formats(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; a null source is a source of its own, and texts without words stay out."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and decoded text of every row; a null text is taken as empty."""
    return bpe.encode_documents(docs, pretokens.default_tokenizer())


STAGES = [
    ("quality rules", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written to the shared checkpoint folder."""
    docs, out = read_table(spark, folder, "documents"), fresh_dir(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{out}/{place}")
        docs = spark.read.parquet(path)
    return docs

"""Turn a folder of raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, secrets are
masked, the sources are mixed to their target weights, and the mix is packed into
sequences.  Every stage takes ``(spark, docs, tables)`` and returns a DataFrame; its
rows are written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.llm import mixing, near_dedup, packing, secret_scan, toxicity
from starling.llm.storage import stored
from starling.llm.tokens import default_tokenizer
from starling.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the lexicon is learned from ``labels``."""
    return toxicity.without_toxic(docs, read_table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents, or stretches of them, as often as the mix of the sources takes them."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every piece of the mix with its sequence and place."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs

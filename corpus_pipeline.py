"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before wrote, so a failed run repeats one stage at
most, and rows are named by their place in those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratekit.llm import bpe, packing
from cratekit.llm.credentials import mask_credentials
from cratekit.llm.exact_dedup import drop_copies
from cratekit.llm.jobs import VOCABULARY
from cratekit.llm.near_dedup import drop_near_duplicates
from cratekit.llm.toxicity import drop_toxic, learn_toxicity
from cratekit.session import stored
from cratekit.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the table ``labels`` finds toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return drop_toxic(docs, learn_toxicity(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs, at_rest=True)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(docs, at_rest=True)


def hide_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return mask_credentials(docs, at_rest=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with their token ids, in sequences of 1024 tokens."""
    return packing.pack_documents(docs, bpe.read_vocabulary(VOCABULARY), keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("credentials", hide_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs

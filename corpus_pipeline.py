"""From raw documents to token ids, in five stages.

    quality rules, near duplicates, secrets, target mix, token ids

Each stage reads what the one before it wrote. ``run`` applies all of them and returns the
last table; ``STAGES`` lists them for callers that keep the tables between."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatlens.llm import bpe, mixing, quality_rules, secrets, shingle_join
from chatlens.llm.stored import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return quality_rules.kept_documents(spark, docs, sf_dir)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.first_of_components(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced."""
    return secrets.without_secrets(docs, secrets.trained())


def balanced_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares. Documents of
    rare ones can be in it more than once."""
    return mixing.sampled_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encoded_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", clean_documents),
    ("target mix", balanced_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents in ``sf_dir`` that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

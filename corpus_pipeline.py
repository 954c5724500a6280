"""Prepares a document table for language-model training, stage by stage.

Each stage takes the documents that the one before kept and applies its
decisions to them.  Stages are written as Parquet, so a lost executor or a later
run starts from the last finished one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import read
from tickflow.llm.mixing import mixed
from tickflow.llm.near_dedup import near_duplicates
from tickflow.llm.quality_rules import judge_documents
from tickflow.llm.queries import content_form, token_estimate, tokenizer_spec
from tickflow.llm.repeated_text import without_repeats
from tickflow.llm.tokens import tokenize_documents
from tickflow.session import run_folder


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base check or a learned rule rejects."""
    judged = judge_documents(docs, read(spark, sf_dir, "labels"))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


#: Bytes from which a repeated passage is cut: 99 of 100 passages of 50 words are longer.
PASSAGE = 240


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long repeated passages out of the texts; documents that consist of nothing else go."""
    cut = without_repeats(docs, PASSAGE).where("n_removed = 0 or trim(kept_text) != ''").select("doc_id", F.col("kept_text").alias("text"))
    return (docs.drop("text", "n_chars").join(cut, "doc_id")
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics approach their target shares."""
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": content_form()}
    return mixed(docs, columns, token_estimate()).where("mixed_in").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return tokenize_documents(docs, tokenizer_spec()).drop("decoded")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the token ids of what they keep."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

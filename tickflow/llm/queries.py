"""Corpus queries over a folder of tables, each ``(spark, root)`` plus optional parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.centroid_clusters import cluster_vectors
from tickflow.llm.common import read
from tickflow.llm.language import identify_languages
from tickflow.llm.lexical_search import search
from tickflow.llm.licenses import scan_licenses
from tickflow.llm.mixing import mixed
from tickflow.llm.near_dedup import near_duplicates
from tickflow.llm.nearest import nearest
from tickflow.llm.quality_rules import judge_documents
from tickflow.llm.repeated_text import without_repeats
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.tokens import tokenize_documents


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document, by rules learned from the labelled ones."""
    return judge_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def tokenizer_spec(path: str | None = None) -> str:
    """Text of a tokenizer file; ``path`` defaults to a file under ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    tokens = tokenize_documents(read(spark, root, "documents"), tokenizer_spec(tokenizer))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles at a similarity of 0.8."""
    return near_duplicates(read(spark, root, "documents"), width=4)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that passages of 400 bytes or more repeat anywhere, and a digest of the rest."""
    return without_repeats(read(spark, root, "documents")).drop("kept_text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them by a checksum of the id."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return (identify_languages(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident"))


def content_form() -> Column:
    """What a text looks like: a table, a notice with contact details, or prose.  The tables carry no other topic."""
    return F.expr("CASE WHEN text LIKE '%|%|%|%' THEN 'table' WHEN text LIKE '%@%.%' THEN 'contact' ELSE 'prose' END")


def token_estimate() -> Column:
    """About four bytes of text make a token."""
    return F.expr("ceil(octet_length(text) / 4)")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability and decision for every document, balanced over source, language and topic."""
    docs = read(spark, root, "documents")
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": content_form()}
    return mixed(docs, columns, token_estimate()).select(
        "doc_id", "mix_source", "mix_lang", "mix_topic", "mix_tokens", "mix_probability", "mixed_in")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read(spark, root, "embeddings"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find training texts that hold test questions."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Size and token count of every document, to plan training runs and find texts longer than the context."""
    path = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read(spark, root, "documents"), path.read_bytes())


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding after ten rounds of exact k-means."""
    return cluster_vectors(read(spark, root, "embeddings"))

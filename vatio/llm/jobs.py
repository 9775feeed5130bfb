"""Corpus jobs over a folder of stored tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vatio.llm import byte_bpe, fingerprints, fuzzy_lines, licences, near_duplicates, packing, quality, repeated_spans, surrogates, url_filter, vectors
from vatio.sources.tables import load


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on; set ``spark.vatio.surrogateKey`` to your own."""
    return spark.conf.get("spark.vatio.surrogateKey", "no secret set")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of near-duplicates over four-word shingles, and the one kept of each."""
    return near_duplicates.near_duplicates(load(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes that these decode to."""
    return byte_bpe.round_trip_digests(load(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(load(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), size=2048, end=0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    return quality.quality_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each group of equal or similar lines kept once in the corpus."""
    return fuzzy_lines.drop_repeated_lines(load(spark, tables_dir, "documents"))


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of sentences that an earlier document holds."""
    return repeated_spans.drop_repeated_spans(load(spark, tables_dir, "documents"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return fingerprints.compare_with_edits(load(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = load(spark, tables_dir, "embeddings")
    return vectors.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in the place of personal data."""
    return surrogates.replace_personal_data(load(spark, tables_dir, "documents"), surrogate_key(spark))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licences.licence_notices(load(spark, tables_dir, "documents"))


#: Which hosts and paths are let in or kept out whatever their words are.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is let in, judged by its address."""
    return url_filter.judge(load(spark, tables_dir, "pages"), PAGE_RULES)

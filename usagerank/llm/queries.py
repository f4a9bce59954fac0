"""Queries that run the corpus operators with production settings on a data directory.

Each query takes ``(spark, data_dir)`` and processes its entire input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from usagerank.llm.decontamination import Decontamination
from usagerank.llm.embedding_dedup import ProjectionForest
from usagerank.llm.jaccard_join import JaccardJoin
from usagerank.llm.language_id import LanguageModel, StringKernelRidge
from usagerank.llm.quality import GatedAttention
from usagerank.llm.sentence_pieces import PieceModel
from usagerank.llm.sharding import VectorPacking
from usagerank.llm.texts import use_small_batches
from usagerank.llm.token_files import TokenWriter, read_documents
from usagerank.llm.top_k_search import NormBucketSearch
from usagerank.llm.toxicity import FactorizationMachine, ToxicityModel
from usagerank.llm.training import is_held_out
from usagerank.llm.url_filter import RuleMiner, classify_urls, apply_site_rules
from usagerank.llm.urls import ALLOW, BLOCK, SiteRule
from usagerank.llm.vectors import quantize
from usagerank.runtime import resolve_output_dir
from usagerank.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Holdout splits, as (number of folds, held-out fold).
LANGUAGE_HOLDOUT = (4, 2)
LABEL_HOLDOUT = (5, 0)

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label (cosine similarity >= 0.93)."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return ProjectionForest(threshold=0.93).link(embeddings, group="label")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the 25% held out from training."""
    prediction = fit_language_model(spark, data_dir).predict("text")
    return (
        open_corpus(spark, data_dir)
        .select("doc_id", _holdout_flag(LANGUAGE_HOLDOUT), prediction.alias("found"))
        .select(
            "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    joined_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return (
        Decontamination(window=10)
        .report(documents, items)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(joined_ids, 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
        )
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to mined rules.

    Rules are mined from ``labels (page_id, verdict)``. Without labels, they are mined from pages
    that match the site rules, and can only generalise those rules to similar URLs.
    """
    pages = read_table(spark, data_dir, "pages")
    if labels is None:
        labelled = apply_site_rules(pages, SITE_RULES)
    else:
        labelled = pages.select("page_id", "url").join(
            labels["page_id", "verdict"], "page_id"
        )
    return classify_urls(pages, RuleMiner().mine(labelled), SITE_RULES)


def token_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files and read back each document's offset and checksum."""
    output_path = resolve_output_dir(spark, output_dir, "token-sequences")
    writer = TokenWriter(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    writer.write(open_corpus(spark, data_dir), output_path)
    return read_documents(spark, output_path).select(
        col("id").alias("doc_id"),
        "start",
        size("ids").cast("long").alias("n_tokens"),
        col("crc32").alias("ids_crc32"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, hashing the ids and the decoded text."""
    round_trip = load_piece_model(tokenizer_dir).round_trip("text")
    joined_ids = array_join(col("pieces.ids").cast("array<string>"), " ")
    return (
        open_corpus(spark, data_dir)
        .select("doc_id", round_trip.alias("pieces"))
        .select(
            "doc_id",
            size("pieces.ids").cast("long").alias("n_tokens"),
            sha2(joined_ids, 256).alias("ids_sha256"),
            sha2("pieces.decoded", 256).alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the 20% held out from training."""
    score = fit_toxicity_model(spark, data_dir).score("text")
    return _classify_documents(open_corpus(spark, data_dir), score, TOXICITY_THRESHOLD)


def balanced_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, tokens and rows, co-locating duplicates.

    A document's size is its UTF-8 bytes plus 8 for its record header. Tokens are SentencePiece ids.
    """
    text = coalesce("text", lit(""))
    document_stats = open_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        sha2(text, 256).alias("digest"),
        load_piece_model(tokenizer_dir).count("text").alias("n_tokens"),
    )
    assigned = VectorPacking(shards=24).assign(
        document_stats, group="digest", size="size", tokens="n_tokens", order="doc_id"
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag the 20% held out from training."""
    documents = open_corpus(spark, data_dir)
    model = GatedAttention().fit(documents, _read_training_labels(spark, data_dir))
    return _classify_documents(documents, model.score("text"), QUALITY_THRESHOLD)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.9 on three-word shingles)."""
    return JaccardJoin(width=3, percent=90).group(open_corpus(spark, data_dir))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th vector, after quantizing to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("embedding"))
    return NormBucketSearch(k=20).search(
        vectors.where(col("vec_id") % 20 == 0), vectors
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def open_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session with small batches for full texts, then read the documents table."""
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    documents = open_corpus(spark, data_dir)
    return StringKernelRidge().fit(documents.where(~_holdout_flag(LANGUAGE_HOLDOUT)))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    documents = open_corpus(spark, data_dir)
    return FactorizationMachine().fit(documents, _read_training_labels(spark, data_dir))


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.load(_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _holdout_flag(holdout: tuple[int, int]) -> Column:
    return is_held_out("doc_id", *holdout).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_holdout_flag(LABEL_HOLDOUT))


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", _holdout_flag(LABEL_HOLDOUT), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

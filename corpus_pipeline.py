"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. The two
classifiers are trained on those tables, and every stage processes the full text of every row in
``docs``. All stages except the last only filter rows and leave the input columns unchanged,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, size

from usagerank.llm import queries
from usagerank.llm.decontamination import Decontamination
from usagerank.llm.jaccard_join import JaccardJoin
from usagerank.llm.texts import use_small_batches
from usagerank.runtime import build_session, resolve_output_dir
from usagerank.sources.tables import materialize_table, table_path

MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept regardless of their score."""
    is_non_toxic = (
        queries.fit_toxicity_model(spark, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )
    return docs.where(is_non_toxic | isnull("text") | (col("text") == ""))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a low language identification score or contain no letters.

    Null and empty texts contain no letters. If the training data has no language labels, every text
    with a letter is kept. The ``lang`` column of ``docs`` is neither read nor modified.
    """
    return docs.where(
        queries.fit_language_model(spark, sf_dir).accepts("text", MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Exact duplicate rows are reduced to one. Rows with no words or a null id are always kept.
    """
    return JaccardJoin(width=5, percent=80).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null texts are kept."""
    return Decontamination(window=10).remove(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    A null text is encoded as an empty string, which yields only the end-of-sequence id.
    """
    use_small_batches(spark)
    pieces = queries.load_piece_model().round_trip("text")
    return docs.select("doc_id", "text", pieces.alias("pieces")).select(
        "doc_id",
        "pieces.ids",
        size("pieces.ids").cast("long").alias("n_tokens"),
        (col("pieces.decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as a new table in ``output_dir``."""
    output_root = resolve_output_dir(spark, output_dir, "corpus-pipeline")
    docs = queries.open_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(
            stage(spark, docs, sf_dir), table_path(output_root, name)
        )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)

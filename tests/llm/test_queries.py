"""Tests for the corpus queries on the supplied datasets."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.brute_force import pairwise_auc
from tests.llm.corpora import documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    collect_rows,
)
from usagerank.llm import queries, queries_sql


def read_input_table(name, scale="sf0.01"):
    return pq.read_table(Path(data_folder(scale), f"{name}.parquet"))


def result(spark, query, scale="sf0.01"):
    return query(spark, data_folder(scale)).toArrow().to_pandas()


def held_out(predictions, num_folds, fold):
    expected = [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold
        for doc_id in predictions["doc_id"]
    ]
    assert predictions["held_out"].tolist() == expected
    return predictions[predictions["held_out"]]


@pytest.fixture(scope="module")
def texts():
    table = read_input_table("documents").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_HITS),
        (queries.similar_documents, queries_sql.JACCARD_COMPONENTS),
        (queries.highest_products, queries_sql.TOP_INNER_PRODUCTS),
    ],
    ids=["benchmark", "similar", "products"],
)
def test_query_matches_reference_sql(spark, query, sql):
    assert_matches_sql(query(spark, data_folder("sf0.01")), sql, data_folder("sf0.01"))


def test_embedding_duplicates_match_reference_sql(spark, tmp_path):
    """Add noisy copies as near-duplicates, since the supplied vectors are far apart."""
    table = read_input_table("embeddings")
    rng = np.random.default_rng(0)
    noisy_copies = [
        row
        | {"vec_id": -1 - i, "embedding": row["embedding"] + rng.normal(0, 0.045, 64)}
        for i, row in enumerate(table[:100].to_pylist())
    ]
    combined = pa.concat_tables(
        [table, pa.Table.from_pylist(noisy_copies, table.schema)]
    )
    pq.write_table(combined, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert 20 < result_df.where("NOT kept").count() < 100
    assert_matches_sql(result_df, queries_sql.COSINE_COMPONENTS, str(tmp_path))


def test_language_id_accuracy_on_holdout(spark):
    predictions = result(spark, queries.document_languages).merge(
        read_input_table("documents").to_pandas()
    )
    holdout = held_out(predictions, 4, 2)
    assert (
        len(predictions) == 1000
        and (holdout["lang_pred"] == holdout["lang"]).mean() > 0.98
    )


def test_long_monolingual_text_has_high_language_score(spark):
    table = read_input_table("documents", "sf0.1").to_pandas()
    long_text = " ".join(table["text"][table["lang"] == "en"][:1000])
    prediction_col = queries.fit_language_model(spark, data_folder("sf0.1")).predict(
        "text"
    )
    ((prediction,),) = collect_rows(
        documents(spark, [(1, long_text)]).select(prediction_col)
    )
    assert prediction["lang"] == "en" and prediction["score"] > 0.75, prediction


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifier_accuracy_and_auc_on_holdout(spark, query, label, threshold):
    scored = result(spark, query, "sf0.1")
    assert (
        len(scored) == 10_000
        and (scored["predicted"] == (scored["score"] >= threshold)).all()
    )
    holdout = held_out(scored, 5, 0).merge(
        read_input_table("labels", "sf0.1").to_pandas()
    )
    assert (holdout["predicted"] == holdout[label]).mean() > 0.975
    assert pairwise_auc(holdout[label], holdout["score"]) > 0.95


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    labels = read_input_table("labels", "sf0.001").to_pandas()
    holdout_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]
    ]
    labels.loc[holdout_mask, "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        read_input_table("documents", "sf0.001"), tmp_path / "documents.parquet"
    )
    data_dirs = data_folder("sf0.001"), str(tmp_path)
    before, after = (
        queries.fit_toxicity_model(spark, data_dir) for data_dir in data_dirs
    )
    assert before.bias == after.bias and before.weights.values.any()
    for expected, actual in zip(
        before.weights + before.factors, after.weights + after.factors
    ):
        assert np.array_equal(expected, actual)


def test_token_sequences_match_reference_tokenizer(
    spark, texts, tokenizer_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(
        queries.token_sequences(spark, data_folder("sf0.01"), str(tmp_path)), expected
    )
    assert list(tmp_path.glob("*.arrows"))


def test_piece_round_trip_matches_sentencepiece(spark, texts, tokenizer_dir):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, tokenizer.encode(list(texts.values()), add_eos=True)
        )
    ]
    assert_same_rows(queries.piece_round_trip(spark, data_folder("sf0.01")), expected)


def test_shards_are_balanced_by_byte_size(spark, texts):
    actual = result(spark, queries.balanced_shards).sort_values("doc_id")
    assert actual["size"].tolist() == [
        len(text.encode()) + 8 for text in texts.values()
    ]
    assert actual["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    sizes = actual.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(24)) and sizes.max() < 1.01 * sizes.min()
    assert actual.groupby("text_crc32")["shard"].nunique().max() == 1


def test_all_pages_are_classified_with_mined_rules_as_fallback(spark):
    actual = result(spark, queries.url_verdicts)
    matched = actual[actual["rule"].notna()]
    unmatched = actual[actual["rule"].isna()]
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.SITE_RULES}
    assert (
        len(actual) == 250
        and (matched["verdict"] == matched["rule"].map(verdicts)).all()
    )
    assert set(unmatched["verdict"]) == {"allow", "block"}
    assert unmatched["evidence"][unmatched["verdict"] == "block"].notna().all()


def test_url_rules_can_be_learned_from_label_table(spark):
    pages_df = spark.read.parquet(f"{data_folder('sf0.1')}/pages.parquet")
    labels_df = pages_df.selectExpr(
        "page_id", "IF(url ILIKE '%casino%', 'block', 'allow') AS verdict"
    )
    classified_df = queries.url_verdicts(
        spark, data_folder("sf0.1"), labels_df.where("page_id % 3 > 0")
    )
    holdout_df = classified_df.where("page_id % 3 = 0 AND rule IS NULL").select(
        "page_id", "verdict"
    )
    labels = dict(collect_rows(labels_df))
    confusion_matrix = Counter(
        (labels[page_id], verdict) for page_id, verdict in collect_rows(holdout_df)
    )
    assert confusion_matrix["block", "block"] > 4 * confusion_matrix["block", "allow"]
    assert confusion_matrix["allow", "block"] == 0

"""Tests for the toxicity, language and quality models. All texts are synthetic."""

import math
import pickle
import random
import re
from dataclasses import replace
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from usagerank.functions.hashing import splitmix64
from usagerank.llm.language_id import NgramSpectrum, StringKernelRidge
from usagerank.llm.passages import NUM_FEATURES, extract_passage_features
from usagerank.llm.quality import GatedAttention, Network, QualityModel
from usagerank.llm.terms import TermIndex
from usagerank.llm.toxicity import (
    ExampleBlock,
    FactorizationMachine,
    SparseTable,
    ToxicityModel,
)
from usagerank.llm.training import sample_labelled_documents
from usagerank.operators.reshape import create_small_dataframe

ALPHABETS = {"aa": "abcde", "bb": "cdefg", "ru": "абвгд", "zh": "山川日月水"}
EDGE_CASE_ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS, 10_000),
    *enumerate(EDGE_CASE_TEXTS, 10_000),
]


def fit(spark, estimator, examples):
    """Fit the estimator on ``(text, label)`` examples mixed with edge-case documents and labels."""
    docs_df = documents(
        spark, [*enumerate(text for text, _ in examples), *EDGE_CASE_ROWS]
    )
    labels = [(i, label) for i, (_, label) in enumerate(examples)]
    edge_case_labels = [
        (None, 1),
        (10_002, None),
        (10_003, 7),
        (10_004, 0),
        (10_004, 1),
        (-1, 1),
    ]
    labels_df = create_small_dataframe(
        spark, labels + labels[:5] + edge_case_labels, "doc_id long, mark int"
    )
    return estimator.fit(docs_df, with_conflicting_columns(labels_df), "mark")


def applied(spark, column_fn, texts):
    rows = collect_rows(
        documents(spark, enumerate(texts)).select("doc_id", column_fn("text"))
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def assert_scores_edge_case_texts(spark, model):
    scores = applied(spark, model.score, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], rel=1e-9
    )
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)
    assert applied(spark, model.score, []) == []


@pytest.mark.parametrize("fillers", [4, 200])
def test_toxicity_model_learns_pairwise_interactions(spark, fillers):
    """Each word appears equally in both classes, so only the word pair predicts the label."""
    rng = random.Random(0)

    def make_example(length):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            ["vermin", "useless"][insult],
            ["Martians", "robots"][group],
            random_text(rng, length),
        ]
        return ", ".join(rng.sample(words, 3)), int(insult == group)

    examples = [make_example(fillers) for _ in range(1200)]
    model = fit(
        spark, FactorizationMachine(), [*examples, (None, 0), (EDGE_CASE_TEXTS[-1], 0)]
    )
    for length in (4, 50, 2000):
        texts, labels = zip(*(make_example(length) for _ in range(300)))
        assert (
            np.mean((np.array(applied(spark, model.score, texts)) >= 0.5) == labels)
            > 0.97
        )
    assert_scores_edge_case_texts(spark, model)


def test_toxicity_model_detects_nearby_repeats_regardless_of_padding(spark):
    """Every text contains the same stem twice, and only the distance between them predicts the label."""
    rng = random.Random(0)

    def make_example(padding):
        is_toxic = rng.randrange(2)
        first, second = (f"vermin{random_text(rng, 1)}" for _ in range(2))
        between = random_text(rng, 5 if is_toxic else 100)
        after = random_text(rng, 100 if is_toxic else 5)
        return f"{'calm ' * padding}{first} {between} {second} {after}", is_toxic

    model = fit(spark, FactorizationMachine(), [make_example(2) for _ in range(600)])
    texts, labels = zip(*(make_example(2000) for _ in range(100)))
    assert (
        np.mean((np.array(applied(spark, model.score, texts)) >= 0.5) == labels) > 0.97
    )
    # Repeats must not be counted across document boundaries.
    assert max(applied(spark, model.score, ["vermin"] * 30)) < 0.5


def test_toxicity_model_learns_every_word_of_large_vocabulary(spark):
    rng = random.Random(0)
    # Random strings serve as synthetic insults.
    insults = ["".join(rng.choices("ijklmnopqrstuvwxyz", k=9)) for _ in range(800)]
    toxic = [
        (f"{random_text(rng, 6)} {insult} {random_text(rng, 6)}", 1)
        for insult in insults * 5
    ]
    clean = [(random_text(rng, 13), 0) for _ in range(12_000)]
    model = fit(spark, FactorizationMachine(), toxic + clean)
    test_texts = [f"{random_text(rng, 12)} {insult}" for insult in insults]
    assert sum(
        score >= 0.5 for score in applied(spark, model.score, test_texts)
    ) == len(insults)
    assert (
        max(applied(spark, model.score, [random_text(rng, 13) for _ in range(800)]))
        < 0.5
    )


def slots_by_loop(text):
    last_seen, slots = {}, set()
    for position, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
        stem_hashes = np.array(
            [xxh3_64_intdigest(word[:n].encode()) for n in (3, 4, 5, 7)], np.uint64
        )
        hashes = xxh3_64_intdigest(word.encode()), *splitmix64(stem_hashes)
        for slot in {int(term_hash) >> 42 for term_hash in hashes}:
            slots |= (
                {slot, 2**22 - 1 - slot}
                if position - last_seen.get(slot, -99) <= 64
                else {slot}
            )
            last_seen[slot] = position
    return slots


@pytest.fixture(scope="module")
def random_machine():
    """Sample texts and a toxicity model with random parameters for a subset of their hash slots."""
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    texts = [random_text(rng, length, "abcÉя") for length in (1, 2, 9, 30, 90)] + [
        "",
        "a_b, A-B!",
    ]
    texts += [f"verminous {'x ' * gap}verminly" for gap in (63, 64)]
    slots = np.array(sorted(set().union(*map(slots_by_loop, texts))), np.int32)
    factor_slots = slots[np_rng.random(len(slots)) < 0.5]
    weights = SparseTable(slots, 0.02 * np_rng.random((1, len(slots))))
    factors = SparseTable(factor_slots, 0.02 * np_rng.random((3, len(factor_slots))))
    return texts, ToxicityModel(-2.0, weights.where(slots % 9 > 0), factors)


def test_toxicity_scores_match_reference(spark, random_machine):
    texts, model = random_machine
    weights, factors = (
        dict(zip(t.slots, t.values.T)) for t in (model.weights, model.factors)
    )
    for text, actual in zip(texts, applied(spark, model.score, texts)):
        slots = slots_by_loop(text)
        interactions = sum(
            factors[a] @ factors[b] for a, b in combinations(slots & factors.keys(), 2)
        )
        log_odds = (
            model.bias
            + sum(weights[slot][0] for slot in slots & weights.keys())
            + interactions
        )
        assert actual == pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-9)


def test_toxicity_gradients_match_finite_differences(random_machine):
    texts, model = random_machine
    block = ExampleBlock(TermIndex.of(pa.array(texts)), np.arange(len(texts)) % 2)

    def compute_loss(name, step):
        table = getattr(model, name)
        perturbed = replace(
            model, **{name: SparseTable(table.slots, table.values + step)}
        )
        return np.logaddexp(
            0, perturbed.log_odds(block.terms) * (1 - 2 * block.labels)
        ).sum()

    for name, grad_parts in zip(("weights", "factors"), model.pulls(block)[1:]):
        step = 1e-7 * np.random.default_rng(0).normal(size=grad_parts.shape[:2])
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx(
            np.sum(step * (grad_parts[..., 0] - grad_parts[..., 1])), rel=1e-5
        )


def test_toxicity_fit_collect_size_does_not_grow_with_text_length(spark, monkeypatch):
    rng = random.Random(0)
    original_collect = RDD.collect
    peak_bytes = []

    def spy_collect(rdd):
        result = original_collect(rdd)
        peak_bytes[-1] = max(peak_bytes[-1], len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    for num_words in (300, 3000):
        peak_bytes.append(0)
        examples = [(random_text(rng, num_words, "abc"), i % 2) for i in range(200)]
        fit(spark, FactorizationMachine(steps=3), examples)
    assert 0 < peak_bytes[1] < 1.3 * peak_bytes[0]


def test_attention_identifies_single_low_quality_passage(spark):
    rng = random.Random(0)

    def make_example(num_passages):
        bad_index = rng.choice([None, rng.randrange(num_passages)])
        passages = [
            random_text(rng, 16, "abc$|#" if i == bad_index else "abcdefgh")
            for i in range(num_passages)
        ]
        return " ".join(passages), bad_index

    examples = [make_example(rng.randint(1, 8)) for _ in range(400)]
    examples += [(None, None), (random_text(rng, 9000), None)]
    estimator = GatedAttention(passage_words=16, max_training_passages=1500, steps=300)
    model = fit(
        spark,
        estimator,
        [(text, int(bad_index is None)) for text, bad_index in examples],
    )
    texts, bad_indices = zip(*(make_example(12) for _ in range(100)))
    for assessment, bad_index in zip(applied(spark, model.assess, texts), bad_indices):
        assert (assessment["score"] >= 0.5) == (bad_index is None)
        assert len(assessment["attention"]) == 12 and sum(
            assessment["attention"]
        ) == pytest.approx(1)
        assert bad_index in (None, np.argmax(assessment["attention"]))
    assert_scores_edge_case_texts(spark, model)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(5, 4), (4,), (4, 3), (4, 3), (3,), (4,), (1,)]
    network = Network(*(rng.normal(size=shape) for shape in shapes))
    offsets = np.array([0, 1, 4, 9])
    passages = rng.normal(size=(9, 5))
    labels = [1, 0, 1]

    def compute_loss(perturbed):
        p = perturbed.forward(offsets, passages).probability
        return -np.mean(np.log(np.where(labels, p, 1 - p)))

    for name, gradient in (
        network.gradients(offsets, passages, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_quality_scores_match_reference(spark):
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    shapes = [(NUM_FEATURES, 4), (4,), (4, 3), (4, 3), (3,), (4,), (1,)]
    net = Network(*(0.5 * np_rng.normal(size=shape) for shape in shapes))
    model = QualityModel(8, np_rng.random(NUM_FEATURES) / 10, net)
    texts = [random_text(rng, length) for length in (0, 3, 8, 9, 70)] + ["same " * 32]
    actual = applied(spark, model.assess, texts)
    for text, assessment in zip(texts, actual):
        passages = extract_passage_features(pa.array([text]), 8)[1]
        embeddings = [
            np.tanh((row - model.centre) @ net.encoder + net.encoder_bias)
            for row in passages
        ]
        gated = [
            np.tanh(emb @ net.content) / (1 + np.exp(-emb @ net.gate))
            for emb in embeddings
        ]
        weights = [math.exp(row @ net.attention) for row in gated]
        pooled = sum(
            weight / sum(weights) * emb for weight, emb in zip(weights, embeddings)
        )
        log_odds = pooled @ net.output + net.output_bias[0]
        assert assessment["attention"] == pytest.approx(
            [weight / sum(weights) for weight in weights]
        )
        assert assessment["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))
    assert actual[-1]["attention"][1:] == pytest.approx(
        [actual[-1]["attention"][1]] * 3
    )


def test_passage_features_are_independent_of_batching():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] + ["a b c a b c"])
    offsets, batched = extract_passage_features(texts, 64)
    per_text = [
        extract_passage_features(texts[i : i + 1], 64)[1] for i in range(len(texts))
    ]
    assert batched.shape == (offsets[-1], NUM_FEATURES)
    assert (batched == np.concatenate(per_text)).all()


def test_untrained_models_predict_non_toxic_and_neutral_quality(spark):
    assert (
        applied(spark, fit(spark, FactorizationMachine(), []).score, ["any"])[0] < 0.5
    )
    assert applied(spark, fit(spark, GatedAttention(), []).score, ["any"]) == [0.5]
    empty_vocab_model = fit(
        spark, FactorizationMachine(steps=5), [("", 1), (None, 0), ("?", 0)]
    )
    assert applied(spark, empty_vocab_model.score, ["any"])[0] < 0.5


def test_identifies_language_of_unseen_texts(spark):
    rng = random.Random(0)
    languages = ["aa"] * 600 + ["bb", "ru", "zh"] * 20
    rows = [
        (i, random_text(rng, 30, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [
        *rows[-9:],
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
        (-1, None, "xx"),
    ]
    train_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    estimator = StringKernelRidge(max_training_rows=120, landmarks=40)
    model = estimator.fit(train_df)
    assert model.languages == tuple(ALPHABETS)

    expected = list(ALPHABETS) * 25
    texts = [random_text(rng, 12, ALPHABETS[lang]).upper() for lang in expected]
    # Only the end of this text has letters, so classifying just a prefix would fail.
    texts, expected = [
        *texts,
        "123 " * 100_000 + random_text(rng, 20, ALPHABETS["ru"]),
    ], [*expected, "ru"]
    assert [
        prediction["lang"] for prediction in applied(spark, model.predict, texts)
    ] == expected

    for text, prediction in zip(
        EDGE_CASE_TEXTS, applied(spark, model.predict, EDGE_CASE_TEXTS)
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert prediction["lang"] in (ALPHABETS if has_letter else ["und"])
        assert 0 <= prediction["score"] <= has_letter
    assert applied(spark, model.predict, []) == []
    russian_filter = partial(model.accepts, min_score=0.5, wanted=["ru"])
    assert applied(spark, russian_filter, texts[:4] + [None]) == [
        False,
        False,
        True,
        False,
        False,
    ]

    untrained = estimator.fit(train_df.limit(0))
    untrained_filter = partial(untrained.accepts, min_score=0.5)
    assert applied(spark, untrained_filter, ["abc", "1", None]) == [True, False, False]
    assert applied(spark, untrained.predict, ["abc"]) == [{"lang": "und", "score": 0.0}]


def ngrams(text):
    return {f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)}


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["banana", "bandana", "ананас"]
    ngram_sets = list(map(ngrams, texts))
    hashes = NgramSpectrum(longest=3).grams(pa.array(texts))
    shared_counts = [[len(np.intersect1d(a, b)) for a in hashes] for b in hashes]
    assert shared_counts == [[len(a & b) for a in ngram_sets] for b in ngram_sets]


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rng = random.Random(0)
    languages = ["aa", "bb", "ru"] * 12
    rows = [
        (i, random_text(rng, 6, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    test_texts = [random_text(rng, 5, "abcdefgаб") for _ in range(30)]

    def compute_kernel(texts):
        train_ngrams = [ngrams(text) for _, text, _ in rows]
        return [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
            for a in map(ngrams, texts)
        ]

    gram_matrix = compute_kernel([text for _, text, _ in rows]) + 0.3 * np.eye(36)
    expected = compute_kernel(test_texts) @ np.linalg.solve(
        gram_matrix, np.eye(3)[np.arange(36) % 3]
    )
    estimator = StringKernelRidge(
        NgramSpectrum(longest=3, bits=22), landmarks=36, ridge=0.3
    )
    model = estimator.fit(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    for prediction, scores in zip(applied(spark, model.predict, test_texts), expected):
        assert prediction["lang"] == languages[scores.argmax()]
        assert prediction["score"] == pytest.approx(
            scores.max() / np.maximum(scores, 0).sum(), rel=1e-6
        )

    tied_model = replace(model, weights=model.weights[:, [2, 0, 0]])
    assert applied(spark, tied_model.predict, [rows[0][1]])[0]["lang"] == "bb"


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id", "string(id) AS text", "id % 100 = 0 AS rare"
    )
    sample, repartitioned_sample = (
        sorted(
            collect_rows(
                sample_labelled_documents(df, df, col("rare"), 100, "id", "text", True)
            )
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == 100
    assert sum(is_rare for *_, is_rare in sample) == 30

"""Quality scoring with attention-based multiple-instance learning (Ilse et al., ICML 2018).

Each document is a bag of passages, labelled only at the bag level. A small network encodes each
passage, gated attention pools the encodings into a weighted mean, and a logistic output layer
scores the result. The attention weights show which passages contributed most.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from usagerank.llm import arrays, training
from usagerank.llm.passages import NUM_FEATURES, extract_passage_features
from usagerank.llm.texts import map_texts
from usagerank.runtime import materialize

_BATCH_BAGS = 96


class Activations(NamedTuple):
    """Forward pass outputs. The first four arrays are per passage and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class Network(NamedTuple):
    """The weights of the passage encoder, the gated attention and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, offsets: np.ndarray, features: np.ndarray) -> Activations:
        starts = offsets[:-1]
        bag_ids = arrays.offsets_to_segment_ids(offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = training.sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probability = training.sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradients(
        self, offsets: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> Network:
        """Compute the gradients of the mean log loss over a batch of bags."""
        bag_ids = arrays.offsets_to_segment_ids(offsets)
        encoded, content, gate, attention, pooled, probability = self.forward(
            offsets, features
        )
        error = (probability - labels) / len(labels)
        weighted_error = attention * error[bag_ids]
        grad_logits = weighted_error * ((encoded - pooled[bag_ids]) @ self.output)
        grad_product = np.outer(grad_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_error, self.output) + grad_content @ self.content.T
        )
        grad_preactivation = (grad_encoded + grad_gate @ self.gate.T) * (1 - encoded**2)
        return Network(
            encoder=features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=error @ pooled,
            output_bias=error.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``centre`` is subtracted from the features before scoring."""

    passage_words: int
    centre: np.ndarray
    network: Network

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and per-passage ``attention``.

        Long texts are not truncated. A null or empty text is treated as one empty passage. Tied
        passages get equal attention. The result depends only on the text, so duplicate rows get the
        same result regardless of other columns.
        """
        return map_texts(
            self._assessments, text, "struct<score: double, attention: array<double>>"
        )

    def score(self, text: Column | str) -> Column:
        return self.assess(text)["score"]

    def _assessments(self, texts: pa.Array) -> pa.Array:
        offsets, features = extract_passage_features(texts, self.passage_words)
        outputs = self.network.forward(offsets, features - self.centre)
        fields = pa.array(outputs.probability), arrays.to_lists(
            offsets, outputs.attention
        )
        return pa.StructArray.from_arrays(fields, ["score", "attention"])


@dataclass(frozen=True)
class GatedAttention:
    """Estimator that fits a ``QualityModel``.

    Executors extract passage features from at most ``max_training_rows`` labelled documents. Whole
    documents are then collected to the driver, up to ``max_training_passages`` passages in total.
    """

    max_training_rows: int = 12_000
    max_training_passages: int = 120_000
    passage_words: int = 64
    width: int = 24
    attention_width: int = 12
    penalty: float = 1.0
    steps: int = 800
    seed: int = 9

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1. If there are none, the model always scores 0.5."""
        label_expr = training.binary_label(label_column)
        sample = training.sample_labelled_documents(
            documents,
            labels,
            label_expr,
            self.max_training_rows,
            id_column,
            text_column,
        )
        bags = self._collect_bags(sample)
        targets = bags["label"].to_numpy()
        rng = np.random.default_rng(self.seed)
        network = self._initial_network(rng, training.prior_log_odds(targets))
        if not len(bags):
            return QualityModel(self.passage_words, np.zeros(NUM_FEATURES), network)

        bag_features = [
            bag.values.to_numpy().reshape(-1, NUM_FEATURES) for bag in bags["bag"]
        ]
        order = np.argsort(bags["draw"].to_numpy())
        mean = np.mean(
            [bag_features[i].mean(axis=0, dtype=np.float64) for i in order], axis=0
        )

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.choice(order, min(_BATCH_BAGS, len(order)), replace=False)
            offsets = arrays.lengths_to_offsets([len(bag_features[i]) for i in batch])
            features = np.concatenate([bag_features[i] for i in batch]) - mean
            grads = network.gradients(offsets, features, targets[batch])
            return [
                grad + self.penalty / len(order) * param
                for grad, param in zip(grads, network)
            ]

        training.minimize(network, compute_gradients, self.steps, rate=0.02)
        return QualityModel(self.passage_words, mean, network)

    def _collect_bags(self, sample: DataFrame) -> pa.Table:
        bag = map_texts(self._bags, "text", "array<float>")
        bags = materialize(sample.select("draw", "label", bag.alias("bag")))
        budget = self.max_training_passages * NUM_FEATURES
        selected_draws = []
        for draw, size in sorted(bags.select("draw", F.size("bag")).collect()):
            if size <= budget:
                budget -= size
                selected_draws.append(draw)
        draws = sample.sparkSession.createDataFrame(
            pa.table({"draw": np.array(selected_draws)})
        )
        return bags.join(broadcast(draws), "draw", "left_semi").toArrow()

    def _bags(self, texts: pa.Array) -> pa.Array:
        offsets, features = extract_passage_features(texts, self.passage_words)
        return arrays.to_lists(offsets * NUM_FEATURES, features.ravel())

    def _initial_network(self, rng: np.random.Generator, bias: float) -> Network:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return Network(
            encoder=init_weights(NUM_FEATURES, self.width),
            encoder_bias=np.zeros(self.width),
            content=init_weights(self.width, self.attention_width),
            gate=init_weights(self.width, self.attention_width),
            attention=init_weights(self.attention_width),
            output=np.zeros(self.width),
            output_bias=np.array([bias]),
        )

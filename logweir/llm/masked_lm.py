"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word is masked in turn and predicted from its left and right context. The probability has two factors: a
:class:`WindowNetwork` predicts the word's frequency class, and corpus counts give the word's probability within that
class. Words in the vocabulary's tail use the rare-word class, and a join adjusts each one's probability by its count.

The network is trained on every word in the corpus. Documents are hash-partitioned across replicas of bounded size.
Each replica trains a copy of the network in a single task, and the copies are averaged by tree aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from logweir.llm.arrays import to_arrow_lists
from logweir.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    add_columns,
    left_join_by_key,
    keyed,
    map_groups,
    text,
    temp_column_name,
)
from logweir.llm.tails import stable_sum
from logweir.llm.vocabulary import Vocabulary, build_vocabulary
from logweir.llm.window_network import WindowNetwork
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words
from logweir.scratch import materialize_as_table

# Each epoch hashes the documents into buckets and averages the replicas at these cumulative bucket counts. Replicas of
# an untrained network diverge fastest, so the first rounds are short.
_ROUND_BOUNDARIES = (0, 1, 8, 64)
_REPLICAS_PER_AVERAGE = 32
_SCORING_BATCH_SIZE = 2048
_REPLICA_SCHEMA = "replica long, words long, state array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adagrad. ``capacity`` and ``min_count`` configure the vocabulary."""

    epochs: int = 1
    batch: int = 2048
    learning_rate: float = 0.1
    words_per_replica: int = 250_000
    capacity: int = 2_000_000
    min_count: int = 2
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A network plus the input ID, frequency class and within-class word log-probability of each non-tail token."""

    network: WindowNetwork
    parameters: np.ndarray
    squared_gradients: np.ndarray
    vocabulary: Vocabulary
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def word_log_probabilities(self, words: Words) -> np.ndarray:
        """Return each word's log-probability given its context in the same text, treating tail words as rare."""
        examples = _Examples(self, words)
        log_probs = self.log_shares[examples.tokens]
        for start in range(0, len(words), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[batch] += self.network.log_probabilities(
                self.parameters, *examples[batch]
            )
        return log_probs


class _Examples:
    """One example per word: the input IDs of its context window and its target class."""

    def __init__(self, model: MaskedModel, words: Words):
        radius = model.network.reach
        self.tokens = model.vocabulary.tokens(words, np.zeros_like(words.counts))
        self._targets = model.classes[self.tokens]
        self._places = np.arange(len(words)) + radius * (words.owners + 1)
        self._padded = np.full(
            len(words) + radius * len(words.bounds), model.network.padding
        )
        self._padded[self._places] = model.inputs[self.tokens]
        self._offsets = np.r_[-radius:0, 1 : radius + 1]

    def __getitem__(self, indices: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = self._places[indices]
        return (
            np.stack(
                [self._padded[positions + offset] for offset in self._offsets], axis=1
            ),
            self._targets[indices],
        )


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Build a vocabulary from all ``docs`` and train the network on every word once per epoch.

    The result depends on the documents and the seed, not on partitioning. Duplicate rows count towards the vocabulary
    but are deduplicated for training. If there are no words, the network keeps its initial parameters.
    """
    vocabulary = build_vocabulary(
        docs, lit(None), training.capacity, training.min_count
    )
    model = _init_model(vocabulary, network, np.random.default_rng(training.seed))
    word_count = vocabulary.token_counts.sum() + vocabulary.tail_count
    replicas_per_bucket = (
        word_count / training.words_per_replica / _ROUND_BOUNDARIES[-1]
    )
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    train_fn = partial(_train_replica, model_broadcast, training)
    for epoch in range(training.epochs):
        doc_hash = xxhash64(lit(training.seed), lit(epoch), *DOCUMENT_KEY).alias(
            "ticket"
        )
        hashed_docs = keyed(docs).select(doc_hash, "text")
        for start, end in pairwise(_ROUND_BOUNDARIES):
            round_docs = hashed_docs.filter(
                pmod(F.hash("ticket"), lit(_ROUND_BOUNDARIES[-1])).between(
                    start, end - 1
                )
            )
            model = _train_round(
                round_docs,
                model,
                train_fn,
                max(math.ceil(replicas_per_bucket * (end - start)), 1),
            )
    model_broadcast.destroy()
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` (summed over tokens, in nats) and ``pseudo_perplexity`` to ``docs``.

    Text is tokenized on whitespace and every token is scored. Words seen fewer than ``min_count`` times share their
    probability equally. A null or blank text has no tokens, a log-likelihood of 0 and a null perplexity.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        words = Words(texts, SPLIT_ON_WHITESPACE)
        sums = np.bincount(
            words.owners,
            model_broadcast.value.word_log_probabilities(words),
            len(texts),
        ).astype(float)
        return words.counts, sums

    scored = add_columns(
        docs, score_batch, "n_tokens long, pseudo_log_likelihood double", text()
    )
    log_likelihood = col("pseudo_log_likelihood")
    gain_column = temp_column_name()
    if model.vocabulary.tail.size:
        joined = left_join_by_key(
            scored,
            _compute_tail_gains(docs, model.vocabulary, model_broadcast, gain_column),
        )
        scored = joined.withColumn(
            "pseudo_log_likelihood", log_likelihood + zeroifnull(gain_column)
        ).drop(gain_column)
    return scored.withColumn(
        "pseudo_perplexity", exp(try_divide(-log_likelihood, "n_tokens"))
    )


def _compute_tail_gains(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shared: Broadcast[MaskedModel],
    output_column: str,
) -> DataFrame:
    """Compute each document's log-likelihood gain from scoring tail words by their own counts, not as rare words."""

    def find_tail_candidates(texts: pa.Array) -> Columns:
        words = Words(texts, SPLIT_ON_WHITESPACE)
        return [
            shared.value.vocabulary.tail_candidates(words, np.zeros_like(words.counts))
        ]

    candidates = add_columns(
        keyed(docs), find_tail_candidates, "candidates array<long>", "text"
    ).drop("text")
    gain = stable_sum(log(col("count") / _rare_word_count(vocabulary))).alias(
        output_column
    )
    return materialize_as_table(
        vocabulary.tail.gather(candidates.dropDuplicates(list(DOCUMENT_KEY)), gain)
    )


def _rare_word_count(vocabulary: Vocabulary) -> float:
    rare_token = vocabulary.words.size
    return float(
        max(vocabulary.token_counts[rare_token], 1)
        / vocabulary.words_per_token[rare_token]
    )


def _init_model(
    vocabulary: Vocabulary, network: WindowNetwork, rng: np.random.Generator
) -> MaskedModel:
    """Initialise a model that predicts each word's unigram probability, regardless of context."""
    counts = np.maximum(vocabulary.token_counts[: vocabulary.first_boundary], 1)
    word_counts = counts / vocabulary.words_per_token[: len(counts)]
    counts[vocabulary.words.size] += vocabulary.tail_count
    frequency_order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(frequency_order)
    classes = _assign_frequency_classes(counts[frequency_order], network.classes)[ranks]
    class_counts = np.bincount(classes, counts)
    network = replace(
        network,
        classes=len(class_counts),
        embedded_words=min(network.embedded_words, len(counts)),
    )
    parameters = network.initial_parameters(rng)
    network.layers(parameters)[-1][:, 0] = np.log(class_counts / class_counts.sum())
    input_ids = np.where(
        ranks < network.embedded_words, ranks, network.embedded_words + classes
    )
    within_class_log_probs = np.log(word_counts / class_counts[classes])
    return MaskedModel(
        network,
        parameters,
        np.ones_like(parameters),
        vocabulary,
        input_ids,
        classes,
        within_class_log_probs,
    )


def _assign_frequency_classes(
    descending_counts: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin tokens so each class covers an equal share of the remaining count. The most frequent get their own class."""
    cumulative_counts = np.cumsum(descending_counts)
    class_ends = [0]
    while class_ends[-1] < len(cumulative_counts):
        assigned_count = cumulative_counts[class_ends[-1] - 1] if class_ends[-1] else 0
        target_count = math.ceil(
            (cumulative_counts[-1] - assigned_count)
            / (num_classes + 1 - len(class_ends))
        )
        class_ends.append(
            int(np.searchsorted(cumulative_counts, assigned_count + target_count)) + 1
        )
    return np.repeat(np.arange(len(class_ends) - 1), np.diff(class_ends))


def _train_round(
    hashed_docs: DataFrame,
    model: MaskedModel,
    train_fn: Callable[..., Columns],
    num_replicas: int,
) -> MaskedModel:
    state_broadcast = hashed_docs.sparkSession.sparkContext.broadcast(
        np.stack([model.parameters, model.squared_gradients])
    )
    assigned_docs = hashed_docs.withColumn("replica", pmod("ticket", lit(num_replicas)))
    replicas = map_groups(
        assigned_docs, "replica", partial(train_fn, state_broadcast), _REPLICA_SCHEMA
    )
    while num_replicas > 1:
        num_replicas = math.ceil(num_replicas / _REPLICAS_PER_AVERAGE)
        replicas = map_groups(
            replicas.withColumn("parent", col("replica") % num_replicas),
            "parent",
            _average_replicas,
            _REPLICA_SCHEMA,
        )
    averaged = replicas.toArrow()
    state_broadcast.unpersist()
    if not averaged.num_rows:
        return model
    parameters, squared_gradients = _stack_replica_states(averaged).reshape(2, -1)
    return replace(model, parameters=parameters, squared_gradients=squared_gradients)


def _train_replica(
    shared: Broadcast[MaskedModel],
    training: TrainingConfig,
    earlier: Broadcast[np.ndarray],
    docs: pa.Table,
) -> Columns:
    model = shared.value
    replica_id = docs["replica"][0].as_py()
    doc_hashes, unique_indices = np.unique(
        docs["ticket"].to_numpy().view(np.uint64), return_index=True
    )
    words = Words(
        docs["text"].take(unique_indices).combine_chunks(), SPLIT_ON_WHITESPACE
    )
    examples = _Examples(model, words)
    shuffled_indices = np.random.default_rng(doc_hashes[0]).permutation(len(words))
    parameters, squared_gradients = state = earlier.value.copy()
    for start in range(0, len(shuffled_indices), training.batch):
        gradient = model.network.gradient(
            parameters, *examples[shuffled_indices[start : start + training.batch]]
        )
        squared_gradients += gradient * gradient
        parameters -= training.learning_rate * gradient / np.sqrt(squared_gradients)
    return _build_replica_row(replica_id, len(words), state)


def _average_replicas(copies: pa.Table) -> Columns:
    copies = copies.sort_by("replica")
    word_counts = copies["words"].to_numpy()
    mean_state = np.average(
        _stack_replica_states(copies), axis=0, weights=np.maximum(word_counts, 1)
    )
    return _build_replica_row(
        copies["parent"][0].as_py(), word_counts.sum(), mean_state.astype(np.float32)
    )


def _stack_replica_states(copies: pa.Table) -> np.ndarray:
    return (
        copies["state"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(copies.num_rows, -1)
    )


def _build_replica_row(replica_id: int, word_count: int, state: np.ndarray) -> Columns:
    return (
        [replica_id],
        [word_count],
        to_arrow_lists(state.ravel(), np.array([0, state.size])),
    )

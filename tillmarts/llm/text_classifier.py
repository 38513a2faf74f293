"""Binary text classifier that detects a target kind of passage using a GRU over sliding windows.

Each word is represented by a word embedding and the sum of its character n-gram embeddings, which generalizes to
unseen spellings. Both use feature hashing. A text is split into overlapping windows that cover all of it, and is
scored by max pooling their logits, so even a short passage is not diluted by the other windows. Training uses the
same pooling, so only text-level labels are needed.

With zero-initialized embeddings, the network tends to memorize a few texts instead of learning the rare words they
share. Each embedding is therefore initialized from its word's or n-gram's association with the label, where that
association is statistically significant.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmarts.llm import gru
from tillmarts.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
)
from tillmarts.llm.words import HASH_BASE, Words

WINDOW, STRIDE = 64, 56
WORD_FEATURES = 4
CHARACTER_FEATURES = 8
HIDDEN = 12
NGRAM_BYTES = (3, 4, 5)
TABLE_BITS = 20

# Batch sizes for scoring windows and for processing the characters of distinct words.
WINDOWS_PER_BATCH = 512
CHARACTERS_PER_BATCH = 16 * 1024

# Treat punctuation as whitespace so that a word still matches when punctuation is attached to it.
SEPARATORS = string.punctuation.encode()


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each step samples ``batch_texts`` texts per class and applies word dropout.

    A word or n-gram whose association with the label is within ``chance_deviations`` standard deviations is
    zero-initialized. ``label_noise`` is the assumed fraction of incorrect labels.
    """

    steps: int = 400
    batch_texts: int = 12
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    word_dropout: float = 0.05
    chance_deviations: float = 3.5
    label_noise: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    weights: gru.Weights
    word_vectors: np.ndarray
    gram_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
        sample_weight: np.ndarray | float = 1.0,
    ) -> TextClassifier:
        """Train on 0/1 labels. If only one class has texts with words, predict that class; if neither does, predict 0.

        After training, the decision boundary (score 0.5) is shifted towards the threshold that minimizes errors
        weighted by ``sample_weight``. It moves only halfway, because training texts score higher than unseen ones.
        """
        rng = np.random.default_rng(training.seed)
        model = cls(
            gru.init_weights(WORD_FEATURES + CHARACTER_FEATURES, HIDDEN, rng),
            np.zeros((2**TABLE_BITS, WORD_FEATURES), np.float32),
            np.zeros((2**TABLE_BITS, CHARACTER_FEATURES), np.float32),
        )
        corpus = _Corpus(texts)
        class_indices = [
            np.flatnonzero((labels == label) & (corpus.counts > 0)) for label in (0, 1)
        ]
        if not all(map(len, class_indices)):
            model.weights["output_bias"] += 10 if len(class_indices[1]) else -10
            return model
        for table, counts in zip(
            (model.word_vectors, model.gram_vectors),
            zip(*map(corpus.texts_per_slot, class_indices)),
        ):
            table[:, 0] = _significant_log_ratios(
                np.array(counts),
                np.array([[len(indices)] for indices in class_indices]),
                training,
            )

        optimizer = _Optimizer(model, training)
        for _ in range(training.steps):
            batch = np.concatenate(
                [rng.choice(indices, training.batch_texts) for indices in class_indices]
            )
            text_indices, word_ids, mask = corpus.windows(batch)
            mask &= rng.random(mask.shape) >= training.word_dropout
            unique_ids, local_ids = np.unique(word_ids, return_inverse=True)
            inputs = model._inputs(_EmbeddingIndices(corpus.distinct.take(unique_ids)))
            top_windows = _argmax_per_text(
                model._logits(inputs, local_ids, mask), text_indices
            )
            logits, backward = gru.forward(
                model.weights,
                inputs[local_ids[:, top_windows]],
                mask[:, top_windows],
                learn=True,
            )
            d_logits = _log_loss_gradient(logits, labels[batch], training.label_noise)
            gradients, d_inputs = backward(d_logits.astype(np.float32))
            embedding_indices = _EmbeddingIndices(
                corpus.distinct.take(word_ids[:, top_windows].ravel())
            )
            optimizer.step(
                gradients, embedding_indices, d_inputs.reshape(-1, inputs.shape[1])
            )

        gains = np.where(labels == 1, -sample_weight, sample_weight) * (
            corpus.counts > 0
        )
        model.weights["output_bias"] -= (
            _find_best_threshold(model._text_logits(corpus), gains) / 2
        )
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Null texts and texts without words score 0."""
        corpus = _Corpus(texts)
        return gru.sigmoid(self._text_logits(corpus)) * (corpus.counts > 0)

    def _text_logits(self, corpus: _Corpus) -> np.ndarray:
        text_indices, word_ids, mask = corpus.windows(np.arange(len(corpus.counts)))
        if not len(text_indices):
            return np.zeros(len(corpus.counts))
        logits = self._logits(
            self._inputs(_EmbeddingIndices(corpus.distinct)), word_ids, mask
        )
        top_windows = _argmax_per_text(logits, text_indices)
        return np.bincount(
            text_indices[top_windows], logits[top_windows], len(corpus.counts)
        )

    def _inputs(self, embedding_indices: _EmbeddingIndices) -> np.ndarray:
        char_embeddings = np.zeros(
            (len(embedding_indices.slots), CHARACTER_FEATURES), np.float32
        )
        for word_indices, ngram_slots in embedding_indices.grams():
            starts, _ = find_runs(word_indices)
            char_embeddings[word_indices[starts]] += np.add.reduceat(
                sum(self.gram_vectors.take(slots, 0) for slots in ngram_slots), starts
            )
        return np.hstack(
            [
                self.word_vectors[embedding_indices.slots],
                char_embeddings * embedding_indices.scales,
            ]
        )

    def _logits(
        self, inputs: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        batch_slices = (
            slice(start, start + WINDOWS_PER_BATCH)
            for start in range(0, word_ids.shape[1], WINDOWS_PER_BATCH)
        )
        logits = [
            gru.forward(
                self.weights, inputs.take(word_ids[:, batch], 0), mask[:, batch]
            )[0]
            for batch in batch_slices
        ]
        return np.concatenate(logits)


class _Corpus:
    """Texts dictionary-encoded as indices into a lowercase vocabulary."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_binary_buffers(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS)).lower()
        )
        words = Words(to_binary_array(np.frombuffer(normalized, np.uint8), offsets))
        self._codes, distinct = words.dictionary()
        self.distinct = pc.utf8_lower(distinct.cast(pa.string()))
        self._offsets = words.offsets
        self.counts = words.counts

    def texts_per_slot(self, texts: np.ndarray) -> np.ndarray:
        """Return the document frequency, over ``texts``, of each slot in the word and n-gram embedding tables."""
        counts = np.zeros((2, 2**TABLE_BITS), np.int32)
        for text_index in texts:
            embedding_indices = _EmbeddingIndices(
                self.distinct.take(
                    self._codes[
                        self._offsets[text_index] : self._offsets[text_index + 1]
                    ]
                )
            )
            # Fancy indexing increments a repeated index only once, so each text counts once per slot.
            counts[0, embedding_indices.slots] += 1
            counts[
                1,
                np.concatenate(
                    [
                        slots
                        for _, ngram_slots in embedding_indices.grams()
                        for slots in ngram_slots
                    ]
                ),
            ] += 1
        return counts

    def windows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's index into ``texts``, plus word ids and a validity mask of shape (step, window)."""
        counts = self.counts[texts]
        window_counts = np.where(
            counts > 0, 1 - (-np.maximum(counts - WINDOW, 0) // STRIDE), 0
        )
        text_indices = counts_to_row_indices(window_counts)
        positions = (
            self._offsets[texts][text_indices]
            + STRIDE * concat_ranges(0, window_counts)
            + np.arange(WINDOW)[:, None]
        )
        last_positions = self._offsets[texts + 1][text_indices] - 1
        return (
            text_indices,
            self._codes[np.minimum(positions, last_positions)],
            positions <= last_positions,
        )


class _EmbeddingIndices:
    """Row indices (slots) into the word and n-gram embedding tables for an array of words."""

    def __init__(self, words: pa.Array) -> None:
        self.slots = _hash_to_slot(Words(words).hashes())
        data, self._offsets = get_binary_buffers(
            pc.binary_join_element_wise("", words, "", " ")
        )
        self._eight_bytes = np.ndarray(
            len(data), "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        self._gram_offsets = counts_to_offsets(
            np.diff(self._offsets) - min(NGRAM_BYTES) + 1
        )
        self.scales = (np.diff(self._gram_offsets) ** -0.5).astype(np.float32)[:, None]

    def grams(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield, in batches, the word index of each n-gram start position and its slot for each n-gram size."""
        total = self._gram_offsets[-1]
        for batch_start in range(0, total, CHARACTERS_PER_BATCH):
            ngram_indices = np.arange(
                batch_start, min(batch_start + CHARACTERS_PER_BATCH, total)
            )
            low, high = np.searchsorted(
                self._gram_offsets, ngram_indices[[0, -1]], "right"
            )
            word_indices = (
                low
                - 1
                + counts_to_row_indices(
                    np.diff(
                        self._gram_offsets[low - 1 : high + 1].clip(
                            batch_start, ngram_indices[-1] + 1
                        )
                    )
                )
            )
            starts = ngram_indices + word_indices * (min(NGRAM_BYTES) - 1)
            bytes_remaining, next_bytes = (
                self._offsets[word_indices + 1] - starts
            ).view(np.uint64), self._eight_bytes[starts]
            yield word_indices, [
                _hash_to_slot(
                    next_bytes & ((1 << 8 * np.minimum(bytes_remaining, size)) - 1)
                )
                for size in NGRAM_BYTES
            ]


def _argmax_per_text(logits: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the index of each text's highest-logit window, taking the first on ties."""
    starts, _ = find_runs(text_indices)
    return np.lexsort((-logits, text_indices))[starts]


def _find_best_threshold(logits: np.ndarray, gains: np.ndarray) -> float:
    """Return the midpoint between adjacent sorted logits that maximizes the sum of ``gains`` below it."""
    order = np.argsort(logits)
    split_index = np.cumsum(gains[order])[:-1].argmax()
    return float(logits[order[split_index : split_index + 2]].mean())


def _log_loss_gradient(
    logits: np.ndarray, labels: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the log loss gradient under label noise: each score minus the posterior probability of label 1."""
    scores = gru.sigmoid(logits)
    likelihood = np.where(labels == 1, 1 - label_noise, label_noise)
    return scores - scores * likelihood / (
        scores * likelihood + (1 - scores) * (1 - likelihood) + 1e-12
    )


def _significant_log_ratios(
    counts: np.ndarray, texts: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return each slot's log ratio of per-class relative document frequencies, or 0 if a G-test is not significant."""
    log_ratios = np.zeros(counts.shape[1])
    is_used = counts.any(0)
    observed = np.array([counts[:, is_used], texts - counts[:, is_used]])
    expected = observed.sum(1, keepdims=True) * texts / texts.sum()
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum((0, 1))
    excess_deviations = np.maximum(
        np.sqrt(np.abs(g_statistic)) - training.chance_deviations, 0
    )
    negative_log_freq, positive_log_freq = np.log(observed[0] / texts + 1 / texts.sum())
    log_ratios[is_used] = np.tanh(excess_deviations) * (
        positive_log_freq - negative_log_freq
    )
    return log_ratios


def _hash_to_slot(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(HASH_BASE) >> (64 - TABLE_BITS)).view(np.int64)


class _Optimizer:
    """Adam for the GRU weights. Embeddings share one step size, so rare words are updated less than frequent ones."""

    def __init__(self, model: TextClassifier, training: TrainingConfig) -> None:
        self._model = model
        self._training = training
        self._steps = 0
        self._means = dict.fromkeys(model.weights, 0.0)
        self._squares = dict.fromkeys(model.weights, 0.0)
        self._input_squares = 0.0

    def step(
        self,
        gradients: gru.Weights,
        embedding_indices: _EmbeddingIndices,
        d_inputs: np.ndarray,
    ) -> None:
        lr_decay = min(1, 2 * (1 - self._steps / self._training.steps))
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += (gradient - self._means[name]) * 0.1
            self._squares[name] += (gradient**2 - self._squares[name]) * 0.001
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.999**self._steps)
            self._model.weights[name] -= (
                lr_decay
                * self._training.learning_rate
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )

        self._input_squares += (
            float((d_inputs**2).sum()) - self._input_squares
        ) / self._steps
        updates = d_inputs * (
            -lr_decay
            * self._training.embedding_rate
            / (self._input_squares**0.5 + 1e-8)
        )
        _scatter_add_rows(
            self._model.word_vectors,
            embedding_indices.slots,
            updates[:, :WORD_FEATURES],
        )
        char_updates = updates[:, WORD_FEATURES:] * embedding_indices.scales
        for word_indices, ngram_slots in embedding_indices.grams():
            for slots in ngram_slots:
                _scatter_add_rows(
                    self._model.gram_vectors, slots, char_updates[word_indices]
                )


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to rows of ``table`` in place. Uses flat indices, for which ``np.add.at`` is much faster."""
    width = table.shape[1]
    np.add.at(
        table.ravel(),
        (row_indices[:, None] * width + np.arange(width)).ravel(),
        updates.ravel(),
    )

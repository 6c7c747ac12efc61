"""Text classifier that scores overlapping word windows and takes the maximum score.

Each word is fed to the recurrent network as two embeddings: a word embedding and the sum of its
character n-gram embeddings, which generalises to other forms of the same stem. Labels apply to
whole texts, so training uses multiple-instance learning: it alternates between selecting each
text's highest-scoring window and training on the selected windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.arrays import (
    RaggedArray,
    SpanHasher,
    Windows,
    bounded_slices,
    bytes_of,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    sliding_windows,
)
from starload.llm.corpus import SLICE_BYTES
from starload.llm.gru import (
    Adam,
    Weights,
    compute_gradients,
    init_weights,
    compute_logits,
    sigmoid,
)
from starload.llm.words import HASHED_AT_ONCE, SPACE, tokenise_alphanumeric

# N-gram lengths per input, counting the spaces that pad a word. None means the whole word.
_INPUT_NGRAM_LENGTHS = {"word": (None,), "characters": (3, 4, 5, 6)}
_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class ClassifierConfig:
    """Model architecture and training hyperparameters.

    Each input embeds at most `vocabulary` features. A feature must be at least `min_lift` times as
    frequent in positive texts as in negative ones, with a likelihood-ratio statistic of at least
    `min_evidence`. With only a few hundred labels, the network would overfit on weaker features.
    """

    window_words: int = 96
    stride_words: int = 80
    embedding_size: int = 8
    hidden_size: int = 8
    vocabulary: int = 4096
    min_evidence: float = 20.0
    min_lift: float = 3.0
    rounds: int = 4
    steps_per_round: int = 50
    batch_windows: int = 64
    learning_rate: float = 0.03
    weight_decay: float = 0.05
    dropout: float = 0.3
    seed: int = 0


class _Tokens(NamedTuple):
    """Dictionary-encoded texts: word ids per text, and the space-terminated distinct words."""

    texts: RaggedArray
    spellings: RaggedArray


@dataclass(frozen=True)
class WindowClassifier:
    """Classifier holding a vocabulary of feature hashes per input and its weights keyed by name."""

    settings: ClassifierConfig
    vocabularies: dict[str, np.ndarray]
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: ClassifierConfig
    ) -> "WindowClassifier":
        """Train on texts with boolean labels. With no discriminative features, use the prior."""
        rng = np.random.default_rng(settings.seed)
        tokens = _tokenise(texts)
        context_counts = _count_contexts_by_label(tokens, labels)
        vocabularies = {
            name: _select_discriminative_features(
                tokens.spellings, context_counts, lengths, settings
            )
            for name, lengths in _INPUT_NGRAM_LENGTHS.items()
        }
        weights = init_weights(
            len(_INPUT_NGRAM_LENGTHS) * settings.embedding_size,
            settings.hidden_size,
            rng,
        )
        for name, features in vocabularies.items():
            weights[name] = np.zeros(
                (len(features), settings.embedding_size), np.float32
            )
        model = cls(settings, vocabularies, weights)
        if context_counts.any(axis=0).all() and any(map(len, vocabularies.values())):
            model._train(tokens, labels, rng)
        else:
            weights["output_bias"] += np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 for a text with no words."""
        tokens = _tokenise(texts)
        windows = self._windows(tokens)
        logits = self._window_logits(tokens, self._features(tokens), windows)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.owners, logits)
        return sigmoid(max_logits)

    def _windows(self, tokens: _Tokens) -> Windows:
        size = self.settings.window_words
        stride = self.settings.stride_words
        return sliding_windows(tokens.texts.offsets, size, stride)

    def _features(self, tokens: _Tokens) -> dict[str, RaggedArray]:
        """For each input, map every distinct word to the embedding table rows to sum for it."""
        features = {}
        for name, lengths in _INPUT_NGRAM_LENGTHS.items():
            vocabulary = pa.array(self.vocabularies[name])
            matches = [np.empty((2, 0), np.int32)]
            for ngram_word_ids, hashes in _iter_ngram_hashes(tokens.spellings, lengths):
                vocab_indices = (
                    pc.index_in(hashes, value_set=vocabulary).fill_null(-1).to_numpy()
                )
                matched = np.flatnonzero(vocab_indices >= 0)
                matches.append([ngram_word_ids[matched], vocab_indices[matched]])
            word_ids, rows = np.concatenate(matches, axis=1)
            counts = np.bincount(word_ids, minlength=len(tokens.spellings.lengths))
            features[name] = RaggedArray(
                rows[np.argsort(word_ids, kind="stable")], lengths_to_offsets(counts)
            )
        return features

    def _embed(self, features: dict[str, RaggedArray]) -> np.ndarray:
        sums = [
            row_sums(self.weights[name][rows], offsets)
            for name, (rows, offsets) in features.items()
        ]
        return np.concatenate(sums, axis=1)

    def _grid(
        self, tokens: _Tokens, windows: Windows, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return time-major word ids for the given windows and a mask that is False on padding."""
        steps = np.arange(self.settings.window_words)[:, None]
        word_ids = tokens.texts.values.take(
            windows.starts[window_ids] + steps, mode="clip"
        )
        return word_ids, steps < windows.lengths[window_ids]

    def _window_logits(
        self, tokens: _Tokens, features: dict[str, RaggedArray], windows: Windows
    ) -> np.ndarray:
        embeddings = self._embed(features)
        window_count = len(windows.starts)
        logits = np.empty(window_count)
        for start in range(0, window_count, _SCORING_BATCH_SIZE):
            # Pad batches to full size so that rounding does not depend on a window's position.
            window_ids = np.minimum(
                start + np.arange(_SCORING_BATCH_SIZE), window_count - 1
            )
            word_ids, mask = self._grid(tokens, windows, window_ids)
            logits[window_ids] = compute_logits(
                self.weights, embeddings.take(word_ids, axis=0), mask
            )
        return logits

    def _train(
        self, tokens: _Tokens, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        settings = self.settings
        optimiser = Adam(self.weights, self.settings.weight_decay)
        features = self._features(tokens)
        windows = self._windows(tokens)
        is_positive = labels[windows.owners]
        pools = [np.flatnonzero(is_positive == label) for label in (True, False)]
        lr_schedule = np.linspace(
            settings.learning_rate, 0, settings.rounds * settings.steps_per_round
        )
        for round_no, round_lrs in enumerate(np.split(lr_schedule, settings.rounds)):
            if round_no:
                pools = _select_top_windows(
                    self._window_logits(tokens, features, windows), windows, is_positive
                )
            for lr in round_lrs:
                samples_per_pool = settings.batch_windows // len(pools)
                window_ids = np.concatenate(
                    [rng.choice(pool, samples_per_pool) for pool in pools]
                )
                batch = self._grid(tokens, windows, window_ids)
                optimiser.step(
                    self._gradients(features, *batch, is_positive[window_ids], rng), lr
                )

    def _gradients(
        self,
        features: dict[str, RaggedArray],
        word_ids: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Weights:
        """Compute the gradients for one batch of windows, applying feature dropout."""
        active_features = {}
        for name, (rows, offsets) in features.items():
            counts = offsets[word_ids.ravel() + 1] - offsets[word_ids.ravel()]
            keep_indices = np.flatnonzero(
                rng.random(counts.sum()) >= self.settings.dropout
            )
            positions = concat_ranges(offsets[word_ids.ravel()], counts)[keep_indices]
            active_features[name] = RaggedArray(
                rows[positions],
                np.searchsorted(keep_indices, lengths_to_offsets(counts)),
            )
        scale = 1 / (1 - self.settings.dropout)
        inputs = scale * self._embed(active_features).reshape(*word_ids.shape, -1)
        weight_grads, input_grads = compute_gradients(
            self.weights, inputs, mask, labels
        )
        embedding_grads = np.split(
            scale * input_grads.reshape(word_ids.size, -1), len(active_features), axis=1
        )
        for (name, (rows, offsets)), word_grads in zip(
            active_features.items(), embedding_grads
        ):
            weight_grads[name] = np.zeros_like(self.weights[name])
            np.add.at(
                weight_grads[name], rows, word_grads[offsets_to_row_indices(offsets)]
            )
        return weight_grads


def _select_top_windows(
    scores: np.ndarray, windows: Windows, is_positive: np.ndarray
) -> list[np.ndarray]:
    """Group each text's top window into positives, negatives and hard negatives (top 10%)."""
    top_windows = np.lexsort((scores, windows.owners))[
        run_offsets(windows.owners)[1:] - 1
    ]
    top_windows = top_windows[np.argsort(-scores[top_windows], kind="stable")]
    negatives = top_windows[~is_positive[top_windows]]
    return [
        top_windows[is_positive[top_windows]],
        negatives,
        negatives[: len(negatives) // 10 + 1],
    ]


def _tokenise(texts: pa.Array) -> _Tokens:
    encoded_batches = [pa.array([], pa.binary()).dictionary_encode()]
    word_counts = []
    for batch in bounded_slices(bytes_of(texts).lengths, SLICE_BYTES):
        words = tokenise_alphanumeric(texts[batch])
        encoded_batches.append(words.to_binary().dictionary_encode())
        word_counts.extend(np.diff(words.offsets))
    encoded = pa.concat_arrays(encoded_batches)
    word_bytes = bytes_of(encoded.dictionary)
    return _Tokens(
        RaggedArray(encoded.indices.to_numpy(), lengths_to_offsets(word_counts)),
        RaggedArray(word_bytes.values.view(np.uint16), word_bytes.offsets // 2),
    )


def _iter_ngram_hashes(
    spellings: RaggedArray, lengths: tuple[int | None, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word id and hash of every n-gram, one batch of words at a time."""
    for batch in bounded_slices(spellings.lengths, HASHED_AT_ONCE):
        bounds = spellings.offsets[batch.start : batch.stop + 1]
        hash_spans = SpanHasher(
            np.insert(spellings.values[bounds[0] : bounds[-1]], 0, SPACE)
        )
        padded_lengths = np.diff(bounds) + 1
        sizes = np.array(
            [np.full_like(padded_lengths, n) if n else padded_lengths for n in lengths]
        )
        counts = np.maximum(padded_lengths - sizes + 1, 0).ravel()
        starts = concat_ranges(np.tile(bounds[:-1] - bounds[0], len(lengths)), counts)
        word_ids = np.tile(
            np.arange(batch.start, batch.stop, dtype=np.int32), len(lengths)
        )
        yield np.repeat(word_ids, counts), hash_spans(
            starts, starts + np.repeat(sizes, counts)
        )


def _count_contexts_by_label(tokens: _Tokens, labels: np.ndarray) -> np.ndarray:
    """Count the distinct (previous word, next word) contexts of each word, per label.

    Duplicate texts and repeated lines count once, so they cannot inflate a word's significance.
    """
    word_ids, context_counts = tokens.texts.values, []
    padded = np.pad(word_ids, 1).view(np.uint32)
    for label in (False, True):
        label_mask = np.repeat(labels == label, tokens.texts.lengths)
        contexts = np.zeros(label_mask.sum(), np.uint64)
        for neighbours in (padded[:-2], padded[2:]):
            contexts = mix_hashes(contexts + neighbours[label_mask])
        # Pack the word id into the upper 32 bits so sorting groups equal (word, context) pairs.
        contexts = np.sort(
            padded[1:-1][label_mask].astype(np.uint64) << 32 | contexts >> 32
        )
        context_word_ids = (contexts[run_offsets(contexts)[:-1]] >> 32).view(np.int64)
        context_counts.append(
            np.bincount(context_word_ids, minlength=len(tokens.spellings.lengths))
        )
    return np.stack(context_counts, axis=1, dtype=np.int32)


def _select_discriminative_features(
    spellings: RaggedArray,
    context_counts: np.ndarray,
    lengths: tuple[int | None, ...],
    settings: ClassifierConfig,
) -> np.ndarray:
    """Return the hashes of n-grams overrepresented in positive texts, ranked by G-test."""
    class_priors = (context_counts.sum(axis=0) + 1) / (context_counts.sum() + 2)
    features = [np.empty(0, np.uint64)]
    statistics = [np.empty(0)]
    for length in lengths if len(context_counts) else ():
        hashes, observed = _count_ngram_contexts(spellings, context_counts, length)
        meets_min_lift = (
            observed[:, 1] * class_priors[0]
            >= settings.min_lift * observed[:, 0] * class_priors[1]
        )
        hashes = hashes[meets_min_lift]
        observed = observed[meets_min_lift]
        expected = np.outer(observed.sum(axis=1), class_priors)
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=1
        )
        features.append(hashes[g_statistic >= settings.min_evidence])
        statistics.append(g_statistic[g_statistic >= settings.min_evidence])
    top_indices = np.argsort(-np.concatenate(statistics), kind="stable")[
        : settings.vocabulary
    ]
    return np.concatenate(features)[top_indices]


def _count_ngram_contexts(
    spellings: RaggedArray, context_counts: np.ndarray, length: int | None
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-gram hashes of one length, with their words' summed context counts."""
    word_ids, hashes = map(
        np.concatenate, zip(*_iter_ngram_hashes(spellings, (length,)))
    )
    word_ids = word_ids[np.argsort(hashes)]
    hashes.sort()
    run_starts = run_offsets(hashes)[:-1]
    return hashes[run_starts], np.add.reduceat(
        context_counts[word_ids], run_starts, dtype=context_counts.dtype
    )

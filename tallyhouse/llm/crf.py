"""A linear-chain conditional random field that tags each word as inside (1) or outside (0) a span."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from tallyhouse.llm.words import TokenisedTexts, mix64

# Word prefix lengths in bytes. Prefix features let the tagger generalise to unseen inflected forms.
PREFIX_BYTES = (4, 5, 6, 7, 8, 10, 12)

_SLOT_BITS = 21
_MAX_EVIDENCE = 30
_WORDS_PER_BATCH = 2**15


def extract_word_features(words: TokenisedTexts) -> np.ndarray:
    """Return feature hashes with one column per word, one row for the whole word and one row per prefix length."""
    lengths = words.ends - words.starts
    head = words.packed(words.starts, lengths)
    tail = words.packed(
        np.minimum(words.starts + 8, words.ends), np.maximum(lengths - 8, 0)
    )
    head_hash = mix64(head)
    features = [words.hashes()]
    for size in PREFIX_BYTES:
        prefix = (
            head << np.uint64(64 - 8 * size)
            if size <= 8
            else head_hash + (tail << np.uint64(128 - 8 * size))
        )
        features.append(mix64(prefix + np.uint64(size)))
    return np.array(features)


@dataclass
class CrfTagger:
    """A CRF that scores a tag sequence by summing ``weights`` for words tagged 1 and adjacent-tag ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: TokenisedTexts) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given the full text."""
        emissions = np.empty(len(words.starts), dtype=np.float32)
        for start in range(0, len(emissions), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            indices = _feature_indices(
                words._replace(starts=words.starts[batch], ends=words.ends[batch])
            )
            emissions[batch] = self.weights[indices].sum(axis=0)
        return forward_backward(emissions, self.transitions, words.offsets)[:, 1].sum(
            axis=0
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute pairwise tag marginals with the forward-backward algorithm.

    ``result[a, b, t]`` is the probability that word ``t`` has tag ``b`` and the previous word has tag ``a``.
    ``emissions`` holds each word's score for tag 1. No transition applies at the first word of a text, so ``a`` is
    meaningless there and adjacent texts in the array are independent.
    """
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(emissions), axis=2)
    potentials[:, :, _first_word_indices(offsets)] = 1
    potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE))
    forward = _compute_messages(potentials)
    backward = _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    potentials *= forward[:, None]
    potentials *= backward[None]
    return potentials / potentials.sum(axis=(0, 1))


def fit_tagger(
    batches: Sequence[tuple[TokenisedTexts, np.ndarray]],
    min_updates: int = 200,
    learning_rate: float = 0.5,
) -> CrfTagger:
    """Fit a tagger by maximising the conditional likelihood of the tags, using AdaGrad with one batch per update."""
    tagger = CrfTagger(np.zeros(1 << _SLOT_BITS, dtype=np.float32), np.zeros((2, 2)))
    weight_grad_sq = np.ones_like(tagger.weights)
    transition_grad_sq = np.ones((2, 2))
    positive_count, word_count = (
        sum(map(count, (tags for _, tags in batches)))
        for count in (np.count_nonzero, len)
    )
    tagger.weights[0] = np.log(
        (positive_count + 1e-3) / (word_count - positive_count + 1)
    )

    for words, tags in islice(cycle(batches), max(min_updates, len(batches))):
        indices = _feature_indices(words)
        expected = forward_backward(
            tagger.weights[indices].sum(axis=0), tagger.transitions, words.offsets
        )
        errors = np.broadcast_to(tags - expected[:, 1].sum(axis=0), indices.shape)
        gradient = np.bincount(indices.ravel(), errors.ravel())[indices]
        weight_grad_sq[indices] += gradient**2
        tagger.weights[indices] += (
            learning_rate * gradient / np.sqrt(weight_grad_sq[indices])
        )

        non_initial = np.delete(
            np.arange(len(tags)), _first_word_indices(words.offsets)
        )
        observed = np.bincount(
            2 * tags[non_initial - 1] + tags[non_initial], minlength=4
        ).reshape(2, 2)
        gradient = observed - expected[:, :, non_initial].sum(axis=2)
        transition_grad_sq += gradient**2
        tagger.transitions += learning_rate * gradient / np.sqrt(transition_grad_sq)
    return tagger


def _feature_indices(words: TokenisedTexts) -> np.ndarray:
    """Map each word's hashed features to weight indices. Index 0 is the bias term shared by all words."""
    indices = (extract_word_features(words) >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )
    return np.pad(np.maximum(indices, 1), ((1, 0), (0, 0)))


def _first_word_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[offsets < offsets[-1]]


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute each position's message vector as the normalised product of all preceding 2x2 ``potentials``.

    This is a parallel prefix scan: multiplying adjacent pairs halves the problem at each level. Even a very long text
    takes a logarithmic number of array operations instead of one per word.
    """
    count = potentials.shape[2]
    if count <= 1:
        return np.full((2, count), 0.5)
    even = potentials[:, :, : count - 1 : 2]
    odd = potentials[:, :, 1::2]
    pairs = np.ones((2, 2, (count + 1) // 2))
    pairs[:, :, : count // 2] = even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
    messages = np.empty((2, count))
    messages[:, ::2] = even_messages = _compute_messages(pairs / pairs.sum(axis=(0, 1)))
    odd_messages = (
        even_messages[0, : count // 2] * even[0]
        + even_messages[1, : count // 2] * even[1]
    )
    messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages

"""Infer word-level labels from text-level labels.

A text's positive label is due to a few of its words. The words and prefixes (cues) that best explain the positive
texts are selected greedily. Texts that are already explained are down-weighted, to avoid selecting a rare word that
occurs in a few positive texts by chance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.corpus import chunk_slices
from tallyhouse.llm.crf import extract_word_features
from tallyhouse.llm.words import (
    Sets,
    TokenisedTexts,
    offsets_to_segment_ids,
    split_terms,
)

# Thresholds for selecting a cue: the number of positive texts containing it, the factor by which it multiplies the
# odds of a positive label, and its gain in the log-likelihood of the labels.
_MIN_TEXTS = 2
_MIN_ODDS_RATIO = 4
_MIN_GAIN = 6.0


class _CueCandidates(NamedTuple):
    """Candidate cues. Parallel arrays ``cue`` and ``use`` map each one to its word occurrences in positive texts."""

    features: np.ndarray
    marked_texts: np.ndarray
    other_texts: np.ndarray
    cue: np.ndarray
    use: np.ndarray


def find_cues(texts: pa.Array, is_positive: np.ndarray) -> np.ndarray:
    """Select features from :func:`extract_word_features` that explain the positive texts. Both classes must occur."""
    text_ids, word_ids, vocabulary = _extract_text_word_pairs(texts)
    candidates = _candidates(text_ids, word_ids, vocabulary, is_positive)
    precision = (candidates.marked_texts + 0.25) / (
        candidates.marked_texts + candidates.other_texts + 0.5
    )
    base_rate = is_positive.mean()
    reward = np.log(precision / base_rate)
    penalty = candidates.other_texts * np.log((1 - precision) / (1 - base_rate))

    selected = []
    hits = np.zeros(len(texts))
    cue_ids = candidates.cue
    occurrence_ids = candidates.use
    while len(cue_ids):
        pairs, word_counts = np.unique(
            cue_ids * len(texts) + text_ids[occurrence_ids], return_counts=True
        )
        support = (1 + np.log(word_counts)) / np.sqrt(1 + hits[pairs % len(texts)])
        gain = (
            reward * np.bincount(pairs // len(texts), support, minlength=len(reward))
            + penalty
        )
        meets_min_gain = gain[cue_ids] >= _MIN_GAIN
        if not meets_min_gain.any():
            break
        best_cue = cue_ids[np.argmax(gain[cue_ids])]
        selected.append(best_cue)
        covered_ids = occurrence_ids[cue_ids == best_cue]
        np.add.at(hits, text_ids[covered_ids], 1)
        is_active = meets_min_gain & ~np.isin(occurrence_ids, covered_ids)
        cue_ids = cue_ids[is_active]
        occurrence_ids = occurrence_ids[is_active]
    return candidates.features[selected]


def tags_from_cues(words: TokenisedTexts, cues: np.ndarray) -> np.ndarray:
    """Tag each word with 1 if any of its features is in ``cues``, otherwise 0."""
    return np.isin(extract_word_features(words), cues).any(axis=0).astype(np.int8)


def _extract_text_word_pairs(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, word) pairs as two ID arrays, and the features of each distinct word."""
    text_ids = []
    word_hashes = []
    vocabulary = []
    seen = np.empty(0, dtype=np.uint64)
    for chunk in chunk_slices(texts):
        words = split_terms(texts[chunk])
        features = extract_word_features(words)
        word_sets = Sets(features[0], words.offsets).distinct()
        text_ids.append(
            (offsets_to_segment_ids(word_sets.offsets) + chunk.start).astype(np.int32)
        )
        word_hashes.append(word_sets.hashes)
        hashes, first_indices = np.unique(features[0], return_index=True)
        is_new = np.searchsorted(seen, hashes, "left") == np.searchsorted(
            seen, hashes, "right"
        )
        vocabulary.append(features[:, first_indices[is_new]])
        seen = np.sort(np.append(seen, hashes[is_new]))
    vocabulary = np.concatenate(vocabulary, axis=1)
    word_ids = np.argsort(vocabulary[0]).astype(np.int32)[
        np.searchsorted(seen, np.concatenate(word_hashes))
    ]
    return np.concatenate(text_ids), word_ids, vocabulary


def _candidates(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    vocabulary: np.ndarray,
    is_positive: np.ndarray,
) -> _CueCandidates:
    parts, cue_count = [], 0
    min_odds = _MIN_ODDS_RATIO * is_positive.sum() / (~is_positive).sum()
    for feature_row in vocabulary:
        features, word_to_feature = np.unique(feature_row, return_inverse=True)
        feature_ids = word_to_feature[word_ids]
        pairs, _ = np.unique(
            feature_ids * len(is_positive) + text_ids, return_counts=True
        )
        pair_features, pair_texts = np.divmod(pairs, len(is_positive))
        positives, totals = (
            np.bincount(ids, minlength=len(features))
            for ids in (pair_features[is_positive[pair_texts]], pair_features)
        )
        is_candidate = (positives >= _MIN_TEXTS) & (
            positives >= min_odds * (totals - positives)
        )
        occurrence_ids = np.flatnonzero(
            is_candidate[feature_ids] & is_positive[text_ids]
        )
        cue_ids = cue_count + (np.cumsum(is_candidate) - 1)[feature_ids[occurrence_ids]]
        parts.append(
            (
                features[is_candidate],
                positives[is_candidate],
                (totals - positives)[is_candidate],
                cue_ids,
                occurrence_ids,
            )
        )
        cue_count += np.count_nonzero(is_candidate)
    return _CueCandidates(*map(np.concatenate, zip(*parts)))

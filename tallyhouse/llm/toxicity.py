"""Toxic span detection and document scoring with a linear-chain conditional random field."""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.corpus import (
    chunk_slices,
    chunk_texts,
    to_list_array,
    apply_text_udf,
    to_struct_array,
)
from tallyhouse.llm.crf import CrfTagger, fit_tagger
from tallyhouse.llm.labels import stratified_sample
from tallyhouse.llm.word_labels import find_cues, tags_from_cues
from tallyhouse.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    offsets_to_segment_ids,
    split_terms,
)

_TRAINING_BATCH_BYTES = 2**17
_PASSAGE_WORDS = 200
_UNITS_PER_WORD = 2**33


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger, and the logistic ``calibration`` that maps its aggregated marginals to a document score."""

    tagger: CrfTagger
    calibration: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the model as a NumPy archive for storage or transfer."""
        archive = io.BytesIO()
        np.savez(
            archive, self.tagger.weights, self.tagger.transitions, self.calibration
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "ToxicityModel":
        """Deserialise a model written by :meth:`to_bytes`."""
        weights, transitions, calibration = np.load(io.BytesIO(archive)).values()
        return cls(CrfTagger(weights, transitions), calibration)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and the ``spans`` of consecutive words with a toxicity probability above 0.5."""
        words = split_terms(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(_aggregate_marginals(words, marginals) @ self.calibration) * (
            np.diff(words.offsets) > 0
        )

        toxic_indices = np.flatnonzero(marginals > 0.5)
        text_ids = np.searchsorted(words.offsets, toxic_indices, "right") - 1
        is_span_start = np.diff(toxic_indices + text_ids, prepend=-2) > 1
        first_word = toxic_indices[is_span_start]
        last_word = toxic_indices[np.roll(is_span_start, -1)]
        spans = to_struct_array(
            start=words.code_points(words.starts[first_word]),
            end=words.code_points(words.ends[last_word]),
        )
        return to_struct_array(
            score=scores,
            spans=to_list_array(np.searchsorted(first_word, words.offsets), spans),
        )

    def assessment(self, text: ColumnOrName = "text") -> Column:
        """Apply :meth:`assess` as a UDF and return the result as a struct column."""
        return apply_text_udf(
            self.assess,
            "struct<score: double, spans: array<struct<start: int, end: int>>>",
            text,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and toxic ``spans`` per row. A text without words scores 0."""
        return documents.select("doc_id", self.assessment().alias("found")).select(
            "doc_id", "found.*"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
        return documents.filter(self.assessment()["score"] < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 3000,
    bytes_per_class: int = 6 * 2**20,
) -> ToxicityModel:
    """Fit a toxicity model on documents whose ``label`` is 1 for toxic and 0 for non-toxic.

    Training runs in a single task, on a sample of at most ``sample_per_class`` whole documents and ``bytes_per_class``
    bytes per class. Texts larger than a tenth of that byte limit are skipped. If either class is missing, the result is
    an untrained model that scores every text close to 0.
    """
    sample_df, class_counts = stratified_sample(documents, labels, sample_per_class)
    text_bytes = octet_length("text").cast("bigint")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample_df = (
        sample_df.filter(10 * text_bytes <= bytes_per_class)
        .withColumn("used", cumulative_bytes)
        .filter(col("used") <= bytes_per_class)
    )
    shuffled = (
        sample_df.repartition(1)
        .sortWithinPartitions(xxhash64("draw"))
        .select("text", "label")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sample = pa.concat_batches(batches)
            model = fit_on_texts(
                sample["text"], sample["label"].to_numpy() == 1, class_counts
            )
            yield pa.record_batch({"model": [model.to_bytes()]})

    model_rows = shuffled.mapInArrow(fit_partition, "model binary").collect()
    return (
        ToxicityModel.from_bytes(model_rows[0].model)
        if model_rows
        else _untrained_model()
    )


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, class_counts: tuple[int, int]
) -> ToxicityModel:
    """Fit on a shuffled sample, given the full corpus's ``class_counts`` of non-toxic and toxic texts.

    Word labels are first inferred from the document labels. For manually labelled words, pass them to
    :func:`crf.fit_tagger` and the result to :func:`calibrate_scores` instead.
    """
    if is_toxic.all() or not is_toxic.any():
        return _untrained_model()
    unique_indices = _deduplicate_texts(texts, is_toxic)
    texts = texts.take(unique_indices)
    is_toxic = is_toxic[unique_indices]
    class_weights = np.array(class_counts) / np.bincount(is_toxic)

    cues = find_cues(texts, is_toxic)
    batches = []
    for batch_slice in chunk_slices(texts, _TRAINING_BATCH_BYTES):
        words = split_terms(texts[batch_slice])
        batches.append(
            (
                words,
                tags_from_cues(words, cues)
                * is_toxic[batch_slice][offsets_to_segment_ids(words.offsets)],
            )
        )
    return calibrate_scores(
        fit_tagger(batches), texts, is_toxic, class_weights[is_toxic.astype(int)]
    )


def calibrate_scores(
    tagger: CrfTagger, texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression from marginals to scores, using Newton's method with weak L2 regularisation."""
    features = np.concatenate(
        [
            _aggregate_marginals(words, tagger.marginals(words))
            for words in map(split_terms, chunk_texts(texts))
        ]
    )
    weights = weights / weights.mean()
    penalty = 0.1 * np.eye(features.shape[1])
    calibration = np.zeros(features.shape[1])
    for _ in range(25):
        scores = _sigmoid(features @ calibration)
        gradient = features.T @ (weights * (is_toxic - scores)) - penalty @ calibration
        hessian = features.T * (weights * scores * (1 - scores)) @ features + penalty
        calibration += np.linalg.solve(hessian, gradient)
    return ToxicityModel(tagger, calibration)


def _untrained_model() -> ToxicityModel:
    return ToxicityModel(fit_tagger([]), np.array([-30.0, 0.0, 0.0]))


def _aggregate_marginals(words: TokenisedTexts, marginals: np.ndarray) -> np.ndarray:
    """Aggregate word marginals into calibration features for each text.

    The features are an intercept and the ``log1p`` of two soft counts of toxic words: the maximum over a sliding
    window, and the overall rate per hundred words. Marginals are squared so that many small probabilities in a
    non-toxic text have a negligible sum.
    """
    word_counts = np.diff(words.offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    # Sum in fixed point so that rounding does not make a text's features depend on earlier texts in the chunk.
    prefix_sums = counts_to_offsets(np.rint(marginals**2 * _UNITS_PER_WORD))
    window_sums = (
        prefix_sums[
            np.minimum(
                np.arange(len(text_ids)) + _PASSAGE_WORDS, words.offsets[text_ids + 1]
            )
        ]
        - prefix_sums[:-1]
    )
    max_window_sums = np.zeros(len(word_counts))
    max_window_sums[word_counts > 0] = np.maximum.reduceat(
        window_sums, words.offsets[:-1][word_counts > 0]
    )
    overall_rates = np.diff(prefix_sums[words.offsets]) / (word_counts + 1) * 100
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            *np.log1p(np.array([max_window_sums, overall_rates]) / _UNITS_PER_WORD),
        ]
    )


def _deduplicate_texts(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the index of one row per label and MinHash value.

    This prevents every word of a heavily duplicated toxic text from being labelled toxic.
    """
    shingles = (split_terms(chunk).shingles(5) for chunk in chunk_texts(texts))
    minhashes = [
        sets.of(row).min(initial=2**64 - 1)
        for sets in shingles
        for row in range(len(sets.sizes))
    ]
    return np.sort(
        np.unique(np.array(minhashes, dtype=np.uint64) ^ is_toxic, return_index=True)[1]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

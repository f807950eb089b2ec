"""Utilities for detecting, extracting, replacing and summarising text spans."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.corpus import row_key, normalise_text
from tallyhouse.operators.joins import lookup_join


class Detector(NamedTuple):
    """A detector for one kind of span: the leftmost non-overlapping matches of ``pattern`` that pass ``accept``.

    ``hint`` is a cheap RE2 prefilter that must match every text containing such a span. Other texts are skipped.
    """

    kind: str
    hint: str
    pattern: str
    accept: Callable[[re.Match], bool] = bool


def detect_spans(
    texts: pa.Array, detectors: Sequence[Detector]
) -> list[list[tuple[str, re.Match]]]:
    """Return the ``(kind, match)`` pairs for each text, ordered by detector and then by offset."""
    matches_by_row = [[] for _ in range(len(texts))]
    for kind, hint, pattern, accept in detectors:
        for row in np.flatnonzero(pc.match_substring_regex(texts, hint)):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            matches_by_row[row].extend(
                (kind, match) for match in matches if accept(match)
            )
    return matches_by_row


def extract_span_texts(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the substring of ``text`` for each span. Spark's ``substring`` would rescan the text once per span."""

    def extract_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        substrings = [
            [row_text[span["start"] : span["end"]] for span in row_spans]
            for row_text, row_spans in rows
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    return arrow_udf(extract_batch, "array<string>")(normalise_text(text), spans)


def replace_spans(text: ColumnOrName, edits: ColumnOrName) -> Column:
    """Apply ``edits`` (structs of ``start``, ``end`` and ``replacement``) to ``text``.

    Overlapping edits are merged and use the replacement of the one that starts first. A null text stays null.
    """

    def replace_in_text(row_text: str, row_edits: list[dict]) -> str:
        parts, cursor = [], 0
        for edit in sorted(
            row_edits,
            key=lambda edit: (edit["start"], -edit["end"], edit["replacement"]),
        ):
            if edit["start"] >= cursor:
                parts += row_text[cursor : edit["start"]], edit["replacement"]
            cursor = max(cursor, edit["end"])
        return "".join([*parts, row_text[cursor:]])

    def replace_in_batch(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edit_lists.to_pylist())
        return pa.array(
            [
                replace_in_text(row_text, row_edits) if row_text else None
                for row_text, row_edits in rows
            ],
            pa.string(),
        )

    # Only texts that have edits are serialised to the Python worker.
    text_to_edit = when(size(edits) > 0, normalise_text(text))
    return coalesce(arrow_udf(replace_in_batch, "string")(text_to_edit, edits), text)


def apply_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to each document's text. ``edits`` has one row per ``row`` key, with an ``edits`` array column."""
    keyed = documents.select(row_key().alias("row"), struct("*").alias("document"))
    edited = col("document").withField("text", replace_spans("document.text", "edits"))
    return (
        lookup_join(keyed, edits, "row")
        .select(edited.alias("document"))
        .select("document.*")
    )


def filter_spans_by_kind(spans: ColumnOrName, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def span_summary(spans: ColumnOrName, base_kinds: Sequence[str]) -> list[Column]:
    """Return summary columns for an array of spans.

    These are an ``n_<kind>`` count per base kind, a ``base_sha256`` checksum of the base-kind spans, and all ``spans``
    serialised as comma-separated ``kind:start:end`` entries.
    """

    def serialise_spans(span_array: ColumnOrName) -> Column:
        entries = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    return [
        *(
            size(filter_spans_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialise_spans(filter_spans_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(spans).alias("spans"),
    ]

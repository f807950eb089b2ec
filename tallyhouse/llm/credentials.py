"""Secret detection and masking, using owner and repository counts to identify example values.

A real credential belongs to one owner, however often that owner repeats it. A value that appears across several
repositories and owners is assumed to be copied from documentation. Candidates are matched by regex, then distinct
repositories and owners are counted per hash over the whole corpus. Raw values never leave the scan stage.
"""

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.corpus import apply_text_udf, row_key, stored
from tallyhouse.llm.spans import (
    Detector,
    apply_edits,
    detect_spans,
    filter_spans_by_kind,
)
from tallyhouse.operators.joins import lookup_join

BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 6,
    ),
    Detector("access", "AKIA", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}"),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Other published credential formats: GitHub, GitLab, Slack, Stripe and Google tokens, JWTs, and PEM private keys.
_TOKEN_PATTERN = r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
_EXTRA_DETECTORS = (
    Detector("token", _TOKEN_PATTERN, _TOKEN_PATTERN),
    Detector("token", r"\.eyJ", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}"),
    Detector(
        "token",
        "PRIVATE KEY-----",
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+(?P<value>[A-Za-z0-9+/=\s]{40,})",
    ),
)

VERDICTS = ("live", "weak", "example")

# Minimum total Shannon entropy, based on a value's own character frequencies, for it to count as randomly generated.
_MIN_LIVE_ENTROPY_BITS = 40

_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(["start", "end", "value_start"], pa.int32()),
            "secret": pa.binary(),
            "is_random": pa.bool_(),
        }
    )
)


def scan_secret_candidates(
    documents: DataFrame,
    repository: ColumnOrName = "doc_id",
    owner: ColumnOrName = "source",
) -> DataFrame:
    """Materialise each document's ``row`` key, hashed ``repository`` and ``owner``, and secret ``candidates``."""
    fields = "kind: string, start: int, end: int, value_start: int, secret: binary, is_random: boolean"
    candidates = apply_text_udf(_candidates, f"array<struct<{fields}>>").alias(
        "candidates"
    )
    ownership_cols = xxhash64(owner, repository).alias("repository"), xxhash64(
        owner
    ).alias("owner")
    return stored(
        documents.select(row_key().alias("row"), *ownership_cols, candidates),
        "candidates",
    )


def classify_secrets(
    scanned: DataFrame, min_owners: int = 3, min_repositories: int = 5
) -> DataFrame:
    """Count the ``repositories`` and ``owners`` of each ``secret`` (a SHA-256 hash) and assign a ``verdict``.

    A value that meets both thresholds is an ``example``. Other values are ``live`` if high-entropy, otherwise ``weak``.
    Null owners count as a single owner, and an owner's null repositories count as a single repository.
    """
    occurrences = scanned.select("repository", "owner", inline("candidates"))
    occurrences = occurrences.select(
        "secret", "is_random", "owner", "repository"
    ).distinct()
    per_owner = occurrences.groupBy("secret", "is_random", "owner").count()
    counts = F.sum("count").alias("repositories"), F.count("*").alias("owners")
    per_secret = per_owner.groupBy("secret", "is_random").agg(*counts)
    is_example = (col("owners") >= min_owners) & (
        col("repositories") >= min_repositories
    )
    verdict = (
        when(is_example, "example").when(col("is_random"), "live").otherwise("weak")
    )
    return per_secret.select(
        "secret", "repositories", "owners", verdict.alias("verdict")
    )


def find_secrets(
    documents: DataFrame,
    repository: ColumnOrName = "doc_id",
    owner: ColumnOrName = "source",
    **thresholds: int,
) -> DataFrame:
    """Return each document's ``row`` key, ``doc_id`` and secret ``spans`` (structs of ``kind``, ``start``, ``end``).

    Each base pattern match produces a span. Each candidate value produces another, whose kind is its verdict from
    :func:`classify_secrets`. Spans are sorted by offset, then kind. Null and empty texts have no spans. Duplicate rows
    get identical results and do not inflate owner or repository counts. Rows with a null id are scanned as usual.
    """
    scanned = scan_secret_candidates(documents, repository, owner)
    values = scanned.select("row", inline("candidates")).select(
        "row", "secret", "value_start", "end"
    )
    classified = lookup_join(
        values,
        classify_secrets(scanned, **thresholds).select("secret", "verdict"),
        "secret",
        "inner",
    )
    verdict_span = struct(
        col("verdict").alias("kind"), col("value_start").alias("start"), "end"
    )
    verdicts_by_row = classified.groupBy("row").agg(
        collect_set(verdict_span).alias("added")
    )

    matches = transform(
        "candidates",
        lambda candidate: candidate.dropFields("value_start", "secret", "is_random"),
    )
    spans = concat(
        filter_spans_by_kind(matches, BASE_KINDS), coalesce("added", array())
    )
    return lookup_join(scanned, verdicts_by_row, "row").select(
        "row", "row.doc_id", _sort_spans(spans).alias("spans")
    )


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]", **kwargs) -> DataFrame:
    """Replace live and weak secrets in ``documents`` with ``mask``, preserving example values and all rows."""
    secret_spans = find_secrets(documents, **kwargs).select(
        "row", filter_spans_by_kind("spans", ["live", "weak"]).alias("spans")
    )
    edits = transform(
        "spans", lambda span: span.withField("replacement", lit(mask))
    ).alias("edits")
    return apply_edits(
        documents,
        stored(
            secret_spans.filter(size("spans") > 0).select("row", edits).distinct(),
            "edits",
        ),
    )


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit([*BASE_KINDS, *VERDICTS]), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def _candidates(texts: pa.Array) -> pa.Array:
    matches = detect_spans(texts, BASE_DETECTORS + _EXTRA_DETECTORS)
    return pa.array(
        [[_build_candidate(kind, match) for kind, match in row] for row in matches],
        _CANDIDATES_ARROW_TYPE,
    )


def _build_candidate(kind: str, match: re.Match) -> tuple:
    group = match.lastgroup or 0
    # Trailing full stops are masked with the value but excluded from the hash, so they do not create a distinct secret.
    value = match[group].rstrip(".")
    entropy = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    return (
        kind,
        *match.span(),
        match.start(group),
        hashlib.sha256(value.encode()).digest(),
        entropy >= _MIN_LIVE_ENTROPY_BITS,
    )

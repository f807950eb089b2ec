"""PII detection and redaction, including words that disclose a masked entity (Sánchez and Batet's C-sanitisation).

The protected entities are e-mail addresses, IP addresses, card numbers and phone numbers. An entity ``c`` has
information content ``-log p(c)``, and its pointwise mutual information (PMI) with a word ``t`` in the same text is
``log(p(c | t) / p(c))``. The word's *disclosure* is the PMI divided by the information content: 0 for a word that is
independent of the entity, and 1 for one that only occurs with it. Probabilities are estimated from document frequencies
over the whole corpus.
"""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    explode,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    chunk_texts,
    to_list_array,
    apply_text_udf,
    row_key,
    stored,
    to_struct_array,
    normalise_text,
)
from tallyhouse.llm.spans import Detector, apply_edits, detect_spans
from tallyhouse.llm.words import (
    Sets,
    TokenisedTexts,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_terms,
)
from tallyhouse.operators.joins import filter_by_keys, lookup_join

# Length of the prefix kept when a word is generalised. The rest is replaced with an asterisk.
STEM_CHARS = 3


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# All four patterns run in linear time. The email pattern also consumes runs without a domain to avoid rescanning them.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?",
        lambda match: bool(match[1]),
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    Detector(
        "card", r"[0-9]([ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS)

_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "entity": pa.int64(),
        }
    )
)
_MENTIONS_TYPE = "array<struct<kind: string, start: int, end: int, entity: bigint>>"
_WORDS_TYPE = "array<struct<word: bigint, stem: bigint, start: int, end: int>>"


def find_personal_data(
    documents: DataFrame, max_disclosure: float = 0.8, min_documents: int = 2
) -> DataFrame:
    """Return each document's ``row`` key, ``doc_id`` and PII ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Entity spans come first, ordered by kind and then by offset. They are followed by the words, anywhere in the text,
    whose disclosure of one of those entities exceeds ``max_disclosure``. Such a word has the kind ``generalised`` if
    its stem stays within that limit, and ``removed`` otherwise. A reader can only learn an association from another
    document, so a word is flagged only if it co-occurs with the entity in at least ``min_documents`` documents.

    Texts without entities, including null and empty texts, have no spans. Every row counts as a document, including
    duplicates and rows with a null id. An entity present in every document carries no information, so no word
    discloses it.
    """
    detected = documents.select(
        row_key().alias("row"),
        "text",
        apply_text_udf(_extract_mentions, _MENTIONS_TYPE).alias("mentions"),
    )
    detected = detected.withColumn("text", when(size("mentions") > 0, col("text")))
    detected = stored(
        detected.withColumn("id", monotonically_increasing_id()), "mentions"
    )
    frequent_entities = stored(
        _find_frequent_entities(detected, min_documents), "shared-entities"
    )
    texts = filter_by_keys(
        detected.filter(col("text").isNotNull()), frequent_entities, ["id"]
    )
    disclosive_terms = _find_disclosive_terms(
        documents,
        texts,
        frequent_entities,
        detected.count(),
        max_disclosure,
        min_documents,
    )
    disclosive_terms = stored(disclosive_terms, "revealing-terms")

    candidates = texts.select(
        "id",
        inline(
            apply_text_udf(_extract_non_entity_words, _WORDS_TYPE, "text", "mentions")
        ),
    )
    candidates = lookup_join(
        candidates,
        disclosive_terms.select(col("term").alias("word")).distinct(),
        "word",
        "semi",
    )
    candidates = lookup_join(candidates, frequent_entities, "id", "inner").select(
        *candidates.columns, explode("entities.entity").alias("entity")
    )
    candidates = lookup_join(
        candidates, disclosive_terms.toDF("entity", "word"), ["entity", "word"], "semi"
    )
    candidates = lookup_join(
        candidates,
        disclosive_terms.toDF("entity", "stem").withColumn("reveals", lit(True)),
        ["entity", "stem"],
    )
    has_safe_stem = every(col("reveals").isNull()) & (
        col("end") - col("start") > STEM_CHARS
    )
    kind = when(has_safe_stem, "generalised").otherwise("removed")
    word_spans = candidates.groupBy("id", "start", "end").agg(kind.alias("kind"))
    word_spans_by_doc = word_spans.groupBy("id").agg(
        sort_array(collect_list(struct("kind", "start", "end"))).alias("added")
    )

    entity_spans = transform("mentions", lambda mention: mention.dropFields("entity"))
    spans = concat(entity_spans, coalesce("added", array())).alias("spans")
    return lookup_join(
        detected.select("id", "row", "mentions"), word_spans_by_doc, "id"
    ).select("row", "row.doc_id", spans)


def redact_personal_data(documents: DataFrame, **kwargs) -> DataFrame:
    """Replace each entity in ``documents`` with its kind in brackets, and generalise or remove disclosive words."""

    def span_to_edit(span: Column) -> Column:
        is_generalised = span["kind"] == "generalised"
        mask = when(is_generalised, "*").otherwise(
            concat(lit("["), upper(span["kind"]), lit("]"))
        )
        start = span["start"] + when(is_generalised, STEM_CHARS).otherwise(0)
        return struct(
            start.alias("start"), span["end"].alias("end"), mask.alias("replacement")
        )

    detected = find_personal_data(documents, **kwargs).filter(size("spans") > 0)
    edits = detected.select(
        "row", transform("spans", span_to_edit).alias("edits")
    ).distinct()
    return apply_edits(documents, stored(edits, "edits"))


def _find_frequent_entities(detected: DataFrame, min_documents: int) -> DataFrame:
    """Return, per ``id``, the ``entities`` that occur in at least ``min_documents`` documents.

    ``with_entity`` holds each entity's document frequency. Entities that occur in exactly the same documents are
    disclosed by the same terms, so they are deduplicated to one representative. A duplicated list of addresses
    therefore costs no more than a single address.
    """
    doc_entities = detected.select(
        "id", explode(array_distinct("mentions.entity")).alias("entity")
    )
    digest = struct(*(bit_xor(xxhash64(lit(seed), "id")) for seed in range(2)))
    entities = doc_entities.groupBy("entity").agg(
        count("*").alias("with_entity"), digest.alias("digest")
    )
    entities = entities.filter(col("with_entity") >= min_documents)
    entities = (
        entities.groupBy("with_entity", "digest")
        .agg(F.min("entity").alias("entity"))
        .drop("digest")
    )
    entity_list = collect_list(struct("entity", "with_entity")).alias("entities")
    return (
        lookup_join(doc_entities, entities, "entity", "inner")
        .groupBy("id")
        .agg(entity_list)
    )


def _find_disclosive_terms(
    documents: DataFrame,
    texts: DataFrame,
    frequent_entities: DataFrame,
    num_documents: int,
    max_disclosure: float,
    min_documents: int,
) -> DataFrame:
    """Return the pairs of ``entity`` and ``term`` (a word or stem) whose disclosure exceeds ``max_disclosure``."""
    partial_counts = documents.select(normalise_text().alias("text")).mapInArrow(
        _count_document_frequencies, "term bigint, count bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
    term_counts = term_counts.filter(col("with_term") >= min_documents)

    def exceeds_max_disclosure(
        cooccurrence_count: Column, entity_doc_count: Column
    ) -> Column:
        information = log(num_documents / entity_doc_count)
        return (
            information + log(cooccurrence_count / col("with_term"))
            > max_disclosure * information
        )

    def could_disclose(entity: Column) -> Column:
        # The smaller of the two document frequencies is an upper bound on the co-occurrence count.
        return exceeds_max_disclosure(
            least(entity["with_entity"], col("with_term")), entity["with_entity"]
        )

    doc_terms = texts.select(
        "id",
        explode(
            apply_text_udf(
                _extract_non_entity_terms, "array<bigint>", "text", "mentions"
            )
        ).alias("term"),
    )
    doc_terms = lookup_join(
        lookup_join(doc_terms, term_counts, "term", "inner"),
        frequent_entities,
        "id",
        "inner",
    )
    pairs = doc_terms.select(
        "term", "with_term", inline(F.filter("entities", could_disclose))
    )
    pair_counts = (
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .count()
        .filter(col("count") >= min_documents)
    )
    return pair_counts.filter(
        exceeds_max_disclosure(col("count"), col("with_entity"))
    ).select("entity", "term")


def _hash_terms(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its stem. Stem hashes are inverted to distinguish a stem from an identically spelled word."""
    return words.hashes().view(np.int64), ~words.hashes(STEM_CHARS).view(np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term within each batch of texts."""
    for batch in batches:
        term_hashes = [
            Sets(hashes, words.offsets).distinct().hashes
            for words in map(split_terms, chunk_texts(batch["text"]))
            for hashes in _hash_terms(words)
        ]
        yield pa.record_batch(
            list(np.unique(np.concatenate(term_hashes), return_counts=True)),
            ["term", "count"],
        )


def _hash_entity(kind: str, match: re.Match) -> int:
    """Hash an entity's normalised value, so that case and formatting variants share a hash."""
    value = _extract_digits(match) if kind in ("card", "phone") else match[0].lower()
    return int.from_bytes(
        hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), signed=True
    )


def _extract_mentions(texts: pa.Array) -> pa.Array:
    mentions = [
        [(kind, *match.span(), _hash_entity(kind, match)) for kind, match in row]
        for row in detect_spans(texts, DETECTORS)
    ]
    return pa.array(mentions, _MENTIONS_ARROW_TYPE)


def _extract_non_entity_words(texts: pa.Array, mentions: pa.Array) -> pa.Array:
    """Return, per text, the ``word`` hash, ``stem`` hash and span of every word that is not part of an entity."""
    mention_start, mention_end = (
        mentions.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    words = split_terms(texts)
    word_start = words.code_points(words.starts)
    word_end = words.code_points(words.ends)

    # Adding each text's offset within the chunk keeps the positions sorted across the whole chunk.
    mention_text_ids = offsets_to_segment_ids(mentions.offsets.to_numpy())
    word_text_ids = offsets_to_segment_ids(words.offsets)
    overlap_start = np.searchsorted(
        words.text_offsets[word_text_ids] + word_end,
        words.text_offsets[mention_text_ids] + mention_start,
        "right",
    )
    overlap_end = np.searchsorted(
        words.text_offsets[word_text_ids] + word_start,
        words.text_offsets[mention_text_ids] + mention_end,
    )
    is_non_entity = np.ones(len(word_start), dtype=bool)
    is_non_entity[concat_ranges(overlap_start, overlap_end - overlap_start)] = False

    word_hashes, stem_hashes = _hash_terms(words)
    word_structs = to_struct_array(
        word=word_hashes, stem=stem_hashes, start=word_start, end=word_end
    )
    return to_list_array(
        counts_to_offsets(is_non_entity)[words.offsets],
        word_structs.filter(is_non_entity),
    )


def _extract_non_entity_terms(texts: pa.Array, mentions: pa.Array) -> pa.Array:
    """Return, per text, the distinct hashes of the words and stems outside its entities."""
    words = _extract_non_entity_words(texts, mentions)
    hashes = np.column_stack(
        [words.flatten().field(name).to_numpy() for name in ("word", "stem")]
    ).ravel()
    terms = Sets(hashes, 2 * words.offsets.to_numpy()).distinct()
    return to_list_array(terms.offsets, pa.array(terms.hashes))

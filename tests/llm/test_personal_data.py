"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re
from collections import Counter
from math import log

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import documents, generate_text, read_rows, write_corpus
from tests.support import sort_rows, collect_sorted_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_entity(kind, value):
    digits = [int(char) for char in reversed(value) if char in "0123456789"]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_entities(text):
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_entity(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    rng = random.Random(0)
    numbers = ["1", "0255", "256", "1.2.3", "+1 555", "4111 1111", "1111-1111", "12345"]
    fragments = [*"@@..  -+(_é\N{PACKAGE}\n", "a", "b.c", *numbers]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4000))
    return write_corpus(
        tmp_path_factory.mktemp("tangled"), documents=enumerate([None, *texts])
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "tangled_dir"])
def test_job_matches_reference_regexes(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = {
        doc_id: reference_entities(text)
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    }
    actual = jobs.personal_data_spans(spark, data_dir).collect()
    assert len(actual) == len(expected) and {
        span[0] for spans in expected.values() for span in spans
    } == set(PII_PATTERNS)
    for doc_id, *counts, digest, serialized_spans in actual:
        expected_prefix = ",".join(
            ":".join(map(str, span)) for span in expected[doc_id]
        )
        assert counts == [
            sum(span[0] == kind for span in expected[doc_id]) for kind in PII_PATTERNS
        ]
        assert digest == hashlib.sha256(
            expected_prefix.encode()
        ).hexdigest() and serialized_spans.startswith(expected_prefix)


def test_quasi_identifiers_match_reference_pmi(spark, spread_out):
    rng = random.Random(1)
    texts = [generate_text(seed, 12).split() for seed in range(400)]
    for i, words in enumerate(texts[:120]):
        person_id = i % 12
        words[rng.randrange(12)] = rng.choice(
            [
                f"x{person_id}y",
                f"baké{person_id}",
                f"{person_id}-only",
                f"quirk{person_id % 3}",
            ]
        )
        words[rng.randrange(12)] = f"user{person_id}@mail.example"
    texts = [" ".join(words) for words in texts]

    def get_terms(word):
        return {word, (word[:3],)}

    contexts = []
    for text in texts[:120]:
        ((_, start, end),) = reference_entities(text)
        context_words = [
            word
            for word in re.finditer(r"\w+", text)
            if word.end() <= start or word.start() >= end
        ]
        contexts.append((text[start:end], context_words))
    doc_freq = Counter(
        term
        for text in texts
        for term in set().union(*map(get_terms, re.findall(r"\w+", text)))
    )
    cooccurrences = Counter()
    for entity, context_words in contexts:
        cooccurrences.update(
            {(entity, term) for word in context_words for term in get_terms(word[0])}
        )

    def is_quasi_identifier(entity, term):
        return cooccurrences[entity, term] >= 2 and log(
            cooccurrences[entity, term] / doc_freq[term] * 40
        ) > 0.8 * log(40)

    expected = [
        (
            doc_id,
            (
                "removed"
                if is_quasi_identifier(entity, (word[0][:3],)) or len(word[0]) <= 3
                else "generalised"
            ),
            *word.span(),
        )
        for doc_id, (entity, context_words) in enumerate(contexts)
        for word in context_words
        if is_quasi_identifier(entity, word[0])
    ]
    spans_df = find_personal_data(documents(spark, texts)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert {row[1] for row in expected} == {"removed", "generalised"}
    assert collect_sorted_rows(spans_df.filter("kind != 'email'")) == sort_rows(
        expected
    )


def test_redacts_name_far_from_associated_email(spark):
    body = generate_text(0, 300)
    texts = [
        f"Qwyx Hermit {body} jo@mail.example",
        f"jo@mail.example {body} Hermit Qwyx",
    ]
    redacted_df = redact_personal_data(
        documents(spark, [*texts, *[f"herd {body}"] * 50])
    ).filter("doc_id < 3")
    expected = [
        f"[REMOVED] Her* {body} [EMAIL]",
        f"[EMAIL] {body} Her* [REMOVED]",
        f"herd {body}",
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_redacts_all_emails_and_quasi_identifiers_in_duplicated_list(spark):
    body = generate_text(0, 300)
    emails = " ".join(f"user{i}@mail.example" for i in range(2000))
    texts = [
        f"Qwyx {body} {emails}",
        f"Qwyx Vrok {body} {emails}",
        f"Vrok {body} user999@mail.example",
    ]
    redacted_df = redact_personal_data(documents(spark, [*texts, *[body] * 50])).filter(
        "doc_id < 3"
    )
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("Qwyx|Vrok", "[REMOVED]", text))
        for text in texts
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_redaction_handles_edge_cases(spark):
    pii_text = "Qwyx the Hermit is at Jo@mail.example now"
    redacted_text = "[REMOVED] the Her* is at [EMAIL] now"
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " @ 1.2.3.4"
    cases = [
        *(
            (doc_id, "the herd is at home now", "the herd is at home now")
            for doc_id in range(10, 60)
        ),
        *[
            (0, None, None),
            (1, "", ""),
            (2, pii_text, redacted_text),
            (2, pii_text, redacted_text),
            (None, pii_text.replace("Jo", "jo"), redacted_text),
        ],
        (
            2,
            "call +1 (555) 010-0199 or pay 4111 1111 1111 1111",
            "call [PHONE] or pay [CARD]",
        ),
        (3, long_text, long_text.replace("1.2.3.4", "[IP]")),
    ]
    input_df = documents(spark, [case[:2] for case in cases])
    redacted_df = redact_personal_data(input_df)
    assert redacted_df.columns == input_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        (doc_id, text) for doc_id, _, text in cases
    )

import random
import re
from itertools import groupby

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.paragraphs import remove_duplicate_spans
from tallyhouse.llm.passages import find_duplicate_passages
from tests.llm.support import (
    documents,
    reference_cluster_ids,
    generate_text,
    read_rows,
    shingle_text,
    replace_random_words,
    find_word_matches,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_duplicate_passages(texts, min_words):
    """Return, for each text, the character offsets covered by word n-grams that also occur earlier in the corpus."""
    first_seen = {}
    covered_offsets = [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        matches = find_word_matches(text)
        words = [match[0] for match in matches]
        if len(words) >= min_words and first_seen.setdefault(text, doc_id) < doc_id:
            covered_offsets[doc_id].update(range(len(text)))
        for start in range(len(words) - min_words + 1):
            position = doc_id, start
            if (
                first_seen.setdefault(
                    hash(tuple(words[start : start + min_words])), position
                )
                < position
            ):
                covered_offsets[doc_id].update(
                    range(matches[start].start(), matches[start + min_words - 1].end())
                )
    return covered_offsets


def reference_paragraph_spans(text):
    """Yield one span per line of at least 50 words and one per run of consecutive shorter lines."""
    lines = re.finditer("^.*$", text, re.MULTILINE)
    for is_long, group in groupby(
        lines, lambda line: len(find_word_matches(line[0])) >= 50
    ):
        spans = [line.span() for line in group]
        yield from spans if is_long else [(spans[0][0], spans[-1][1])]


def test_job_matches_brute_force_paragraph_and_passage_deduplication(spark, sample_dir):
    texts = [
        text for _, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    ]
    paragraph_spans = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_paragraph_spans(text)
    ]
    covered_offsets = reference_duplicate_passages(texts, 50)
    exact_duplicate_chars = sum(map(len, covered_offsets))
    cluster_ids = reference_cluster_ids(
        [
            shingle_text(texts[doc_id][start:end], 5)
            for doc_id, start, end in paragraph_spans
        ],
        80,
    )
    duplicate_spans = [
        paragraph_spans[index]
        for index, cluster_id in enumerate(cluster_ids)
        if cluster_id < index
    ]
    for doc_id, start, end in duplicate_spans:
        if len(find_word_matches(texts[doc_id][start:end])) >= 50:
            covered_offsets[doc_id].update(range(start, end))
    for doc_id, start, end in duplicate_spans:
        if covered_offsets[doc_id].intersection(range(start - 2, end + 2)):
            covered_offsets[doc_id].update(range(start, end))
    assert sum(map(len, covered_offsets)) > exact_duplicate_chars > 0

    actual = collect_sorted_rows(
        jobs.repeat_removal(spark, sample_dir), "doc_id", "text", "removed_chars"
    )

    expected_texts = (
        "".join(char for offset, char in enumerate(text) if offset not in removed)
        for text, removed in zip(texts, covered_offsets)
    )
    assert actual == list(
        zip(range(len(texts)), expected_texts, map(len, covered_offsets))
    )


@pytest.mark.parametrize("min_words", [1, 9])
def test_finds_all_duplicate_passages(spark, min_words):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "é", "C"], k=rng.randrange(60))) for _ in range(150)
    ]
    covered_offsets = [set() for _ in texts]
    for row, start, end in find_duplicate_passages(
        documents(spark, texts), min_words
    ).collect():
        covered_offsets[row.doc_id].update(range(start, end))
    assert covered_offsets == reference_duplicate_passages(texts, min_words)


def test_duplicate_passage_is_covered_exactly_with_few_spans(spark):
    # Synthetic texts, each embedding a differently trimmed and edited copy of the same passage.
    words = generate_text("passage", 1500).split()
    variants = (
        replace_random_words(" ".join(words[20 - i : 1480 + i]), i % 3, i)
        for i in range(20)
    )
    texts = [
        f"{generate_text(i, 30)} {variant} {generate_text(100 + i, 30)}"
        for i, variant in enumerate(variants)
    ]
    spans = find_duplicate_passages(documents(spark, texts), 50).collect()
    covered_offsets = [set() for _ in texts]
    for row, start, end in spans:
        covered_offsets[row.doc_id].update(range(start, end))
    assert covered_offsets == reference_duplicate_passages(texts, 50)
    assert len(spans) < len(texts) * len(words) / 5


def test_removes_long_duplicates_spanning_short_lines(spark):
    poem, refrain = (
        "\n".join(generate_text(f"{name}{i}", 20) for i in range(5))
        for name in ("poem", "refrain")
    )
    cases = [
        (poem, poem),
        (
            poem.replace(
                generate_text("poem2", 10), generate_text("poem2", 9) + " changed"
            ),
            "",
        ),
        (f"{refrain}\nOnce more\n{refrain}\nEnd", f"{refrain}\nOnce more\n\nEnd"),
        (" ".join(["tick tock"] * 26), "tick tock "),
        *(
            (text, text)
            for text in (
                f"{generate_text('header', 20)}\n{generate_text(seed, 60)}"
                for seed in range(2)
            )
        ),
    ]
    deduplicated_df = remove_duplicate_spans(
        documents(spark, [text for text, _ in cases])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(expected for _, expected in cases)
    )


def test_remove_duplicate_spans_handles_edge_cases(spark, spread_out):
    paragraph = generate_text(0, 98)
    passage = generate_text(1, 50)
    short_text = generate_text(2, 49)
    long_text = generate_text(3, 200_000)
    words = paragraph.split()
    near_duplicate = " ".join([*words[:49], "changed", *words[50:]])
    cases = [
        *[
            (0, None, None),
            (1, "", ""),
            (2, short_text, short_text),
            (3, short_text, short_text),
            (None, paragraph, paragraph),
        ],
        *[(4, f"Head\n{paragraph}\n{paragraph}", f"Head\n{paragraph}\n")] * 2,
        (5, f"Title\n{near_duplicate}\nFoot", "Title\n\nFoot"),
        (5, "Another text under the same id", "Another text under the same id"),
        (
            6,
            replace_random_words(paragraph, 9, 0),
            replace_random_words(paragraph, 9, 0),
        ),
        (7, f"{long_text} {passage}", f"{long_text} {passage}"),
        (8, f"{generate_text(4, 80)} {passage} end", f"{generate_text(4, 80)}  end"),
    ]
    deduplicated_df = remove_duplicate_spans(
        documents(spark, [case[:2] for case in cases])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        (doc_id, expected) for doc_id, _, expected in cases
    )

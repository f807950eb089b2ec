import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import INDEX_BYTES, drop_contaminated, find_leaks
from tallyhouse.session import create_literal_df
from tests.llm.support import (
    documents,
    generate_text,
    read_rows,
    shingle_words,
    replace_random_words,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def reference_contamination(texts, items):
    def shingle_rows(rows):
        return [
            (row_id, shingle_words(re.findall(r"[^\W_]+", text.lower()), 5))
            for row_id, text in rows
        ]

    items = shingle_rows(items)
    containment_scores = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingle_rows(texts)
        for item_id, item_shingles in items
    )
    return [score for score in containment_scores if score[2] >= 0.8]


def test_benchmark_leaks_matches_brute_force_reference(spark, sample_dir):
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_contamination(
        texts, read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    actual = jobs.benchmark_leaks(spark, sample_dir).collect()
    assert expected and len(actual) == len(texts)
    assert_same_rows(
        [(row.doc_id, *leak) for row in actual for leak in row.leaks], expected
    )
    assert {row.doc_id for row in actual if row.contaminated} == {
        leak[0] for leak in expected
    }


@pytest.mark.parametrize(
    "index_bytes", [INDEX_BYTES, 20_000], ids=["one index", "several blocks"]
)
def test_detects_items_of_varying_length_near_threshold(spark, index_bytes):
    items = list(enumerate(generate_text(seed, 5 + seed**2 // 8) for seed in range(60)))
    perturbed_items = [
        replace_random_words(text, (len(text.split()) + offset) // 25, 0)
        for _, text in items
        for offset in (-4, 0, 20)
    ]
    texts = list(
        enumerate(
            f"{generate_text(f'a{n}', 700)} {text} {generate_text(f'b{n}', n)}"
            for n, text in enumerate(perturbed_items)
        )
    )
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        index_bytes=index_bytes,
    )
    expected = reference_contamination(texts, items)
    assert len(items) < len(expected) < len(texts)
    assert_same_rows(
        leaks_df.selectExpr("document.doc_id", "inline(leaks)").collect(), expected
    )


def test_detects_items_shorter_than_shingle_width(spark):
    items = [
        "Qwyx",
        "qwyx vrok",
        "Qwyx, vrok!",
        "vrok plim drax",
        "qwyx vrok plim drax",
        generate_text(0, 9),
    ]
    texts = [
        f"{generate_text(0, 50)} Qwyx vrok plim drax {generate_text(1, 50)} qwyx",
        "drax plim vrok qwyx",
        "vrok plim",
        None,
    ]
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    expected = [*((0, item_id, 1.0) for item_id in range(len(items))), (1, 0, 1.0)]
    assert_same_rows(
        leaks_df.selectExpr("document.doc_id", "inline(leaks)").collect(), expected
    )


def test_drop_contaminated_handles_edge_cases(spark):
    question = "What is the café called"
    edge_case_items = [
        (2, None),
        (3, "?!"),
        (4, "too short"),
        (None, generate_text(0, 9)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, question), (1, question), *edge_case_items]
    )
    clean_rows = [
        (0, None),
        (1, ""),
        (2, "too long to be short"),
        (3, "what is the café"),
        (None, "?!"),
        (None, "?!"),
    ]
    contaminated_rows = [
        (4, f"{generate_text(1, 300_000)}\nWHAT is, the CAFÉ called?"),
        (5, "Too short."),
        (None, generate_text(0, 9)),
    ]
    contaminated_rows.append((6, "this is too short to count"))
    input_df = documents(spark, clean_rows + contaminated_rows)
    result_df = drop_contaminated(input_df, benchmark_df)
    assert result_df.columns == input_df.columns
    assert_same_rows(result_df.select("doc_id", "text").collect(), clean_rows)
    assert (
        drop_contaminated(input_df, make_benchmark_df(spark, [])).count()
        == input_df.count()
    )

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import stored
from tallyhouse.session import run_concurrently
from tests.llm.support import (
    documents,
    generate_text,
    replace_random_words,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

JOBS = [
    jobs.source_mix,
    jobs.quality_scores,
    jobs.repeat_removal,
    jobs.toxicity_scores,
    jobs.archived_pages,
    jobs.benchmark_leaks,
    jobs.near_duplicate_groups,
    jobs.personal_data_spans,
    jobs.secret_spans,
    corpus_pipeline.run,
]


def test_each_stage_drops_expected_rows_and_preserves_edge_cases(spark, tmp_path):
    # The toxic word and the password are synthetic test data.
    labelled_docs = [
        (doc_id, generate_text(doc_id, 40) + " blorp so blorp" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(200)]
    data_dir = write_corpus(
        tmp_path,
        documents=labelled_docs,
        labels=labels,
        benchmark=[(0, generate_text("item", 20))],
    )

    original = generate_text("original", 200)
    clean_rows = [
        (0, None),
        (1, "", None),
        (None, "no id"),
        (2, generate_text("long", 200_000), "books"),
        (5, original),
    ]
    dropped_by_stage = {
        "toxicity": [(4, original + " blorp" * 9)],
        "near_dedup": [
            (6, replace_random_words(original, 1, 0)),
            (7, original),
            (5, original),
        ],
        "decontamination": [
            (8, f"{generate_text('host', 500)} {generate_text('item', 20)}")
        ],
    }
    remaining_rows = [
        *clean_rows,
        (3, "my password=MadeUp-0123456789 here"),
        *sum(dropped_by_stage.values(), []),
    ]
    docs_df = documents(spark, remaining_rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes = docs_df.dtypes

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        for row in dropped_by_stage.get(name, []):
            remaining_rows.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert collect_sorted_rows(docs_df, "doc_id") == sort_rows(
            row[:1] for row in remaining_rows
        )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    expected = [
        (row[0], row[1], row[1] and len(row[1]))
        for row in [*clean_rows, (3, "my password=[SECRET] here")]
    ]
    expected[1] = (1, "", 0)
    assert collect_sorted_rows(
        mixed_df.filter("epoch = 0"), "doc_id", "text", "n_chars"
    ) == sort_rows(expected)
    assert collect_sorted_rows(mixed_df, "position") == [
        (position,) for position in range(mixed_df.count())
    ]


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return run_concurrently(spark, JOBS, lambda job: job(spark, data_dir).collect())


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(on_empty_tables, job):
    assert on_empty_tables[job] == []

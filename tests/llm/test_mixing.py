from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import (
    SourceSizeKey,
    mix_sources,
    pfair_period,
    compute_temperature_weights,
)
from tests.llm.support import documents, read_rows
from tests.support import collect_sorted_rows


def reference_schedule(weights, num_slots):
    """Yield each slot's source index using earliest-deadline-first scheduling, without relying on periodicity."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    block_counts = [0] * len(weights)
    for slot in range(num_slots):
        eligible = [
            source
            for source, share in enumerate(shares)
            if floor(block_counts[source] / share) <= slot
        ]
        selected = min(
            eligible,
            key=lambda source: ceil((block_counts[source] + 1) / shares[source]),
        )
        block_counts[selected] += 1
        yield selected


def make_corpus_df(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
@settings(deadline=None, database=None)
def test_pfair_lag_is_less_than_one_block(weights):
    period = sum(weights)
    for weight, slots in zip(weights, pfair_period(weights)):
        assert len(slots) == weight
        for elapsed in range(period + 1):
            assert (
                abs(sum(slot < elapsed for slot in slots) * period - elapsed * weight)
                < period
            )


@pytest.mark.parametrize("total_blocks", [None, 23])
def test_mix_follows_schedule_and_repeats_only_exhausted_sources(
    spark, spread_out, total_blocks
):
    sizes = {"a": 300, "b": 7, "c": 1}
    weights = {"a": 7, "b": 3, "c": 1}
    stream = (
        mix_sources(make_corpus_df(spark, **sizes), weights, 4, total_blocks)
        .orderBy("position")
        .collect()
    )

    assert [(row.position, row.slot) for row in stream] == [
        (i, i // 4) for i in range(len(stream))
    ]
    expected = reference_schedule(
        list(weights.values()), total_blocks or len(stream) // 4
    )
    assert [row.source for row in stream] == [
        name for source in expected for name in ["abc"[source]] * 4
    ]
    for source, size in sizes.items():
        rows = [row for row in stream if row.source == source]
        assert len({row.doc_id for row in rows[:size]}) == (
            min(size, len(rows)) if total_blocks else size
        )
        assert [(row.doc_id, row.epoch) for row in rows] == [
            (rows[i % size].doc_id, i // size) for i in range(len(rows))
        ]


def test_order_depends_on_seed_but_not_partition_count(spark, settings):
    def collect_order(**options):
        return collect_sorted_rows(
            mix_sources(
                make_corpus_df(spark, a=200, b=50), {"a": 1, "b": 1}, **options
            ),
            "position",
            "doc_id",
        )

    baseline = collect_order()
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_order() == baseline != collect_order(seed=1)


def test_mix_sources_handles_edge_cases(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "", None),
        (2, "x" * 3_000_000, "unnamed"),
        (3, "", "muted"),
    ]
    input_df = documents(spark, rows).selectExpr("*", "'replaced' AS position")
    weights = {"a": 1, "muted": 0, "absent": 5}

    mixed_df = mix_sources(input_df, weights | {None: 1}, block_size=1)
    assert mixed_df.columns == [*input_df.columns, "slot", "epoch"]
    assert collect_sorted_rows(mixed_df.selectExpr("doc_id", "position % 2")) == [
        (None, 1),
        (1, 0),
        (1, 0),
        (2, 1),
    ]
    assert collect_sorted_rows(
        mix_sources(input_df, weights, block_size=1), "doc_id", "position"
    ) == [(1, 0), (1, 1)]
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(input_df, {"a": 0.5})


def test_temperature_weights_use_individual_sizes_of_small_sources(spark):
    sizes = {"large": 400, "medium": 100} | {f"tiny{i}": 5 for i in range(20)}
    assert compute_temperature_weights(make_corpus_df(spark, **sizes), parts=100) == {
        "large": 27,
        "medium": 13,
        SourceSizeKey(5): 60,
    }


def test_small_sources_stay_within_one_block_of_target_share(spark, spread_out):
    sqrt_sizes = {"hot": 20, None: 2} | {f"small{i}": 1 + i % 3 for i in range(30)}
    sources = [
        source for source, sqrt_size in sqrt_sizes.items() for _ in range(sqrt_size**2)
    ]
    docs_df = documents(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )
    stream = sorted(
        mix_sources(
            docs_df, compute_temperature_weights(docs_df, parts=50), 2
        ).collect(),
        key=lambda row: row.position,
    )

    assert [row.position for row in stream] == list(range(len(stream)))
    assert sorted(row.doc_id for row in stream if row.epoch == 0) == list(
        range(len(sources))
    )
    block_counts = Counter()
    total_weight = sum(sqrt_sizes.values())
    for elapsed, (first, second) in enumerate(zip(stream[::2], stream[1::2]), 1):
        assert first.source == second.source
        block_counts[first.source] += 1
        assert all(
            abs(block_counts[source] * total_weight - elapsed * sqrt_size)
            < total_weight
            for source, sqrt_size in sqrt_sizes.items()
        )


def test_job_includes_every_document(spark, sample_dir):
    mixed_df = jobs.source_mix(spark, sample_dir)
    expected = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert (
        collect_sorted_rows(mixed_df.filter("epoch = 0"), "doc_id", "text") == expected
    )
    sizes = Counter(
        source for (source,) in collect_sorted_rows(mixed_df, "source")
    ).values()
    assert max(sizes) - min(sizes) <= 8

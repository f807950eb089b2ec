import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.minhash import SIGNATURE_TYPE, LshBanding
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tallyhouse.llm.stars import star_components
from tallyhouse.session import create_literal_df
from tests.llm.support import (
    documents,
    reference_cluster_ids,
    generate_text,
    read_rows,
    shingle_text,
    replace_random_words,
)
from tests.support import reference_connected_components, sort_rows, collect_sorted_rows


def reference_duplicate_groups(texts, shingle_size, threshold_pct):
    shingle_sets = [shingle_text(text, shingle_size) for text in texts]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(
            reference_cluster_ids(shingle_sets, threshold_pct)
        )
    ]


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    texts = [
        text for _, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    ]
    assert collect_sorted_rows(
        jobs.near_duplicate_groups(spark, sample_dir)
    ) == reference_duplicate_groups(texts, 3, 85)


def test_sparse_cluster_stays_connected_across_blocks(spark, spread_out):
    rng = random.Random(0)
    original = generate_text(0, 120)
    variants = [
        replace_random_words(original, rng.randrange(7), seed) for seed in range(200)
    ]
    derived_variants = [
        replace_random_words(text, 1, -seed) for seed, text in enumerate(variants[:80])
    ]
    chain = [generate_text(1, 120)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 2, seed))
    texts = rng.sample([original, *variants, *derived_variants, *chain], 322)

    groups_df = find_duplicate_groups(
        documents(spark, texts), LshBanding(3, 85), block_texts=16
    )

    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(texts, 3, 85)


def test_find_duplicate_groups_handles_edge_cases(spark):
    words = [f"w{i}" for i in range(102)]
    long_text = generate_text(2, 300_000)
    rows = [
        *[(0, None), (1, ""), (2, " \n\t")],
        *[(3, "Two\twords"), (4, "two  WORDS "), (5, "words two"), (6, "É"), (7, "é")],
        *[(8, " ".join(words)), (9, " ".join(words[:87])), (10, " ".join(words[16:]))],
        *[
            (11, long_text),
            (11, long_text),
            (12, long_text + " end"),
            (13, long_text[:1_000_000]),
        ],
        *[(None, "two words"), (14, "two words"), (14, "another text")],
    ]
    actual = collect_sorted_rows(
        find_duplicate_groups(documents(spark, rows), LshBanding(3, 85)),
        "doc_id",
        "component_id",
        "kept",
    )
    # Document 9 has exactly 85 of the 100 shingles of document 8, and document 10 has 84.
    duplicates = [(4, 3, False), (9, 8, False), (12, 11, False), (14, 3, False)]
    originals = [
        (doc_id, doc_id, True)
        for doc_id in (None, 0, 1, 2, 3, 5, 6, 7, 8, 10, 11, 11, 13, 14)
    ]
    assert actual == sort_rows(duplicates + originals)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3, 200)
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (6, replace_random_words(text, 1, 0)),
        (7, None, None),
        (8, None),
        (None, text),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source") == [
        (None, "web"),
        (5, "a"),
        (7, None),
        (8, "web"),
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    banding = LshBanding(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word + shift}" for word in range(90))
        for pair in range(500)
        for shift in (0, 10)
    ]
    signatures = np.frombuffer(
        b"".join(banding.sketch(pa.array(texts))["signature"].to_pylist()),
        SIGNATURE_TYPE,
    )
    signatures = signatures.reshape(500, 2, banding.bands, banding.rows)
    agreement = signatures[:, 0] == signatures[:, 1]
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.all(axis=2).mean() == pytest.approx(0.8**banding.rows, abs=0.01)
    assert (
        agreement.all(axis=2).any(axis=1).all()
        and agreement.sum(axis=(1, 2)).min() >= banding.min_agreement
    )


def test_star_components_match_reference_for_chains_and_hubs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(300, 800))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(250)
    ]
    edges_df = create_literal_df(
        spark, [*edges, *edges[:9], (7000, 7000), (None, 1)], "a bigint, b bigint"
    )
    assert collect_sorted_rows(star_components(edges_df)) == [
        row[:2] for row in reference_connected_components(edges)
    ]

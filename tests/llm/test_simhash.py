import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import simhash
from tallyhouse.session import create_literal_df
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import sort_rows, collect_sorted_rows

SPARK_SEED = 42


def fingerprint_by_hand(text):
    votes = [0] * 128
    for word in set(
        re.split(
            f"[{re.escape(string.whitespace + string.punctuation)}]",
            (text or "").lower(),
        )
    ):
        high_bits = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED)
        word_hash = high_bits << 64 | xxhash.xxh64_intdigest(
            high_bits.to_bytes(8, "little"), SPARK_SEED
        )
        weight = min(len(word), 12)
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return f"{sum(1 << bit for bit, vote in enumerate(votes) if vote > 0):032x}"


def hamming_distance(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_fingerprints_match_reference_without_python_udfs(spark, capsys):
    texts = [
        None,
        "",
        "?!",
        "One",
        "ab cd",
        "Tied? AB, cd!",
        "x" * 100_000 + " y",
        generate_text(0, 300),
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "another text under one id")]
    fingerprints_df = simhash.compute_fingerprints(documents(spark, rows + rows[:4]))
    assert collect_sorted_rows(fingerprints_df) == sort_rows(
        (doc_id, fingerprint_by_hand(text)) for doc_id, text in rows
    )
    fingerprints_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(0, 400)
    edited_fingerprints = [
        fingerprint_by_hand(replace_random_words(text, num_edits, 0))
        for num_edits in (0, 10, 150, 400)
    ]
    pairs = [
        (fingerprint_by_hand(text), fingerprint) for fingerprint in edited_fingerprints
    ]
    similarities_df = create_literal_df(spark, pairs, "a string, b string").select(
        simhash.hamming_similarity("a", "b")
    )
    actual = [value for (value,) in similarities_df.collect()]
    assert (
        actual
        == [1 - hamming_distance(*pair) / 128 for pair in pairs]
        == sorted(actual, reverse=True)
    )
    assert actual[0] == 1 and actual[1] > 0.85 and actual[3] < 0.6


@pytest.fixture(scope="module")
def values():
    """Generate fingerprints 0 to 8 bits from a few cluster centres, covering both set and clear sign bits."""
    rng = random.Random(0)
    centres = [0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randrange(9)))
        for _ in range(500)
    )
    return [
        f"{rng.choice(centres[:1] * 3 + centres) ^ mask:032x}" for mask in flip_masks
    ]


@pytest.mark.parametrize("radius, key_blocks", [(12, 2), (6, 2), (3, 3), (0, 1)])
def test_finds_each_pair_within_radius_exactly_once(
    spark, spread_out, values, radius, key_blocks
):
    fingerprints_df = create_literal_df(
        spark, enumerate([*values, None]), "doc_id bigint, fingerprint string"
    )
    pairs = [
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(values)), 2)
    ]
    similar_pairs_df = simhash.find_similar_pairs(
        fingerprints_df, simhash.HammingSearch(radius, key_blocks, part_rows=20)
    )
    assert collect_sorted_rows(similar_pairs_df) == [
        pair for pair in pairs if pair[2] <= radius
    ]


def test_near_duplicates_within_twelve_bits_are_neighbours(spark):
    originals = [generate_text(seed, 100) for seed in range(40)]
    texts = [
        *originals,
        *(replace_random_words(text, 2, seed) for seed, text in enumerate(originals)),
    ]
    neighbours_df = simhash.with_neighbours(
        simhash.compute_fingerprints(documents(spark, texts))
    )
    distances = [
        hamming_distance(*map(fingerprint_by_hand, pair))
        for pair in zip(originals, texts[40:])
    ]
    expected = [
        (40 + doc_id, doc_id)
        for doc_id, distance in enumerate(distances)
        if distance <= 12
    ]
    assert 12 in distances
    assert (
        collect_sorted_rows(
            neighbours_df.where("first_near_id < doc_id"), "doc_id", "first_near_id"
        )
        == expected
    )


def test_neighbour_counts_include_exact_duplicates(spark, values):
    fingerprints_df = create_literal_df(
        spark, [*enumerate(values), (-1, None)], "doc_id bigint, fingerprint string"
    )
    neighbour_ids = [
        [other_id for other_id, b in enumerate(values) if hamming_distance(a, b) <= 12]
        for a in values
    ]
    neighbours_df = simhash.with_neighbours(
        fingerprints_df.selectExpr(
            "*", "'replaced' AS n_near", "0 AS first", "0 AS `a.b`"
        )
    )
    expected = [
        (-1, None, None),
        *((doc_id, len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbour_ids)),
    ]
    assert (
        collect_sorted_rows(neighbours_df, "doc_id", "n_near", "first_near_id")
        == expected
    )
    assert (
        simhash.with_neighbours(
            simhash.compute_fingerprints(documents(spark, []))
        ).collect()
        == []
    )

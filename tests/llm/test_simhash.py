"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from changeflow.llm.simhash import drop_near_duplicates, near_duplicates, simhashes
from changeflow.llm.simhash.duplicates import (
    TRIE_SIZE,
    bucket_masks,
    hamming_components,
)
from changeflow.llm.simhash.trie import Tries
from tests.llm import plain
from tests.llm.support import Writer, documents
from tests.support import make_df, collect_sorted_rows


def make_nearby_fingerprints(
    count: int, bits: range = range(64), seed: int = 0
) -> list[int]:
    """Generate unsigned fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(bits, rng.randint(0, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a b c",
        "a b c d",
        "a b c d e",
        "ÉA\xa0b\x0bc\x1cd  E\r\nf g",
    ]
    texts += ["x y " * 400, Writer().prose(90, "cc")]
    actual = collect_sorted_rows(simhashes(documents(spark, texts)))
    assert [value % 2**64 for _, value in actual] == list(map(plain.simhash, texts))


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
def test_trie_join_returns_each_close_pair_once(max_distance):
    fingerprints = sorted(set(make_nearby_fingerprints(700)))
    tries = Tries.of(np.array(fingerprints, np.uint64), np.array([0]))
    actual = [
        sorted(pair) for a, b in tries.close_pairs(max_distance) for pair in zip(a, b)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_close_fingerprints_share_a_bucket_at_any_scale(count):
    masks = bucket_masks(count, 4, TRIE_SIZE)
    rng = random.Random(count)
    for _ in range(2000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(diff_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "trie_size, bits", [(TRIE_SIZE, range(64)), (40, range(20, 45))]
)
def test_components_are_exact_with_and_without_skewed_buckets(spark, trie_size, bits):
    signed = (
        np.array(make_nearby_fingerprints(400, bits), np.uint64).view(np.int64).tolist()
    )
    fingerprints = dict(
        zip(random.Random(1).sample(range(-(2**40), 2**40), 400), signed)
    )
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", list(fingerprints.items())
    )
    actual = collect_sorted_rows(
        hamming_components(fingerprints_df, 4, trie_size), "doc_id", "component_id"
    )
    assert dict(actual) == plain.connected_components(fingerprints, 4)


def test_keeps_one_document_per_near_duplicate_group(spark):
    generator = Writer()
    original = generator.prose(200)
    texts = [
        generator.prose(20),
        original,
        f"{original} more",
        original.upper(),
        None,
        "",
    ]
    corpus = documents(spark, texts + [original] * 200)
    assert collect_sorted_rows(drop_near_duplicates(corpus), "doc_id") == [
        (0,),
        (1,),
        (4,),
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    corpus = documents(spark, [(5, "a"), (5, "a"), (None, "a"), (8, "A")])
    assert collect_sorted_rows(drop_near_duplicates(corpus), "doc_id") == [
        (None,),
        (5,),
    ]
    groups_df = near_duplicates(corpus)
    actual = [
        (row.doc_id, row.component_id) for row in groups_df.orderBy("doc_id").collect()
    ]
    assert actual == [(None, None), (5, 5), (5, 5), (8, 5)]

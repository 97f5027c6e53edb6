"""Tests for multiset hash properties and the document pairing used to measure edit sensitivity."""

import pytest
from pyspark.sql.functions import col, concat_ws

from changeflow.llm.fingerprints import (
    NUM_LANES,
    delete_paragraphs,
    measure_edit_sensitivity,
    fingerprint_documents,
    from_hex,
    insert_paragraphs,
    tanimoto_similarity,
    multiset_hash,
    to_hex,
)
from tests.llm.support import Writer, documents, has_native_plan
from tests.support import make_df, collect_sorted_rows


def test_fingerprint_ignores_paragraph_order_but_not_count_or_case(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\nb\nB", "a b b", None, ""]
    actual = [
        value
        for _, value in collect_sorted_rows(
            fingerprint_documents(documents(spark, texts))
        )
    ]
    assert actual[0] == actual[1] and actual[5] == actual[6] == "0000" * NUM_LANES
    assert len(set(actual)) == 5


def test_stored_fingerprint_supports_incremental_updates(spark):
    rows = [
        ("a\nb", "c\na"),
        ("", "x"),
        ("wraps around\n" * 700, "wraps around\n" * 900),
    ]
    old, new = col("old"), col("new")
    combined_hash = multiset_hash(concat_ws("\n", new, old))
    checks_df = make_df(spark, "old string, new string", rows).select(
        (
            insert_paragraphs(from_hex(to_hex(multiset_hash(old))), new)
            == combined_hash
        ).alias("inserts"),
        (delete_paragraphs(combined_hash, new) == multiset_hash(old)).alias("deletes"),
    )
    assert collect_sorted_rows(checks_df) == [(True, True)] * 3


def test_tanimoto_similarity_approximates_paragraph_jaccard(spark):
    def make_lines(start: int) -> str:
        return "\n".join(f"line {n}" for n in range(start, start + 60))

    rows = [(shift, make_lines(0), make_lines(shift)) for shift in (0, 3, 20, 40, 60)]
    similarity = tanimoto_similarity(
        multiset_hash(col("a")), multiset_hash(col("b"))
    ).alias("near")
    actual = dict(
        collect_sorted_rows(
            make_df(spark, "shift int, a string, b string", rows).select(
                "shift", similarity
            )
        )
    )
    assert actual == pytest.approx(
        {shift: (60 - shift) / (60 + shift) for shift in actual}, abs=0.15
    )
    assert actual[0] == 1 > actual[3]


@pytest.mark.parametrize("count", [1, 2, 700])
def test_edit_uses_text_from_previous_doc_id(spark, count):
    generator = Writer()
    ids = sorted(generator.random.sample(range(-(2**61), 2**61), count))
    edge_cases = {8: None, 9: "", 10: "😀"}
    texts = [
        edge_cases.get(n % 11, f"é😀\n{generator.sentence(n % 9)}")
        for n in range(count)
    ]
    edits_df = measure_edit_sensitivity(
        documents(spark, list(zip(ids, texts))).repartition(4)
    )
    expected = []
    for n, text in enumerate(text or "" for text in texts):
        half = len(text) // 2
        expected.append(
            (ids[n], len(text), text[: len(text) - half] + (texts[n - 1] or "")[:half])
        )
    assert collect_sorted_rows(edits_df, "doc_id", "n_chars", "edited") == expected
    assert has_native_plan(edits_df)


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    generator = Writer()
    texts = ["\n".join(generator.sentence() for _ in range(30)) for _ in range(20)]
    edits = measure_edit_sensitivity(documents(spark, texts)).collect()
    assert all(0 <= row.near_next < row.near_edited < 1 for row in edits)
    assert all(row.fingerprint != row.edited_fingerprint for row in edits)

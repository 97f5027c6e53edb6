"""Tests for duplicate span removal, using handwritten cases and a reference implementation."""

import re

import pytest
from pyspark.sql.functions import col

from changeflow.llm.repeats import remove_duplicate_spans
from tests.llm.support import Writer, index_by_id, documents
from tests.support import collect_sorted_rows


def get_cleaned_texts(spark, rows, **options) -> list[str | None]:
    result_df = remove_duplicate_spans(documents(spark, rows), **options)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def test_line_deduplication_matches_reference_implementation(spark):
    generator = Writer()
    sentences = [generator.sentence(3) for _ in range(150)]
    formatters = (str.upper, str.lower, lambda line: f"  «{line.replace(' ', ',  ')}»")
    rng = generator.random
    lines = [f"{rng.choice(formatters)(rng.choice(sentences))}\n" for _ in range(360)]
    texts = ["".join(lines[start : start + 6]) for start in range(0, 360, 6)]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            key = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += line * (key not in seen)
            seen.add(key)
    assert get_cleaned_texts(spark, texts, unit="line", min_words=1) == expected


def test_removes_duplicate_passage_and_records_offsets(spark):
    generator = Writer()
    passage = generator.prose(6)
    prefix = f"😀 {generator.prose(2, 'cc')} "
    suffix = generator.prose(2)
    texts = [
        f"{generator.prose(1)} {passage}",
        f"{prefix}{passage} {suffix}",
        generator.prose(9),
    ]
    actual = index_by_id(remove_duplicate_spans(documents(spark, texts)))
    assert [actual[n].text for n in range(3)] == [texts[0], prefix + suffix, texts[2]]
    assert [tuple(span) for span in actual[1].removed] == [
        (len(prefix), len(prefix + passage) + 1)
    ]
    assert [actual[n].n_removed_chars for n in range(3)] == [0, len(passage) + 1, 0]


def test_keeps_duplicate_phrases_shorter_than_min_words(spark):
    texts = ["Thank you. Kato mi.", "Shane po. Thank you."]
    assert get_cleaned_texts(spark, texts) == texts
    assert get_cleaned_texts(spark, texts, min_words=2) == [texts[0], "Shane po. "]


def test_removes_short_duplicates_only_on_whole_line_match(spark):
    line = "Kato mi ru. Shane po."
    texts = [
        f"Ne. {line}",
        f"{line}\nb",
        f"c\n{line}\nd",
        f"{line} Toka.",
        "e f g\nh\ne f g\ni",
    ]
    assert get_cleaned_texts(spark, texts) == [
        *texts[:2],
        "c\nd",
        texts[3],
        "e f g\nh\ni",
    ]


def test_removes_very_short_line_with_high_document_frequency(spark):
    bodies = [f"own {n}\n" + "Yes.\n" * (n < 9) for n in range(10)]
    texts = [f"Read more\n{text}" for text in bodies]
    assert get_cleaned_texts(spark, texts) == [texts[0], *bodies[1:]]


def test_removing_end_of_line_preserves_newline(spark):
    assert get_cleaned_texts(spark, ["a b.", "c. a b.\nd"], min_words=1) == [
        "a b.",
        "c. \nd",
    ]


def test_paragraph_deduplication_requires_full_match(spark):
    texts = ["a\nb\n\nc", "a\nx\n \nc\n\na b"]
    assert get_cleaned_texts(spark, texts, unit="paragraph", min_words=1) == [
        texts[0],
        "a\nx\n \n",
    ]


def test_rank_takes_precedence_over_id_and_position_breaks_ties(spark):
    rows = [
        (1, "same\n", None, None),
        (2, "same\n", None, "9"),
        (3, "same\nsame\n", None, "4"),
    ]
    rank = col("source").cast("int")
    assert get_cleaned_texts(spark, rows, min_words=1, rank=rank) == ["", "", "same\n"]


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "a. a."),
        (1, None),
        (2, ""),
        (3, "b."),
        (3, "b."),
        (4, "?!"),
        (5, "a. b."),
    ]
    assert get_cleaned_texts(spark, rows, min_words=1) == [
        "a. a.",
        None,
        "",
        "b.",
        "b.",
        "?!",
        "a. ",
    ]


def test_line_shared_by_all_documents_is_kept_once(spark):
    corpus = documents(
        spark, [f"own {n}\nall rights reserved" for n in range(500)]
    ).repartition(7)
    matching_df = remove_duplicate_spans(corpus, min_words=1).where(
        col("text").contains("rights")
    )
    assert collect_sorted_rows(matching_df, "doc_id") == [(0,)]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="unit"):
        remove_duplicate_spans(documents(spark, []), unit="page")

"""Tests for the queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from changeflow.llm import queries
from tests.llm import plain
from tests.llm.support import DOCUMENT_SCHEMA, Writer, index_by_id
from tests.support import make_arrow_table

ROW_PRESERVING_QUERIES = (
    queries.language_id,
    queries.substring_dedup,
    queries.balanced_shards,
    queries.pseudo_likelihood,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.multiset_fingerprints,
    queries.toxicity_scores,
    queries.main_text,
)
CLASHING_NAMES = """
    score size label toxic draw rank group shard slot fingerprint lanes next key row document block
    blocks epoch weight n_tokens progress held_out host layout count item_id _salt _lane a.b
""".split()


def write_tables(
    data_dir: Path, rows: list[tuple], benchmark_items: list[tuple]
) -> str:
    """Write all four input tables, adding columns that may collide with operators' internal names."""
    labels = [(row[0], [0, 1, None][n % 3]) for n, row in enumerate(rows)]
    tables = {
        "documents": (DOCUMENT_SCHEMA, rows),
        "labels": ("doc_id bigint, toxic int", labels),
        "benchmark": ("item_id bigint, text string", benchmark_items),
        "pages": ("page_id bigint, html string, url string", [row[:3] for row in rows]),
    }
    for name, (schema, table_rows) in tables.items():
        table = make_arrow_table(StructType.fromDDL(schema), table_rows)
        for extra_column in sorted(set(CLASHING_NAMES) - set(table.column_names)):
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    rows = [
        (1, "Kato mi.", "aa", "s"),
        (2, "Berg und.", "bb", "s"),
        (3, Writer().prose(20_000)),
    ]
    rows += [
        rows[0],
        (4, None, "aa", "s"),
        (5, "", None, "t"),
        (None, "no id"),
        (None,),
    ]
    rows += [(-6, "\0😀"), (2**63 - 1, "x" * 50_000)]
    benchmark_items = [(1, None), (None, "ka to"), (2, ""), (2, "")]
    return write_tables(tmp_path_factory.mktemp("awkward"), rows, benchmark_items)


@pytest.fixture(scope="module")
def no_rows_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no_rows"), [], [])


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "query", ROW_PRESERVING_QUERIES, ids=lambda query: query.__name__
)
def test_query_preserves_row_count_on_edge_case_and_empty_input(
    spark, query, awkward_dir, no_rows_dir
):
    edge_case_df = query(spark, awkward_dir)
    empty_df = query(spark, no_rows_dir)
    assert len(edge_case_df.collect()) == 10
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


def test_mixture_handles_edge_case_and_empty_input(spark, awkward_dir, no_rows_dir):
    mixture = queries.temperature_mixture(spark, awkward_dir).collect()
    assert Counter(row.doc_id for row in mixture if row.source) == {1: 8, 2: 4}
    assert queries.temperature_mixture(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_filter_rows_without_modifying_them(spark, awkward_dir, name, stage):
    docs_df = spark.read.parquet(f"{awkward_dir}/documents.parquet")
    filtered_df = stage(spark, docs_df, awkward_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter() < Counter(filtered_df.collect()) <= Counter(docs_df.collect())


def test_pipeline_handles_empty_input(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator = Writer()
    benchmark_text = generator.prose(3)
    rows = [
        (n, generator.prose(4), "aa", "web" if n >= 50 else "books") for n in range(400)
    ]
    texts_to_drop = [
        rows[0][1].upper(),
        "12 34",
        f"{generator.prose(4)} {benchmark_text}",
    ]
    rows += [(1000 + n, text, "aa", "books") for n, text in enumerate(texts_to_drop)]
    manifest = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, [(1, benchmark_text)])
    ).collect()
    output_ids = sorted(row.doc_id for row in manifest)
    assert output_ids[:50] == list(range(50)) and output_ids[-1] < 400
    assert 100 < len(set(output_ids)) == len(output_ids) < 150
    assert {row.shard for row in manifest} == set(range(queries.SHARD_COUNT))


def test_language_id_accuracy_on_held_out_set(spark, sample_dir):
    labels = column(sample_dir, "documents", "lang")
    predictions = index_by_id(queries.language_id(spark, sample_dir))
    held_out_ids = [n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0]
    assert held_out_ids == sorted(n for n in predictions if predictions[n].held_out)
    assert sum(
        predictions[n].lang_pred == labels[n] for n in held_out_ids
    ) >= 0.98 * len(held_out_ids)


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = column(data_dir, "labels", "toxic")
    predictions = index_by_id(queries.toxicity_scores(spark, data_dir))
    confusion_matrix = Counter(
        (labels[n], predictions[n].predicted) for n in labels if predictions[n].held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.04 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalize, column(sample_dir, "benchmark", "text").values()))
    texts = {
        n: normalize(text)
        for n, text in column(sample_dir, "documents", "text").items()
    }
    flagged = index_by_id(
        queries.benchmark_contamination(spark, sample_dir).where("contaminated")
    )
    assert flagged and set(flagged) == {
        n for n in texts if any(item in texts[n] for item in items)
    }


def test_simhash_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    fingerprints = {
        n: plain.simhash(text)
        for n, text in column(data_dir, "documents", "text").items()
    }
    expected = {
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in plain.connected_components(fingerprints, 4).items()
    }
    assert (
        set(map(tuple, queries.simhash_groups(spark, data_dir).collect())) == expected
    )


def test_manifest_balances_shards_and_colocates_duplicates(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    shard_sizes = Counter()
    shards_by_content = defaultdict(set)
    for row in queries.balanced_shards(spark, sample_dir).collect():
        content = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
        shards_by_content[content].add(row.shard)
    assert not texts and sorted(shard_sizes) == list(range(queries.SHARD_COUNT))
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_edited_sha256_matches_edited_text(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    first_row = index_by_id(queries.multiset_fingerprints(spark, sample_dir))[0]
    half = len(texts[0]) // 2
    edited = texts[0][:-half] + texts[max(texts)][:half]
    assert first_row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    actual = {
        row.page_id: row.text for row in queries.main_text(spark, sample_dir).collect()
    }
    assert actual == {
        n: extract_article(page)
        for n, page in column(sample_dir, "pages", "html").items()
    }

"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from changeflow import cli
from changeflow.plans.catalog import QUERIES
from tests.support import envelope, messages, collect_sorted_rows

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text()
DOC_PATHS = [ROOT / "README.md", *sorted(ROOT.glob("docs/*.md"))]


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_every_command_is_documented():
    commands = re.findall(
        r"^    ([a-z-]+)", cli.build_parser().format_help(), re.MULTILINE
    )
    assert commands and [name for name in commands if f"`{name}`" not in README] == []


@pytest.mark.parametrize("page", DOC_PATHS, ids=lambda page: page.name)
def test_link_targets_exist(page):
    targets = re.findall(r"\]\(([^)]+)\)", page.read_text())
    assert [target for target in targets if not (page.parent / target).exists()] == []


def test_readme_example_cleanses_products_table(spark, tmp_path):
    messages_df = messages(
        spark,
        envelope("c", after={"sku": "a", "price": 2, "changed_at": "2025-03-02"}),
        envelope("u", after={"sku": "a", "price": 1, "changed_at": "2025-03-01"}),
        envelope("c", after={"sku": "b", "price": -1}),
        envelope("c", after={"sku": "c", "price": 3}),
        envelope("d", before={"sku": "c"}),
    )
    namespace = {
        "spark": spark,
        "root": str(tmp_path / "shop"),
        "source": str(tmp_path / "topic"),
    }
    messages_df.write.parquet(namespace["source"])
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert collect_sorted_rows(namespace["products"].read(), "sku", "price") == [
        ("a", 2.0)
    ]
    assert collect_sorted_rows(
        namespace["rejected"].read(), "sku", "reject_reason"
    ) == [("b", "Negative price")]

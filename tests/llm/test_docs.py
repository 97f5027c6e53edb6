"""Tests for the code example in docs/corpus.md."""

import re
from pathlib import Path

from tests.llm.support import Writer, documents
from tests.support import make_df, collect_sorted_rows

DOC_PATH = Path(__file__).parents[2] / "docs" / "corpus.md"


def test_example_writes_clean_shards(spark, tmp_path):
    generator = Writer()
    first = generator.prose(5)
    second = generator.prose(5)
    question = generator.prose(2)
    rows = [
        (0, first, "en"),
        (1, first, "en"),
        (2, f"{second} {first}", "en"),
        (3, question, "en"),
    ]
    namespace = {
        "docs": documents(spark, [*rows, (4, generator.prose(5, "cc"), "ru")]),
        "items": make_df(
            spark, "item_id bigint, question string, answer string", [(1, question)]
        ),
    }
    example = re.search(r"```python\n(.*?)```", DOC_PATH.read_text(), re.DOTALL)[1]
    exec(example.replace("/data", str(tmp_path)), namespace)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(shards_df, "doc_id", "text", "shard") == [
        (0, first, 0),
        (2, f"{second} ", 0),
    ]

"""Tests that every deterministic query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from changeflow.plans.catalog import QUERIES
from changeflow.runtime.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, overridden
from tests.support import SQL_CHECKS, assert_same_rows, run_sql


class SqlParityBase:
    """Run all selected queries concurrently, since they are small, then compare each result."""

    session_settings: dict[str, str] = {}
    least_rows = 1

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        def run_query(name):
            return QUERIES[name](spark, str(data_dir)).toArrow()

        tests = [item for item in request.session.items if item.cls is cls]
        query_names = [test.callspec.params["name"] for test in tests]
        with overridden(spark, cls.session_settings), ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_query, name) for name in query_names}

    @pytest.mark.parametrize("name", SQL_CHECKS)
    def test_query(self, results, data_dir, name):
        result = results[name].result()
        assert result.num_rows >= self.least_rows
        assert_same_rows(result, run_sql(data_dir, SQL_CHECKS[name]))


class TestSampleTables(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        return data_root / "sf0.01"


class TestOddTables(SqlParityBase):
    """Check parity using large-table plans, with hot-key splitting and shuffle joins."""

    session_settings = {
        MIN_SLICE_ROWS.key: "1",
        MAX_BROADCAST_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, odd_dir):
        return odd_dir


class TestFlawedSampleTables(SqlParityBase):
    """Check parity on sample tables with injected nulls, duplicate rows and duplicate keys."""

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        if not (data_root / "odd").is_dir():
            pytest.skip("there are no flawed sample tables")
        return data_root / "odd"


class TestEmptyTables(SqlParityBase):
    least_rows = 0

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_dir):
        return empty_dir

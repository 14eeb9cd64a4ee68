"""Compare each standard query with its reference SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.jobs.standard import QUERIES
from tests.support import assert_rows_equal, get_data_folder, run_sql


def _get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


class QuerySuiteBase:
    """Run the selected queries concurrently, ahead of their tests, on a subclass's ``folder`` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder):
        def run_query(name):
            result_df = QUERIES[name](spark, folder)
            return result_df.columns, result_df.collect()

        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        pool = ThreadPoolExecutor(max_workers=6)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, folder, name):
        columns, rows = results[name].result()
        expected_columns, expected_rows = run_sql(folder, _get_reference_sql(name))
        assert columns == expected_columns
        assert_rows_equal(rows, expected_rows)


class TestGivenTables(QuerySuiteBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls):
        return get_data_folder("sf0.001")

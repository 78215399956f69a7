"""Test queries on realistic, edge-case and empty tables, comparing results with their reference SQL."""

import pytest

from jamcast.operators import evaluation, network, relations, skew
from jamcast.plans.catalog import all_queries, sql_definitions
from tests.compare import assert_same_table, run_sql
from tests.overlap import submit_for_selected_tests

QUERIES = all_queries()
SQL_DEFINITIONS = sql_definitions()


def _submit_selected_queries(request, data_dir):
    spark = request.getfixturevalue("spark")
    return submit_for_selected_tests(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


def test_every_sql_definition_has_a_query():
    assert set(SQL_DEFINITIONS) <= set(QUERIES)


class TestRealisticTables:
    @pytest.fixture(scope="class")
    @classmethod
    def sample_results(cls, request, sample_dir):
        yield from _submit_selected_queries(request, sample_dir)

    @pytest.mark.parametrize("name", SQL_DEFINITIONS)
    def test_query_matches_reference_sql(self, name, sample_results, sample_dir):
        expected = run_sql(sample_dir, SQL_DEFINITIONS[name])
        assert expected.num_rows > 0
        assert_same_table(sample_results[name].result(), expected)


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def awkward_results(cls, request, awkward_dir):
        """Run queries with lower thresholds so this small dataset exercises the hot-key and non-broadcast paths."""
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "ROWS_PER_SHARD", 20)
            patch.setattr(relations, "LISTINGS_PER_SHARD", 2)
            patch.setattr(evaluation, "CANDIDATES_PER_SHARD", 5)
            patch.setattr(network, "MAX_BROADCAST_WAVE", 170)
            yield from _submit_selected_queries(request, awkward_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_succeeds_and_matches_reference_sql_if_defined(
        self, name, awkward_results, awkward_dir
    ):
        result = awkward_results[name].result()
        if name in SQL_DEFINITIONS:
            assert result.num_rows > 0
            assert_same_table(result, run_sql(awkward_dir, SQL_DEFINITIONS[name]))


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def empty_results(cls, request, empty_dir):
        yield from _submit_selected_queries(request, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_handles_empty_input(self, name, empty_results):
        assert empty_results[name].result().num_rows == (
            49 if name == "forecast_confusion_matrix" else 0
        )

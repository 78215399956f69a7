from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of tables with nulls, empty and very long texts, duplicate rows and conflicting column names."""
    tables = {name: getattr(corpus, name.upper()) for name in corpus.SCHEMAS}
    return corpus.write_corpus(tmp_path_factory.mktemp("odd_corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty corpus tables."""
    return corpus.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="module")
def result_on(
    request: pytest.FixtureRequest, spark
) -> Iterator[Callable[[str], pa.Table]]:
    """Map a data directory to the module's ``QUERY`` result, precomputed concurrently for the corpus fixtures in use."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_tests = [
        item for item in module_tests if "result_on" in item.fixturenames
    ]
    corpus_fixtures = {
        name for item in dependent_tests for name in item.fixturenames
    } & {"odd_corpus", "empty_corpus"}

    def run_query(data_dir: str) -> pa.Table:
        return request.module.QUERY(spark, data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        futures = {
            data_dir: pool.submit(run_query, data_dir)
            for data_dir in map(request.getfixturevalue, corpus_fixtures)
        }
        yield lambda data_dir: (
            futures[data_dir].result() if data_dir in futures else run_query(data_dir)
        )

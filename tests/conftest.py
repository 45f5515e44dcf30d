from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import EdgeCaseTableGenerator
from tests.support import append_rows, get_sample_data_dir, start_spark, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write each edge-case table as three files so that a key's rows are read by several tasks."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in EdgeCaseTableGenerator(seed=1).all_tables().items():
        for part in range(3):
            append_rows(data_dir, table, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the module's ``run_case`` concurrently for its selected tests that use ``outcome``.

    A job over small tables only uses about one core. Each case gets its own Spark session, a new
    directory and the test's parameters, with ``data`` resolved to the fixture it names.
    """

    def submit_case(item):
        params = dict(item.callspec.params, folder=tmp_path_factory.mktemp("case"))
        if "data" in params:
            params["data"] = request.getfixturevalue(params["data"])
        return pool.submit(
            lambda: request.module.run_case(spark.newSession(), **params)
        )

    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            item: submit_case(item) for item in items if "outcome" in item.fixturenames
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, outcomes):
    """Return a callable that waits for this test's case and returns its result or re-raises."""
    return outcomes[request.node].result


@pytest.fixture
def tables(tmp_path):
    """Return a callable that writes the given input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "data", **rows_by_table)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")

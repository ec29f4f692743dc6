import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from matchcast.queries.catalog import all_queries
from matchcast.session import build_session
from tests.awkward_league import generate_edge_case_league
from tests.support import to_pandas, write_feeds

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_query_cases(item):
    """Return the (query name, league fixture) pairs of a test marked ``query(name, ...)``, or [] if unmarked."""
    marker = item.get_closest_marker("query")
    return (
        [(name, item.callspec.params["league_dir"]) for name in marker.args]
        if marker
        else []
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: bool(get_query_cases(item)))


@pytest.fixture(scope="session", autouse=True)
def checked_plans():
    """Fail if a written, checkpointed or Arrow-collected plan has a cartesian or nested loop join or a row-wise UDF."""

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            assert not [operator for operator in SLOW_OPERATORS if operator in plan]
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                with_plan_check(getattr(DataFrame, name), lambda df: df),
            )
        yield


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, checked_plans):
    """Run marked queries in the background, since one small query leaves most cores idle. Their tests run last."""
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    if cases := dict.fromkeys(
        case for item in request.session.items for case in get_query_cases(item)
    ):
        isolated_session = request.getfixturevalue("spark").newSession()

        def run_query(name, data_dir):
            return to_pandas(all_queries()[name](isolated_session, data_dir))

        futures = {
            (name, league): pool.submit(
                run_query, name, request.getfixturevalue(league)
            )
            for name, league in cases
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, started_queries, league_dir):
    """Return a function that gets the result of any query in the test's marker for the current league."""
    return (
        lambda name: started_queries[name, request.node.callspec.params["league_dir"]]
        .result()
        .copy()
    )


@pytest.fixture
def result(request, result_of):
    """Return the result of the first query in the test's marker."""
    return result_of(get_query_cases(request.node)[0][0])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Deliberately not UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            # The inputs are tiny, so the optimising JIT compiler (C2) would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample league with eight teams and eight seasons."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_league()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def league_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)

"""Shared fixtures for the Spark session, test tables and job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests.samples import make_edge_case_tables, write_tables
from tests.support import MANY_PARTITIONS, JobResult, rows, settings
from tillhouse.plans.registry import run_job
from tillhouse.session import create_session_builder


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="awkward,sf0.001",
        help="the tables to run the jobs on: awkward, empty or folders in TEST_DATA_DIR, separated by commas",
    )
    parser.addoption(
        "--many-partitions",
        action="store_true",
        help="run the jobs on the code paths of large data",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if marker := metafunc.definition.get_closest_marker("job"):
        metafunc.parametrize(
            "tables",
            marker.kwargs.get("tables", metafunc.config.getoption("--tables")).split(
                ","
            ),
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a DST time zone and Turkish casing rules, neither of which should affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    # Thousands of tiny Spark jobs run faster without the JVM's optimizing compiler.
    startup_flags = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    java_options = f"{startup_flags} -Duser.language=tr -Dderby.system.home={base_dir}"
    session = (
        create_session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.buffer.pageSize", "2m")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", java_options)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function mapping a dataset name (``awkward``, ``empty`` or a shared scale factor) to its directory."""

    @cache
    def resolve_dir(tables: str) -> str:
        if tables in ("awkward", "empty"):
            return write_tables(
                tmp_path_factory.mktemp(tables),
                **(make_edge_case_tables() if tables == "awkward" else {}),
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], tables)

    return resolve_dir


@pytest.fixture
def awkward_dir(folder_of: Callable[[str], str]) -> str:
    """Return the directory of small tables with edge-case rows."""
    return folder_of("awkward")


@pytest.fixture
def data_dir(folder_of: Callable[[str], str], tables: str) -> str:
    """Return the job's input directory for a test with the ``job`` marker."""
    return folder_of(tables)


@pytest.fixture
def outcome(
    request: pytest.FixtureRequest,
    job_runs: dict[tuple[str, str], Future[JobResult]],
    tables: str,
) -> JobResult:
    """Return the job's result and output directory for a test with the ``job`` marker."""
    return job_runs[_job_name(request.node), tables].result()


@pytest.fixture(scope="session")
def job_runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    folder_of: Callable[[str], str],
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[tuple[str, str], Future[JobResult]]:
    """Run the jobs needed by the selected tests concurrently, since one small job leaves most cores idle."""

    def run_and_collect(name: str, data_dir: str, output_dir: str) -> JobResult:
        result = run_job(spark, name, data_dir, output_dir)
        return JobResult(rows(result), result.dtypes, output_dir)

    job_tests = (
        item for item in request.session.items if item.get_closest_marker("job")
    )
    required_runs = dict.fromkeys(
        (_job_name(item), item.callspec.params["tables"]) for item in job_tests
    )
    overrides = MANY_PARTITIONS if request.config.getoption("--many-partitions") else {}
    with settings(spark, overrides), ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(
                run_and_collect,
                name,
                folder_of(tables),
                str(tmp_path_factory.mktemp(name)),
            )
            for name, tables in required_runs
        }


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Configure Spark so that small inputs exercise the large-data code paths."""
    with settings(spark, MANY_PARTITIONS):
        yield


def _job_name(item: pytest.Function) -> str:
    """Return the job name from the test's ``job`` marker, falling back to its ``name`` parameter."""
    marker_args = item.get_closest_marker("job").args
    return marker_args[0] if marker_args else item.callspec.params["name"]

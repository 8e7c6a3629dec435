from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests.odd_rows import write_edge_case_tables
from tests.support import LOW_LIMITS_CONF, Inputs, Run, settings
from tickloom.session import CHECKPOINT_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tickloom-tests",
        "local[*]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tight_limits(spark):
    """Lower the limits so that small inputs exercise the code paths for large and skewed data."""
    with settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=[{}, LOW_LIMITS_CONF], ids=["default_limits", "tight_limits"])
def any_limits(spark, request):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def job_runs(
    request, spark, small_dir, odd_dir, tmp_path_factory
) -> dict[tuple, Future]:
    """Run the jobs for all selected tests concurrently, since they spend most of their time waiting on small inputs."""

    def run_job(job, scenario: Inputs, output_dir: str) -> Run:
        session = spark.newSession()
        data_dir = odd_dir if scenario.odd_rows else small_dir
        job_kwargs = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        with settings(session, scenario.limits):
            return Run(
                job,
                job(session, data_dir, **job_kwargs).toArrow(),
                data_dir,
                output_dir,
            )

    # Start the callback server up front: streaming queries start it lazily, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    run_keys = dict.fromkeys(
        test.callspec.params["run"]
        for test in request.session.items
        if "run" in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(run_job, *key, str(tmp_path_factory.mktemp("output")))
            for key in reversed(run_keys)
        }


@pytest.fixture
def run(request, job_runs) -> Run:
    """Return the completed job run requested through :func:`tests.support.runs`."""
    return job_runs[request.param].result()

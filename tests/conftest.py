import os

import pytest
from pyspark.sql import SparkSession

from barcast.plans.forecast import run_forecasts
from barcast.queries import RUN_TIME
from barcast.runtime import SESSION_SETTINGS
from barcast.sinks.outputs import Outputs, RunStatus
from barcast.sources.tables import Inputs
from tests.awkward import write_edge_case_inputs
from tests.quick_jobs import QUICK_JOBS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of short-lived generated classes, so full JIT optimization is not worth the cost.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        # Use a large UTC offset with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir) -> str:
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir) -> str:
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def published(awkward, tmp_path_factory) -> Outputs:
    """Return the outputs of one successful run of all jobs, using a single scan of the feeds."""
    outputs = Outputs(awkward.spark, str(tmp_path_factory.mktemp("published")))
    statuses = run_forecasts(awkward, outputs, RUN_TIME, QUICK_JOBS)
    assert statuses == dict.fromkeys(["v1", "v2", "v3"], RunStatus.PUBLISHED)
    return outputs


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain

import os

import pytest
from hypothesis import Phase, settings

from tests.builders import write_exports
from tests.odd_forum import generate_edge_case_forum
from threadmill.schema import EXPORT_SCHEMAS
from threadmill.session import build_session
from threadmill.sources.database import Database

# Every example runs a Spark job, which is too slow for Hypothesis deadlines and shrinking.
settings.register_profile(
    "spark", deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # By default, the session keeps the plans of 1,000 completed queries in memory.
            "spark.sql.ui.retainedExecutions": "50",
            # The suite's many small jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        }
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("odd"), generate_edge_case_forum())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EXPORT_SCHEMAS, [])
    )


@pytest.fixture
def db(spark):
    return Database.scratch(spark)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")

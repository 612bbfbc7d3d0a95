import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tests.awkward import EDGE_CASE_SETTINGS, generate_edge_case_tables
from tests.comparing import recording_plans
from tests.tables import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    with SparkSession.builder.master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        yield session


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a dataset large enough to evaluate a model or a sketch."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source(request, setting) -> str:
    """Run a test on the sample tables, then on the edge-case tables with ``EDGE_CASE_SETTINGS``."""
    if request.param == "awkward":
        for key, value in EDGE_CASE_SETTINGS.items():
            setting(key, value)
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_source(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new source directory."""
    source_ids = count()
    return lambda **tables: write_source(
        tmp_path / f"source-{next(source_ids)}", **tables
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    with recording_plans() as plans:
        yield plans

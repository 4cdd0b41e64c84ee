from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.comparing import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    # Tests run many short jobs on small data, so favor fast JIT warm-up over peak throughput.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{jvm_options} -Dderby.stream.error.file={derby_log}",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a non-UTC zone to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs for the duration of the test."""
    overridden_keys = []

    def set_configs(configs: dict[str, str]) -> None:
        overridden_keys.extend(configs)
        for key, value in configs.items():
            spark.conf.set(key, value)

    yield set_configs
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(get_sample_data_dir("sf0.001"), data_dir)
    return str(data_dir)

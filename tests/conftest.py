import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from boxspark.operators import distribution, ordering
from boxspark.session import build_session, run_concurrently


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_path(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {size}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def run_jobs(
    spark: SparkSession, medium_tables: str, tmp_path_factory
) -> Callable[..., dict]:
    """Run slow jobs side by side on the sample tables; each gives its result and output folder."""

    def run(job: Callable[..., DataFrame], out: Path) -> tuple[DataFrame, Path]:
        return job(spark, medium_tables, str(out)), out

    def run_all(*jobs: Callable[..., DataFrame]) -> dict:
        runs = [
            partial(run, job, tmp_path_factory.mktemp(job.__name__)) for job in jobs
        ]
        return dict(zip(jobs, run_concurrently(spark, *runs)))

    return run_all


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Make small inputs take the paths of huge ones: slices, split keys and no broadcasts."""
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 1)
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)

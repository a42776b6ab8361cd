"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import pytest

from gavelworks.catalog import discover_jobs
from gavelworks.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import rows, sample_dir, write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    # Results must not depend on the session time zone, so the tests use an unusual one.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.driver.memory": "4g",
    # Reduce JIT compilation and file listing overhead, which dominates hundreds of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Without its native library, Hadoop starts several processes for each local file it writes.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Lower the thresholds so that a few thousand rows get the same query plan as a large table.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    original_settings = {name: spark.conf.get(name) for name in AT_SCALE_SETTINGS}
    for name, value in AT_SCALE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "sample", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def job_rows(spark, tmp_path):
    def run_job(job_name, **tables):
        """Run a job on the given tables and return its sorted rows. Omitted tables are empty."""
        return rows(
            discover_jobs()[job_name](spark, write_tables(tmp_path / "input", **tables))
        )

    return run_job

import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.overlap import alone, fixture_access, pytest_pyfunc_call
from trisketch.operators import subgraphs
from trisketch.plans import components, peeling, skew
from trisketch.session import build_session
from trisketch.sources import tables
from trisketch.stores import commits, inbox

__all__ = ["alone", "fixture_access", "pytest_pyfunc_call"]

# The optimising JIT compiler costs more time than it saves on short queries over small inputs.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "trisketch tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def folders(small_tables, odd_tables) -> dict[str, str]:
    return {"small": small_tables, "odd": odd_tables}


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the shuffle, salting and chunking code paths."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 10)
    monkeypatch.setattr(peeling, "GROUPS_PER_BLOCK", 16)
    monkeypatch.setattr(subgraphs, "SAMPLING_INTERVAL", 2)


@pytest.fixture
def early_compaction(monkeypatch):
    """Compact commits in pairs so that even a short stream triggers compaction."""
    monkeypatch.setattr(commits, "COMPACTION_FANOUT", 2)


@pytest.fixture
def file_by_file(monkeypatch):
    """Stream the standard tables one file per micro-batch."""
    monkeypatch.setattr(tables, "MICRO_BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(inbox, "NOTICES_PER_MERGE", 4)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

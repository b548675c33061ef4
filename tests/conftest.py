"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from lotwash import workspace
from lotwash.operators import components, dictionary, lookup, quantiles
from lotwash.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Use a non-UTC zone with DST, since results must not depend on the time zone.
            "spark.sql.session.timeZone": "Europe/London",
            # shuffle_meter reads every stage of its jobs, so stages must not be evicted.
            "spark.ui.retainedStages": "1000000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the generated tables for each scale factor."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and malformed text."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables and empty mapping files for the next edition."""
    mapping_files = [
        (f"next/{kind}.json", kind, "{}") for kind in ("brands", "models", "parents")
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), mapping_files=mapping_files
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 2)
    monkeypatch.setattr(dictionary, "MAX_HELD_ENTRIES", 3)
    monkeypatch.setattr(quantiles, "MAX_SORTED_ENTRIES", 3)
    monkeypatch.setattr(quantiles, "CELL_CUTS", 8)
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 10)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
            "spark.sql.shuffle.partitions": "3",
        }
    )

"""Fixtures for the corpus operators."""

import pytest

from lotwash import workspace
from lotwash.llm import buckets, chosen_path, crowds, decontamination
from lotwash.operators import components, lookup


@pytest.fixture
def as_if_crowded(monkeypatch, settings):
    """Lower the size thresholds so that a few dozen rows are treated as a large, skewed corpus."""
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 8)
    monkeypatch.setattr(chosen_path, "SMALL_BUCKET", 6)
    monkeypatch.setattr(crowds, "FEW_HOLDERS", 4)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 200)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 5000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})


@pytest.fixture(params=["plain", "crowded"])
def at_any_size(request):
    if request.param == "crowded":
        request.getfixturevalue("as_if_crowded")

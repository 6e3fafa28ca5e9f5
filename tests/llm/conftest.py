"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from roadledger.operators import hints


@pytest.fixture
def unbroadcast(configure, monkeypatch) -> None:
    """Disable broadcast joins so that both sides of every join are shuffled, as they would be at scale."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(hints, "MAX_BROADCAST_ROWS", -1)

"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tallyhouse.llm import components, hot_keys


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_skewed(monkeypatch) -> None:
    """Force the code paths for hot keys and for graphs that span many tasks."""
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)

"""Fixtures for the corpus operator tests."""

import pytest

from tidegate.llm import buckets


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Lower the bucket size and fan-out so a small corpus needs many buckets and several partitioning passes."""
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_BUCKET", 4_000)
    monkeypatch.setattr(buckets, "FAN_OUT", 6)

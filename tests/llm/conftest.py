from __future__ import annotations

import pytest

from shardalign.llm import census, jaccard, mixing, neighbours, shards, substrings
from shardalign.operators import joins


@pytest.fixture
def tiny_limits(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Lower the size limits so small corpora exercise the large-scale code paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 40)
    monkeypatch.setattr(shards, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(census, "RANGE_ENTRIES", 4000)
    monkeypatch.setattr(jaccard, "REGION_WEIGHT", 25_000)
    monkeypatch.setattr(substrings, "VISIT_WORDS", 3000)
    monkeypatch.setattr(mixing, "BUCKET_BITS", 2)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 300)

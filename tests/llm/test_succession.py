"""Successors in a global order against a plain sort."""

import pytest

from postpulse.llm import succession


@pytest.mark.parametrize("keys", [[], [7], [3, -5], [*range(-400, 900, 7), 10**12, -10**12]])
def test_next_row_by_falling_key(spark, monkeypatch, keys):
    monkeypatch.setattr(succession, "RANGE_ROWS", 10)
    rows = spark.createDataFrame([(key, f"text {key}" if key % 2 else None) for key in keys], "id long, text string").repartition(5)
    found = {row["id"]: row["next"]["id"] for row in succession.with_next(rows, "id", ["id", "text"]).collect()}
    ordered = sorted(keys, reverse=True)
    assert found == dict(zip(ordered, ordered[1:] + ordered[:1]))

"""Loads, feature table and reports against independent DuckDB statements."""

from __future__ import annotations

import pytest
from marquee.plans import etl


def test_a_later_copy_does_not_bring_an_earlier_row_back(spark):
    rows = [(1, 7, "studio", "A", None), (2, 7, "studio", "B", None), (3, 7, "studio", "A", None)]
    raw = spark.createDataFrame(rows, "line_no long, entity_id long, entity_type string, name string, image_url string")
    assert [r.name for r in etl.load_entities(raw).collect()] == ["B"]
    assert [r.name for r in etl.raw_companies(raw).collect()] == ["B"]

"""Physical plans: scans read only the columns a job needs, filters reach the
scan, and keyed dedupes aggregate partially before their shuffle."""

from __future__ import annotations

from marquee.jobs import reporting
from marquee.operators.keyed import keep_one_per_key
from marquee.plans import etl
from marquee.sources import raw as rawsrc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned(spark, sf_small):
    plan = _plan(reporting.summary_by_type(spark, sf_small))
    assert "synopsis" not in plan
    assert "ReadSchema" in plan or "FileScan" in plan


def test_filter_is_pushed_to_the_scan(spark, sf_small):
    raw = rawsrc.read_raw(spark, sf_small, rawsrc.COMPANIES)
    plan = _plan(raw.where("anime_id IS NOT NULL AND company_id = 5"))
    assert "PushedFilters: [IsNotNull(anime_id)" in plan or "IsNotNull(anime_id)" in plan


def test_keyed_dedupe_combines_before_the_shuffle(spark, sf_small):
    rows = rawsrc.read_raw(spark, sf_small, rawsrc.ENTITIES)
    df = keep_one_per_key(etl.clean_entities(rows), ["entity_id"], "line_no", "last")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan or "Partial" in plan

"""Stored tables kept current load by load end where a full recomputation ends."""

import os

import pytest

from crosstally.plans import queries as q
from tests.frames import diff


def test_upsert_counts_lines_and_latest_load(spark, sf_small):
    daily = q.dsp_daily_upsert(spark, sf_small).collect()
    lines = q.ingest_dsp_report(spark, sf_small)
    assert sum(r.n_lines for r in daily) == lines.where("creative_id is not null").count()
    latest = lines.agg({"loaded_at": "max"}).collect()[0][0]
    assert max(r.last_loaded_at for r in daily) == latest

"""Streams that report once, on feeds that land in several parts with a restart before each, against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crosstally.config import FEEDS
from crosstally.plans import queries as q
from crosstally.plans.inputs import load_inputs
from crosstally.streaming.closing import DailyGaps, silences, stream_silences
from crosstally.streaming.maintain import run_to_end

WEEK = dt.timedelta(days=7)
CUTS = ["2026-01-01", "2026-07-20", "2026-08-11 07:30:00", "2026-09-02", "2100-01-01"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _land(spark, folder, feed, landing, part):
    raw = spark.read.parquet(os.path.join(folder, f"{FEEDS[feed].table}.parquet"))
    start, stop = (F.lit(c).cast("timestamp_ntz") for c in CUTS[part : part + 2])
    raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < stop)).coalesce(1).write.parquet(f"{landing}/{feed}/part-{part}")


def test_gaps_are_issued_once_and_late_lines_counted(spark, folder, tmp_path):
    inputs = load_inputs(spark, folder)
    issued = {}
    for part in range(len(CUTS) - 1):
        for feed in ("dsp", "ads"):
            _land(spark, folder, feed, tmp_path, part)
        job = DailyGaps(spark, f"{tmp_path}/gaps", inputs.mapping)
        for query in job.streams({f: f"{tmp_path}/{f}/*" for f in ("dsp", "ads")}):
            run_to_end(query)
        rows = {(r.ads_id, r.day, r.feed): r.volume for r in job.issued().collect()}
        assert job.issued().count() == len(rows) and issued.items() <= rows.items()
        issued = rows
    assert issued and not job.still_open().isEmpty()

    expected = {(r.ads_id, r.date): [0.0, 0.0, 0, 0] for r in q.daily_gap_by_ads_placement(spark, folder).collect()}
    placements = {}
    for r in inputs.mapping.where("ads_id IS NOT NULL").select("creative_id", "ads_id").distinct().collect():
        placements.setdefault(r.creative_id, set()).add(r.ads_id)
    for side, (lines, key, volume) in enumerate(((inputs.dsp, "creative_id", "dsp_requested"), (inputs.ads, "ads_id", "ads_imps"))):
        for r in lines.where("date IS NOT NULL").collect():
            for ads in placements.get(r[key], ()) if side == 0 and r[key] else (r[key],):
                if (ads, r.date) in expected:
                    late = r.loaded_at - dt.datetime.combine(r.date, dt.time()) > WEEK
                    expected[ads, r.date][side + 2 * late] += 1 if late else r[volume]
    found = {(r.ads_id, r.date): r for r in job.gaps().collect()}
    assert set(found) == set(expected)
    for key, row in found.items():
        assert [row.dsp_requested, row.ads_imps, row.late_dsp_lines, row.late_ads_lines] == pytest.approx(expected[key])


def test_silences_are_reported_once(spark, folder, tmp_path):
    for part in range(len(CUTS) - 1):
        _land(spark, folder, "ads", tmp_path, part)
        run_to_end(stream_silences(spark, f"{tmp_path}/ads/*", "ads", f"{tmp_path}/silences", f"{tmp_path}/checkpoint"))
    loads = {}
    for r in load_inputs(spark, folder).ads.where("date IS NOT NULL AND ads_id IS NOT NULL").collect():
        loads.setdefault(r.ads_id, []).append(r.loaded_at)
    end = max(max(times) for times in loads.values())
    expected = {}
    for ads, times in loads.items():
        times.sort()
        for n, (a, b) in enumerate(zip(times, [*times[1:], end]), 1):
            if b - a > WEEK:
                expected[ads, a] = n
    rows = silences(spark, f"{tmp_path}/silences", "ads").collect()
    assert len(rows) == len(expected) and {(r.id, r.silent_since): r.n_lines for r in rows} == expected

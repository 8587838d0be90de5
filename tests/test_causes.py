"""Series operators and apportioned volume, against brute force on made-up series and on the tables."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosstally.config import FEEDS
from crosstally.operators import series
from crosstally.operators.series import MIN_LEVEL, cheapest_levels, day_shifts
from crosstally.plans import causes, exports
from crosstally.plans import queries as q
from crosstally.sources.conform import conform_feed
from crosstally.sources.tables import read_table


def _day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def test_a_moved_series_is_found_at_its_shift(spark):
    volume = {1: 5.0, 2: 9.0, 3: 1.0, 5: 7.0, 20: 3.0}
    rows = []
    for k in range(-7, 8):
        rows += [(f"moved {k}", _day(d), v, 0.0) for d, v in volume.items()]
        rows += [(f"moved {k}", _day(d + k), 0.0, 3 * v) for d, v in volume.items()]
    rows += [("apart", _day(0), 1.0, 0.0), ("apart", _day(40), 0.0, 1.0), ("one feed", _day(0), 1.0, 0.0)]
    rows += [("tied", _day(10), 1.0, 0.0), ("tied", _day(8), 0.0, 1.0), ("tied", _day(12), 0.0, 1.0)]
    lines = spark.createDataFrame(rows, "id string, date date, x double, y double")
    days = lines.groupBy("id", "date").agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    found = {r.id: r for r in day_shifts(days, "id", "x", "y").collect()}
    assert set(found) == {"apart", "tied", *(f"moved {k}" for k in range(-7, 8))}
    for k in range(-7, 8):
        assert found[f"moved {k}"].shift_days == k and found[f"moved {k}"].best_similarity == pytest.approx(1)
    assert (found["apart"].shift_days, found["apart"].best_similarity) == (0, 0)
    assert found["tied"].shift_days == -2 and found["tied"].unshifted_similarity == 0


def _all_divisions(values):
    """The cheapest division by trying every one, with its number of cuts and their places."""
    n, cut_cost = len(values), 7 * max(10, np.median(np.abs(np.diff(values))))
    best = None
    for count in range(n // MIN_LEVEL):
        for cuts in itertools.combinations(range(MIN_LEVEL, n - MIN_LEVEL + 1), count):
            ends = (0, *cuts, n)
            if min(b - a for a, b in zip(ends, ends[1:])) < MIN_LEVEL:
                continue
            cost = count * cut_cost + sum(np.abs(values[a:b] - np.median(values[a:b])).sum() for a, b in zip(ends, ends[1:]))
            if best is None or (cost < best[0] - 1e-9):
                best = (cost, cuts)
    return best[1]


def test_levels_match_every_possible_division():
    rng = np.random.default_rng(4)
    for _ in range(60):
        size = int(rng.integers(14, 34))
        values = np.repeat(rng.choice([0.0, 20.0, 60.0], 5), 7)[:size] + rng.choice([0, 3]) * rng.standard_normal(size).round(1)
        assert cheapest_levels(values) == _all_divisions(values)


def test_one_outlier_is_no_new_level():
    for size in (1, 6, 13, 14, 40):
        values = np.full(size, 5.0)
        values[size // 2] = 1e6
        assert cheapest_levels(values) == ()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_apportioned_volume_matches_plain_rounds(spark, folder):
    groups = {(g.group_kind, g.group_key): g for g in q.group_totals(spark, folder).collect()}
    counted = {}
    for s in q.expand_slices(spark, folder).collect():
        counted.setdefault((s.group_kind, s.group_key), set()).update(s.creative_ids)
    volumes, total = {}, 0.0
    for r in q.ingest_dsp_report(spark, folder).groupBy("creative_id").sum("dsp_requested").collect():
        volumes[r[0]], total = r[1], total + r[1]
    holders = {c: [g for g, cs in counted.items() if c in cs] for c in volumes if c}
    shares = {(g, c): volumes[c] / len(gs) for c, gs in holders.items() for g in gs}
    for _ in range(20):
        for key in (0, 1):
            sums = {}
            for pair, share in shares.items():
                if volumes[pair[1]] > 0:
                    sums[pair[key]] = sums.get(pair[key], 0) + share
            goal = volumes if key else {g: t.ads_imps for g, t in groups.items() if t.ads_imps > 0}
            shares = {p: s * goal[p[key]] / sums[p[key]] if p[key] in goal and volumes[p[1]] > 0 else s for p, s in shares.items()}
    found = {(r.group_kind, r.group_key): r for r in causes.apportioned_volume(spark, folder).collect()}
    assert set(found) == {(r.group_kind, r.group_key) for r in q.resolve_groups(spark, folder).collect()} | {(None, None)}
    assert sum(r.apportioned_requested for r in found.values()) == pytest.approx(total)
    for group, row in found.items():
        if group[0]:
            own = [p for p in shares if p[0] == group]
            assert row.counted_requested == pytest.approx(sum(volumes[c] for _, c in own))
            assert row.apportioned_requested == pytest.approx(sum(shares[p] for p in own), rel=1e-6, abs=1e-6)


def test_ids_of_weeks_are_estimated_within_five_percent(spark, folder):
    weeks = {}
    for feed, daily, key in (("dsp", q.dsp_daily, "creative_id"), ("ads", q.ads_daily, "ads_id"), ("rm", q.rm_daily, "rm_id")):
        for r in daily(spark, folder).select("date", key).collect():
            weeks.setdefault((feed, r.date - dt.timedelta(days=r.date.weekday())), set()).add(r[1])
    found = {(r.feed, r.week_start): r for r in causes.distinct_ids_in_period(spark, folder).collect()}
    assert set(found) == set(weeks)
    for (feed, week), ids in weeks.items():
        before, row = weeks.get((feed, week - dt.timedelta(days=7)), set()), found[feed, week]
        exact = len(ids), len(ids & before), len(ids - before), len(before - ids)
        near = 0.05 * len(ids | before)
        assert all(abs(a - b) <= near for a, b in zip((row.active_ids, row.kept_ids, row.new_ids, row.gone_ids), exact))


def test_figures_as_known_at_every_moment(spark, folder):
    raw = read_table(spark, os.path.join(folder, "dsp_exports.parquet"), "dsp_exports")
    deliveries, known = {}, {}
    for r in conform_feed(raw, FEEDS["dsp"], keep=("load_id", "delivered_at")).collect():
        days = deliveries.setdefault(r.delivered_at, {}).setdefault(r.load_id, {})
        if r.date and r.creative_id:
            days[r.date] = days.get(r.date, 0) + r.dsp_requested
    expected, last = {}, {}
    for moment in sorted(deliveries):
        touched = set()
        for load, days in deliveries[moment].items():
            touched |= set(days) | set(known.get(load, {}))
            known[load] = days
        for day in touched:
            values = [days[day] for days in known.values() if day in days]
            expected[day, moment] = (sum(values), len(values), sum(values) - last[day] if day in last else None)
            last[day] = sum(values)
    found = {(r.date, r.known_at): (r.dsp_requested, r.n_exports, r.requested_change) for r in exports.figures_as_known(spark, folder).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_every_similar_pair_is_found(spark, monkeypatch):
    """Made-up series around the least similarity, in several blocks."""
    monkeypatch.setattr(series, "BLOCK_NUMBERS", 1000)
    random = np.random.default_rng(5)
    volumes = random.gamma(2.2, size=(2, 150, 40)).round(3)
    days = [dt.date(2026, 7, 1) + dt.timedelta(n) for n in range(40)]
    sides = [
        spark.createDataFrame([(f"{n}", day, float(v)) for n, row in enumerate(side) for day, v in zip(days, row)], f"{name} string, date date, volume double")
        for side, name in zip(volumes, ("a", "b"))
    ]
    cosine = volumes[0] @ volumes[1].T / np.linalg.norm(volumes[0], axis=1)[:, None] / np.linalg.norm(volumes[1], axis=1)
    least = float(np.quantile(cosine, 0.8))
    found = {(int(r.a), int(r.b)) for r in series.similar_series(*sides, "a", "b", least).collect()}
    assert found == {tuple(pair) for pair in np.argwhere(cosine >= least).tolist()}

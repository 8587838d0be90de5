"""Estimates and comparisons of runs, against plain Python on the tables and on made-up rows."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from crosstally.plans import changes, estimates
from crosstally.plans import queries as q


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_expected_volume_matches_a_line_by_line_count(spark, folder):
    as_of = dt.datetime(2026, 9, 15)
    expected = {}
    for feed, ingest, volume in (
        ("dsp", q.ingest_dsp_report, "dsp_requested"),
        ("ads", q.ingest_ads_report, "ads_imps"),
        ("rm", q.ingest_rm_report, "rm_loaded"),
    ):
        lines = [(r[0], r[1], r[2]) for r in ingest(spark, folder).select("date", "loaded_at", volume).collect() if r[0]]
        start = lambda day: dt.datetime.combine(day, dt.time())
        old = [(loaded - start(day), v) for day, loaded, v in lines if (as_of - start(day)).days >= 45 and loaded < as_of]
        for age in range(1, 45):
            day = as_of.date() - dt.timedelta(days=age)
            known = [v for d, loaded, v in lines if d == day and loaded < as_of]
            if known:
                share = sum(v for delay, v in old if delay < dt.timedelta(days=age)) / sum(v for _, v in old)
                final = sum(v for d, _, v in lines if d == day)
                expected[feed, day] = (sum(known), share, sum(known) / share if share else None, final)
    found = {(r.feed, r.date): tuple(r)[2:] for r in estimates.expected_late_volume(spark, folder).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_no_settled_volume_gives_no_estimate(spark):
    day = dt.date(2026, 9, 10)
    rows = spark.createDataFrame([("dsp", day, 1, 5.0), ("dsp", day, 9, 2.0)], "feed string, date date, delay long, volume double")
    assert [tuple(r) for r in estimates.expected_volume(rows, "2026-09-15").collect()] == [("dsp", day, 5.0, None, None, 7.0)]


def test_rates_are_the_best_of_every_choice_of_columns():
    rng = np.random.default_rng(3)
    for _ in range(200):
        x, y = rng.normal(1, 2, (30, 5)), rng.normal(0, 5, 30)
        found = estimates.non_negative_fit(x.T @ x, x.T @ y)
        best = np.inf
        for size in range(6):
            for chosen in itertools.combinations(range(5), size):
                rates = np.linalg.lstsq(x[:, chosen], y)[0] if chosen else np.zeros(0)
                if (rates >= 0).all():
                    best = min(best, np.sum((y - x[:, chosen] @ rates) ** 2))
        assert (found >= 0).all() and np.sum((y - x @ found) ** 2) == pytest.approx(best)


def test_fixed_shares_of_exchanges_are_found(spark, tmp_path):
    rng = np.random.default_rng(8)
    shares = {"north": 0.9, "south": 0.25, "North": 0.0}
    mapping = [(n, str(n), None, str(n % 4 + 1)) for n in range(8)] + [(8, "0", None, "4")]
    dsp, counted = [], {}
    for n, day, exchange in itertools.product(range(8), range(1, 9), shares):
        requested = int(rng.integers(0, 500)) * 100
        dsp.append((f"2026-07-0{day}", str(n), "name", exchange, str(requested), dt.datetime(2026, 8, 1)))
        for ads in {m[3] for m in mapping if m[1] == str(n)}:
            counted[ads, day] = counted.get((ads, day), 0) + requested * shares[exchange]
    ads = [(dt.date(2026, 7, day), int(ads), "site", round(n), dt.datetime(2026, 8, 1)) for (ads, day), n in counted.items()]
    line = "creative_id string, creative_name string, exchange string, dsp_requested string, loaded_at timestamp_ntz"
    tables = {
        "placement_map": (mapping, "row_no long, creative_id string, rm_id string, ads_id string"),
        "dsp_report": (dsp, f"report_date string, {line}"),
        "ads_report": (ads, "report_date date, ads_id long, site string, ads_imps long, loaded_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.exchange: r.count_rate for r in estimates.exchange_count_rates(spark, str(tmp_path)).collect()} == shares


def test_rates_on_the_tables_match_all_observations(spark, folder):
    observed = {(r.ads_id, r.date): r.ads_imps for r in q.daily_gap_by_ads_placement(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/dsp_report.parquet").select("exchange").distinct().collect()
    names = sorted(r.exchange for r in raw)
    found = {r.exchange: r for r in estimates.exchange_count_rates(spark, folder).collect()}
    inputs = estimates.load_inputs(spark, folder, keep={"dsp": ("exchange",)})
    placements = {}
    for r in inputs.mapping.where("ads_id IS NOT NULL").select("creative_id", "ads_id").distinct().collect():
        placements.setdefault(r.creative_id, set()).add(r.ads_id)
    x = {key: np.zeros(len(names)) for key in observed}
    for r in inputs.dsp.where("date IS NOT NULL AND creative_id IS NOT NULL").collect():
        for ads in placements.get(r.creative_id, ()):
            x[ads, r.date][names.index(r.exchange)] += r.dsp_requested
    matrix, y = np.array([x[k] for k in observed]), np.array([observed[k] for k in observed])
    rates = np.array([found[n].count_rate if n in found else 0.0 for n in names])
    slope = matrix.T @ (y - matrix @ rates) / np.maximum(np.square(matrix).sum(axis=0), 1)
    assert (np.abs(slope[rates > 0]) < 1e-3).all() and (slope[rates == 0] < 1e-3).all()
    assert {n: found[n].dsp_requested for n in found} == pytest.approx({n: s for n, s in zip(names, matrix.sum(axis=0)) if s})


def test_changed_rows_of_the_tables(spark, folder):
    key = lambda r: tuple(r[c] for c in changes.DETAIL_KEY)
    inputs = changes.load_inputs(spark, folder)
    old, new = (
        {key(r): r.asDict() for r in changes.write_run(spark, part, changes.sinks.new_run_folder(spark, "runs")).detail.collect()}
        for part in (inputs.loaded(before="2026-09-01 00:00:00"), inputs)
    )
    near = lambda a, b: a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    expected = {k: ("removed", None) for k in old.keys() - new.keys()} | {k: ("added", None) for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        names = sorted(c for c in old[k] if not near(old[k][c], new[k][c]))
        if names:
            expected[k] = ("changed", names)
    rows = changes.report_run_changes(spark, folder).collect()
    assert len(rows) == len(expected) and {key(r): (r.change, r.changed_columns) for r in rows} == expected

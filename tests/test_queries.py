"""Queries without reference SQL, checked against brute-force versions or their stated laws."""

import math
import os
import tempfile

import numpy as np
import pytest

from crosstally.plans import queries as q
from crosstally.sources.tables import InputError, read_table


def test_id_clusters_match_union_find(spark, sf_mid):
    lines = q.ingest_placement_map(spark, sf_mid).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for line in lines:
        nodes = [f"{k}:{line[c]}" for k, c in (("creative", "creative_id"), ("rm", "rm_id"), ("ads", "ads_id")) if line[c]]
        for n in nodes:
            parent.setdefault(n, n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.node: (r.cluster_id, r.cluster_size) for r in q.mapping_id_clusters(spark, sf_mid).collect()}
    assert got == expected


def test_report_order_is_the_sorted_detail(spark, sf_small):
    rows = q.report_order(spark, sf_small).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    by_position = [r for r in sorted(rows, key=lambda r: r.position)]

    def key(r):
        return (r.group_key, r.group_kind, r.is_total, r.rm_id is not None, r.rm_id or "", r.date is not None, r.date)

    assert by_position == sorted(rows, key=key)


def test_missing_key_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="crosstally-missing-")
    path = os.path.join(folder, "dsp_report.parquet")
    spark.createDataFrame([("2026-07-01", "5")], "report_date string, dsp_requested string").write.parquet(path)
    with pytest.raises(InputError):
        read_table(spark, path, "dsp_report")


def test_quality_record_has_every_check(spark, sf_small):
    checks = {(r.table_name, r.check_name) for r in q.input_quality_report(spark, sf_small).collect()}
    feed_checks = {"lines", "undated", "null_id", "unmapped_id", "repeated", "late"}
    for table in ("dsp_report", "ads_report", "rm_report"):
        assert {(table, c) for c in feed_checks} <= checks
    assert {("placement_map", c) for c in ("lines", "blank_lines", "repeated", "conflicting_creatives")} <= checks


def test_quarantine_plus_conformed_is_everything(spark, sf_small):
    quarantine = q.quarantined_lines(spark, sf_small)
    for feed, table, ingest in (
        ("dsp", "dsp_report", q.ingest_dsp_report),
        ("ads", "ads_report", q.ingest_ads_report),
        ("rm", "rm_report", q.ingest_rm_report),
    ):
        total = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet")).count()
        assert ingest(spark, sf_small).count() + quarantine.where(f"feed = '{feed}'").count() == total

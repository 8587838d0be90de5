"""Splitting volume that several groups count, so that their totals add up to the feed's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.sources import sinks

ROUNDS = 20


def apportion(members: DataFrame, volumes: DataFrame, targets: DataFrame, group: tuple[str, ...], item: str, folder: str) -> DataFrame:
    """Each group's share of the volume of its items: the columns of ``group``, counted, apportioned.

    ``members`` has one row per group and item, ``volumes`` an item's ``volume``, ``targets`` a group's
    ``target`` (NULL or 0 if it has none). Each volume is first split equally. Then groups and items take
    turns in scaling their shares, to the target and to the volume. Volumes of 0 or less stay split equally.

    An item of one group gets its whole volume back in every round. So only shared items go through the
    rounds, beside one sum of the others per group. Every round is written to ``folder``, so that no plan
    holds an earlier one.
    """
    group = list(group)
    shared = members.groupBy(item).agg(F.count(F.lit(1)).alias("groups")).join(volumes, item)
    rows = sinks.written(
        members.join(shared, item).select(*group, item, "groups", "volume", (F.col("volume") / F.col("groups")).alias("share")), f"{folder}/members"
    )
    in_rounds = (F.col("groups") > 1) & (F.col("volume") > 0)
    own = rows.where("groups = 1 AND volume > 0").groupBy(*group).agg(F.sum("share").alias("own"))
    goals = targets.where("target > 0").select(*group, "target").join(own, group, "left").na.fill(0.0, ["own"])
    current = sinks.written(rows.where(in_rounds).join(goals, group, "left"), f"{folder}/round=0")
    for turn in range(1, ROUNDS + 1):
        sums = current.groupBy(*group).agg((F.first("target") / (F.first("own") + F.sum("share"))).alias("scale"))
        scaled = current.join(sums, group).withColumn("share", F.col("share") * F.coalesce("scale", F.lit(1.0))).drop("scale")
        sums = scaled.groupBy(item).agg(F.sum("share").alias("sum"))
        fitted = scaled.join(sums, item).withColumn("share", F.col("share") / F.col("sum") * F.col("volume"))
        current = sinks.written(fitted.select(current.columns), f"{folder}/round={turn}")
    shares = rows.where(~in_rounds).select(*group, "volume", "share").unionByName(current.select(*group, "volume", "share"))
    return shares.groupBy(*group).agg(F.sum("volume").alias("counted"), F.sum("share").alias("apportioned"))

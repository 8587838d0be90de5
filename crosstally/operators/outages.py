"""Silent periods of the feeds, per slice, and which of them overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.config import FEED_NAMES
from crosstally.operators.groups import SLICE_ID


def silent_periods(aligned: DataFrame) -> DataFrame:
    """Every unbroken run of days without a line of a feed: slice, feed, first_day, last_day.

    ``aligned`` has a slice's days with the feeds' line counts. Runs lie between the slice's first and last
    day, and a feed without any line in the slice has none.
    """
    spans = aligned.groupBy(*SLICE_ID).agg(F.min("date").alias("start"), F.max("date").alias("end"))
    present = reduce(
        DataFrame.unionByName,
        [aligned.where(F.col(f"{feed}_lines") > 0).select(*SLICE_ID, F.lit(feed).alias("feed"), "date") for feed in FEED_NAMES],
    )
    same = reduce(lambda a, b: a & b, [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in SLICE_ID])
    within = present.alias("p").join(spans.alias("s"), same).select("p.*", "s.start", "s.end")
    in_order = Window.partitionBy(*SLICE_ID, "feed").orderBy("date")
    before = F.coalesce(F.lag("date").over(in_order), F.date_sub("start", 1))
    after = F.when(F.lead("date").over(in_order).isNull(), F.date_add("end", 1))
    gaps = F.array(F.struct(F.col("before").alias("a"), F.col("date").alias("b")), F.struct(F.col("date").alias("a"), F.col("after").alias("b")))
    return (
        within.select(*SLICE_ID, "feed", "date", before.alias("before"), after.alias("after"))
        .select(*SLICE_ID, "feed", F.explode(gaps).alias("gap"))
        .where(F.date_diff("gap.b", "gap.a") > 1)
        .select(*SLICE_ID, "feed", F.date_add("gap.a", 1).alias("first_day"), F.date_sub("gap.b", 1).alias("last_day"))
    )


def overlapping_outages(outages: DataFrame) -> DataFrame:
    """Each outage with every outage of another feed of its slice that shares a day, or alone."""
    one, other = outages.alias("a"), outages.alias("b")
    same = reduce(lambda a, b: a & b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SLICE_ID])
    meet = same & F.expr("a.feed <> b.feed AND a.first_day <= b.last_day AND b.first_day <= a.last_day")
    shared = F.date_diff(F.least("a.last_day", "b.last_day"), F.greatest("a.first_day", "b.first_day")) + 1
    return one.join(other, meet, "left").select(
        "a.*",
        (F.date_diff("a.last_day", "a.first_day") + 1).cast("long").alias("n_days"),
        F.col("b.feed").alias("other_feed"),
        F.col("b.first_day").alias("other_first_day"),
        F.col("b.last_day").alias("other_last_day"),
        F.when(F.col("b.feed").isNotNull(), shared).otherwise(0).cast("long").alias("shared_days"),
    )

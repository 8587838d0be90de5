"""Streams that report a day or a silence once, when it is over, and then forget it.

Both aggregate with a watermark in append mode: a row is written when nothing more can belong to it,
and its state is dropped. Spark's file sink and checkpoint keep rows from being lost or repeated after
a restart. The feeds must land in load order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crosstally.config import FEEDS
from crosstally.functions import discrepancy_pct
from crosstally.operators.audits import DAY_MICROS, delay_micros
from crosstally.sources import sinks
from crosstally.streaming.maintain import read_feed_stream

#: How long both feeds may take to deliver a day before its gap is issued.
WAIT_DAYS = 7
#: An ID is silent when its feed goes on for longer than this without it.
SILENCE_HOURS = 7 * 24

PLACEMENT_FEEDS = ("dsp", "ads")
APART = T.StructType(
    [
        T.StructField("ads_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("is_late", T.BooleanType()),
    ]
)
ISSUED = T.StructType(
    [
        T.StructField("day", T.TimestampType()),
        T.StructField("ads_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
SILENCES = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("last", T.TimestampType()), T.StructField("lines", T.LongType())]
)


def utc_instant(local: Column) -> Column:
    """A time without zone as the instant it is in UTC, so that the session's zone changes no distance."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), local))


def utc_local(instant: Column) -> Column:
    """The time without zone that :func:`utc_instant` was given."""
    seconds = F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _append(rows: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


class DailyGaps:
    """The daily gap of every ad-server placement, issued once both feeds had a week to deliver the day.

    Two queries read the lines. One sums the lines of a day that arrive within the week; a day closes when
    both feeds have delivered days more than a week later. The other notes the lines that don't arrive
    between the day's start and the week's end. Too late ones are only counted. Those loaded before their own
    day belong to it, but may not move the watermark; they are known long before the day is issued.
    """

    def __init__(self, spark: SparkSession, root: str, mapping: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        with_ads = mapping.where("ads_id IS NOT NULL")
        self.bridge = with_ads.where("creative_id IS NOT NULL").select("ads_id", "creative_id").distinct()
        self.placements = with_ads.select("ads_id").distinct()

    def _lines(self, landing: dict[str, str], feed: str) -> DataFrame:
        lines = read_feed_stream(self.spark, landing[feed], FEEDS[feed]).where("date IS NOT NULL")
        joined = lines.join(self.bridge, "creative_id") if feed == "dsp" else lines.join(self.placements, "ads_id", "left_semi")
        delay = delay_micros("date", "loaded_at")
        return joined.select(
            "ads_id",
            "date",
            F.lit(feed).alias("feed"),
            F.col(FEEDS[feed].impressions).alias("volume"),
            F.coalesce(delay > WAIT_DAYS * DAY_MICROS, F.lit(False)).alias("is_late"),
            F.coalesce(delay < 0, F.lit(False)).alias("is_early"),
        )

    def streams(self, landing: dict[str, str]) -> Iterator[StreamingQuery]:
        """Start the two queries one after the other on the feeds' landing folders."""
        dsp, ads = (self._lines(landing, feed) for feed in PLACEMENT_FEEDS)
        apart = dsp.unionByName(ads).where("is_late OR is_early").select(*APART.fieldNames())
        yield _append(apart, f"{self.root}/apart", f"{self.root}/checkpoints/apart", "daily_gaps_apart")
        # The extra hour keeps a day open until a day more than a week later has begun, whatever is loaded at midnight.
        timely = [
            df.where("NOT is_late AND NOT is_early")
            .select(utc_instant(F.col("date").cast("timestamp_ntz")).alias("day"), "ads_id", "feed", "volume")
            .withWatermark("day", f"{WAIT_DAYS * 24 + 1} hours")
            for df in (dsp, ads)
        ]
        sums = timely[0].unionByName(timely[1]).groupBy("day", "ads_id", "feed").agg(F.sum("volume").alias("volume"))
        yield _append(sums, f"{self.root}/issued", f"{self.root}/checkpoints/issued", "daily_gaps_issued")

    def issued(self) -> DataFrame:
        """The sums of the days that are closed."""
        return sinks.read_table_back(self.spark, f"{self.root}/issued", ISSUED)

    def still_open(self) -> DataFrame:
        """The sums so far of the days that are still open, from the stream's state."""
        state = self.spark.read.format("statestore").load(f"{self.root}/checkpoints/issued")
        return state.select("key.*", "value.*").toDF(*ISSUED.fieldNames())

    def gaps(self) -> DataFrame:
        """Every day's gap, the open ones included, with the lines of each feed that came too late."""
        apart = sinks.read_table_back(self.spark, f"{self.root}/apart", APART)
        timely = self.issued().unionByName(self.still_open()).withColumn("date", utc_local(F.col("day")).cast("date"))
        rows = timely.select("ads_id", "date", "feed", "volume", F.lit(False).alias("is_late")).unionByName(apart)
        volumes = [F.sum(F.when((F.col("feed") == feed) & ~F.col("is_late"), F.col("volume"))) for feed in PLACEMENT_FEEDS]
        late = [F.count_if((F.col("feed") == feed) & F.col("is_late")).alias(f"late_{feed}_lines") for feed in PLACEMENT_FEEDS]
        names = [FEEDS[feed].impressions for feed in PLACEMENT_FEEDS]
        sums = [F.coalesce(volume, F.lit(0.0)).alias(name) for volume, name in zip(volumes, names)]
        summed = rows.groupBy("ads_id", "date").agg(*sums, *late)
        gap = discrepancy_pct(*names).alias("requested_vs_ads_pct")
        return summed.select("ads_id", "date", *names, gap, *[f"late_{feed}_lines" for feed in PLACEMENT_FEEDS])


@contextmanager
def _merged_before_shuffle(spark: SparkSession) -> Iterator[None]:
    """Let streams started inside merge an ID's lines in each input task, so that a hot ID is no hot task."""
    key = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stream_silences(spark: SparkSession, landing: str, feed: str, path: str, checkpoint: str) -> StreamingQuery:
    """Report every ID of ``feed`` that falls silent, at ``path``, as soon as its feed has gone on without it.

    An ID's lines form sessions, which end with a silence. The watermark is the feed's latest load, less the
    millisecond by which a silence must exceed its least length; only IDs that aren't silent have state.
    """
    key = FEEDS[feed].key
    lines = read_feed_stream(spark, landing, FEEDS[feed]).where(F.col("date").isNotNull() & F.col(key).isNotNull())
    timed = lines.select(F.col(key).alias("id"), utc_instant(F.col("loaded_at")).alias("loaded")).withWatermark("loaded", "1 millisecond")
    sessions = timed.groupBy(F.session_window("loaded", f"{SILENCE_HOURS} hours").alias("session"), "id").agg(
        F.max("loaded").alias("last"), F.count(F.lit(1)).alias("lines")
    )
    with _merged_before_shuffle(spark):
        return _append(sessions.select("id", "last", "lines"), path, checkpoint, f"{feed}_silences")


def silences(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The silences reported at ``path``: since when, and how many lines the ID had until then."""
    found = sinks.read_table_back(spark, path, SILENCES)
    so_far = Window.partitionBy("id").orderBy("last")
    return found.select(
        F.lit(feed).alias("feed"), "id", utc_local(F.col("last")).alias("silent_since"), F.sum("lines").over(so_far).alias("n_lines")
    )

"""Estimates that tell real gaps from late data and from exchanges that the ad server counts differently."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import FEEDS
from crosstally.operators import daily as dl
from crosstally.operators.audits import DAY_MICROS, delay_micros, union_all
from crosstally.plans.inputs import load_inputs
from crosstally.sources import sinks

#: Days at least this old count as complete; the volume of younger ones is estimated.
SETTLED_DAYS = 45


def volume_by_delay(lines: DataFrame, volume: str) -> DataFrame:
    """A feed's volume per report day and whole days of delay: date, delay, volume."""
    delay = F.floor(delay_micros("date", "loaded_at") / F.lit(DAY_MICROS)).alias("delay")
    return lines.where("date IS NOT NULL").groupBy("date", delay).agg(F.sum(volume).alias("volume"))


def expected_volume(volumes: DataFrame, as_of: str) -> DataFrame:
    """What the days before ``as_of`` will hold once their late lines have arrived.

    ``volumes`` has a row per feed, day and whole days of delay. At the start of the day ``as_of``, a day of
    age a knows its lines with a delay below a. The settled days tell which share of a day's volume that is.
    """
    aged = volumes.withColumn("age", F.date_diff(F.lit(as_of).cast("date"), "date"))
    known = F.col("delay") < F.col("age")
    settled = (
        aged.where((F.col("age") >= SETTLED_DAYS) & known)
        .groupBy("feed", F.least("delay", F.lit(SETTLED_DAYS)).alias("settled_delay"))
        .agg(F.sum("volume").alias("settled_volume"))
    )
    recent = (
        aged.where(F.col("age").between(1, SETTLED_DAYS - 1))
        .groupBy("feed", "date", "age")
        .agg(
            F.sum(F.when(known, F.col("volume"))).alias("known_volume"),
            F.sum("volume").alias("final_volume"),
            F.count_if(known).alias("known_delays"),
        )
        .where("known_delays > 0")
    )
    days = ("feed", "date", "known_volume", "final_volume")
    arrived = F.sum(F.when(F.col("settled_delay") < F.col("age"), F.col("settled_volume")).otherwise(0.0))
    every = F.sum("settled_volume")
    shares = recent.join(settled, "feed", "left").groupBy(*days).agg(F.when(every != 0, arrived / every).alias("completeness"))
    expected = F.when(F.col("completeness") != 0, F.col("known_volume") / F.col("completeness"))
    return shares.select("feed", "date", "known_volume", "completeness", expected.alias("expected_volume"), "final_volume")


def expected_late_volume(spark: SparkSession, tables_dir: str, as_of: str = "2026-09-15") -> DataFrame:
    """Per feed and recent day, the volume known on ``as_of`` and what it should grow to, to tell gaps from late data."""
    inputs = load_inputs(spark, tables_dir)
    parts = [volume_by_delay(inputs.feed(spark, n), s.impressions).withColumn("feed", F.lit(n)) for n, s in FEEDS.items()]
    return expected_volume(sinks.written(union_all(parts), sinks.new_run_folder(spark, "expected_late_volume")), as_of)


def non_negative_fit(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The rates r >= 0 that minimize r'Pr - 2r't, for the column products P and their products t with the target.

    Rates enter one by one, where the error falls fastest. One that the others push below 0 leaves again.
    """
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))
    products, targets = products / np.outer(scale, scale), targets / scale
    rates, used = np.zeros(len(targets)), np.zeros(len(targets), dtype=bool)
    tolerance = 1e-12 * max(1.0, np.abs(targets).max(initial=0.0))
    while True:
        slope = np.where(used, -np.inf, targets - products @ rates)
        if used.all() or slope.max() <= tolerance:
            return rates / scale
        entering = int(slope.argmax())
        used[entering] = True
        while True:
            best = np.zeros_like(rates)
            best[used] = np.linalg.lstsq(products[np.ix_(used, used)], targets[used], rcond=1e-13)[0]
            below = used & (best <= 0)
            if not below.any():
                break
            if below[entering] and rates[entering] == 0:  # only rounding made it look useful
                return rates / scale
            step = np.min(rates[below] / (rates[below] - best[below]))
            rates = np.maximum(rates + step * (best - rates), 0.0)
            used &= rates > 1e-15
            rates[~used] = 0.0
        rates = best


def column_products(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """The matrix of sums of x_i * x_j over ``rows``; the last column is the target.

    A row has ``parts``, an array of (name, x), and ``target``. Every task sums its rows' products, so the
    size of what travels depends on the number of columns alone.
    """
    place = {name: i for i, name in enumerate(columns)}
    width = len(columns) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            values = np.zeros((len(batch), width))
            values[:, -1] = batch["target"]
            for i, parts in enumerate(batch["parts"]):
                for part in parts:
                    values[i, place[part["name"]]] = part["x"]
            total += values.T @ values
        yield pd.DataFrame({"cell": np.arange(width * width), "total": total.ravel()})

    cells = rows.select("parts", "target").mapInPandas(products, "cell long, total double")
    summed = {r.cell: r.total for r in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect()}
    return np.array([summed.get(i, 0.0) for i in range(width * width)]).reshape(width, width)


def exchange_count_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, the share of its requested impressions that the ad server counts, by least squares.

    Every day of an ad-server placement is one observation: its impressions should be the sum of what its
    creatives requested on each exchange, times the exchange's rate. Gathers one number per pair of exchanges.
    """
    inputs = load_inputs(spark, tables_dir, feeds=("dsp_report", "ads_report"), keep={"dsp": ("exchange",)})
    bridge = inputs.mapping.where("ads_id IS NOT NULL AND creative_id IS NOT NULL").select("ads_id", "creative_id").distinct()
    requested = dl.feed_daily(inputs.feed(spark, "dsp"), FEEDS["dsp"], by=("exchange",)).join(bridge, "creative_id")
    requested = requested.groupBy("ads_id", "date", "exchange").agg(F.sum("dsp_requested").alias("x")).where("x != 0")
    requested = sinks.written(requested, sinks.new_run_folder(spark, "exchange_count_rates"))
    totals = requested.groupBy("exchange").agg(F.sum("x").alias("x")).collect()
    parts = requested.groupBy("ads_id", "date").agg(F.collect_list(F.struct(F.col("exchange").alias("name"), "x")).alias("parts"))
    counted = dl.ads_daily(inputs.feed(spark, "ads")).select("ads_id", "date", F.col("ads_imps").alias("target"))
    observed = parts.join(counted, ["ads_id", "date"], "left").na.fill(0.0, ["target"])
    products = column_products(observed, [r.exchange for r in totals])
    rates = non_negative_fit(products[:-1, :-1], products[:-1, -1])
    schema = T.StructType(
        [T.StructField("exchange", T.StringType()), T.StructField("dsp_requested", T.DoubleType()), T.StructField("count_rate", T.DoubleType())]
    )
    return spark.createDataFrame([(r.exchange, r.x, round(float(rate), 4)) for r, rate in zip(totals, rates)], schema)

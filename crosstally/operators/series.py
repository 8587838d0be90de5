"""Comparing daily series: shifted days, matching volumes and lasting changes of level.

A series is the rows of one ID, one per day; days without a row count as 0. Days are joined by
equality, so a long history costs no more per day than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.sources.sinks import new_run_folder, written

#: Days by which one feed can lag behind the other, either way.
MAX_SHIFT = 7
#: Similarities this close count as equal.
SAME = 1e-9

#: Numbers in a block of series, and pairs in a batch of results.
BLOCK_NUMBERS = 200_000
BATCH_PAIRS = 100_000

#: Gaps that a level lasts at least, and the least change of the gap that is worth a cut.
MIN_LEVEL = 7
MIN_CHANGE = 10.0


def _square_root_of_product(a: Column, b: Column) -> Column:
    return F.sqrt(a) * F.sqrt(b)


def day_shifts(days: DataFrame, by: str, x: str, y: str, max_shift: int = MAX_SHIFT) -> DataFrame:
    """By how many days ``y`` follows ``x``: the shift with the greatest cosine, per ``by``.

    ``days`` has a ``date``. Of equal cosines the shift nearest 0 wins, then the negative one. Series
    that are 0 throughout are left out.
    """
    squares = days.groupBy(by).agg(F.sum(F.col(x) * F.col(x)).alias("xx"), F.sum(F.col(y) * F.col(y)).alias("yy"))
    shifts = range(-max_shift, max_shift + 1)
    moved = days.where(F.col(y) != 0).select(by, F.explode(F.array(*map(F.lit, shifts))).alias("shift"), "date", F.col(y).alias("_y"))
    moved = moved.select(by, "shift", F.date_sub("date", F.col("shift")).alias("date"), "_y")
    products = (
        days.where(F.col(x) != 0).select(by, "date", F.col(x).alias("_x")).join(moved, [by, "date"])
        .groupBy(by).agg(*[F.coalesce(F.sum(F.when(F.col("shift") == k, F.col("_x") * F.col("_y"))), F.lit(0.0)).alias(f"at_{k}") for k in shifts])
    )
    cosine = lambda k: F.coalesce(f"at_{k}", F.lit(0.0)) / _square_root_of_product(F.col("xx"), F.col("yy"))
    found = F.array(*[F.struct(F.lit(abs(k)).alias("days"), F.lit(k).alias("shift"), cosine(k).alias("cosine")) for k in shifts])
    best = F.array_min(F.filter("found", lambda s: s["cosine"] >= F.array_max("found.cosine") - SAME))
    return (
        squares.where("xx > 0 AND yy > 0").join(products, by, "left").select(by, found.alias("found")).withColumn("best", best)
        .select(
            by,
            F.col("best.shift").alias("shift_days"),
            F.col("best.cosine").alias("best_similarity"),
            F.col("found")[max_shift]["cosine"].alias("unshifted_similarity"),
        )
    )


def _series_blocks(series: DataFrame, by: str, days: DataFrame, n_days: int) -> tuple[DataFrame, int]:
    """The series as matrices with a column per day, written once: (ids, volumes); and about how many there are."""
    spark = series.sparkSession
    n_blocks = 1 + series.select(by).distinct().count() * n_days // BLOCK_NUMBERS

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        row, ids = pd.factorize(rows["id"])
        volumes = np.zeros((len(ids), n_days))
        volumes[row, rows["day"]] = rows["volume"]
        return pd.DataFrame({"ids": [list(ids)], "volumes": [volumes.tobytes()]})

    numbered = series.join(days, "date").select(F.col(by).alias("id"), "day", "volume")
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    packed = numbered.groupBy(block).applyInPandas(pack, "ids array<string>, volumes binary")
    return written(packed, new_run_folder(spark, "series_blocks")), n_blocks


def similar_series(left: DataFrame, right: DataFrame, left_id: str, right_id: str, min_similarity: float) -> DataFrame:
    """Pairs of series with a cosine of at least ``min_similarity``, and on how many days both aren't 0.

    Both sides have their ID, ``date`` and ``volume``; ``min_similarity`` is above 0. All pairs are compared, a
    block of series with another at a time. Only similar pairs leave a task, so the number of comparisons
    costs time, but neither memory nor disk.
    """
    nonzero = [side.where(f"volume != 0 AND {name} IS NOT NULL").select(name, "date", "volume") for side, name in ((left, left_id), (right, right_id))]
    dates = nonzero[0].select("date").unionByName(nonzero[1].select("date")).where("date IS NOT NULL").distinct().collect()
    days = left.sparkSession.createDataFrame([(r.date, n) for n, r in enumerate(dates)], "date date, day int")
    (xs, _), (ys, n_blocks) = (_series_blocks(side, name, days, len(dates)) for side, name in zip(nonzero, (left_id, right_id)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                x, y = (np.frombuffer(batch[c][k].as_buffer()).reshape(-1, len(dates)) for c in ("x", "y"))
                cosine = x @ y.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(y, axis=1)
                shared = (x != 0).astype(np.float32) @ (y != 0).astype(np.float32).T
                found = np.argwhere(cosine >= min_similarity)
                for start in range(0, len(found), BATCH_PAIRS):
                    i, j = found[start : start + BATCH_PAIRS].T
                    ids = batch["x_ids"][k].values.take(pa.array(i)), batch["y_ids"][k].values.take(pa.array(j))
                    columns = [*ids, pa.array(cosine[i, j]), pa.array(shared[i, j].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, [left_id, right_id, "similarity", "shared_days"])

    pairs = xs.toDF("x_ids", "x").crossJoin(ys.toDF("y_ids", "y").repartition(n_blocks))
    return pairs.mapInArrow(compare, f"{left_id} string, {right_id} string, similarity double, shared_days long")


def cheapest_levels(values: np.ndarray) -> tuple[int, ...]:
    """The places at which ``values`` move to a new level.

    A stretch costs its absolute differences from its median, and each cut ``MIN_LEVEL`` times a change
    that is neither small nor usual. Of equally cheap divisions the one with fewest cuts, then the earliest, counts.
    """
    n = len(values)
    if n < 2 * MIN_LEVEL:
        return ()
    cut_cost = MIN_LEVEL * max(MIN_CHANGE, float(np.median(np.abs(np.diff(values)))))
    cost = np.full((n + 1, n + 1), np.inf)  # of the stretch from one place to another
    for size in range(MIN_LEVEL, n + 1):
        stretches = np.sort(np.lib.stride_tricks.sliding_window_view(values, size), axis=1)
        starts = np.arange(n - size + 1)
        cost[starts, starts + size] = stretches[:, (size + 1) // 2 :].sum(axis=1) - stretches[:, : size // 2].sum(axis=1)
    total, cuts = cost[0].copy(), [()] * (n + 1)
    for end in range(2 * MIN_LEVEL, n + 1):
        with_cut = total[:end] + cost[:end, end] + cut_cost
        least = min(total[end], with_cut.min())
        ways = [(len(cuts[i]) + 1, (*cuts[i], i)) for i in np.flatnonzero(with_cut <= least + SAME).tolist()]
        if total[end] <= least + SAME:
            ways.append((0, ()))
        total[end], cuts[end] = least, min(ways)[1]
    return cuts[n]


def level_shifts(days: DataFrame, by: tuple[str, ...], value: str) -> DataFrame:
    """The days on which ``value`` moved to a lasting new level, with the medians before and after.

    ``days`` has one row per ``by`` and ``date``; rows without a value are left out. A group holds one
    number per day, so its history fits in a task.
    """

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        values = rows[value].to_numpy()
        cuts = cheapest_levels(values)
        levels = [float(np.median(part)) for part in np.split(values, cuts)]
        found = rows.loc[list(cuts), [*by, "date"]]
        return found.assign(level_before=levels[:-1], level_after=levels[1:]).rename(columns={"date": "shift_date"})

    series = days.where(F.col(value).isNotNull()).select(*by, "date", value)
    names = ", ".join(f"{c} string" for c in by)
    return series.groupBy(*by).applyInPandas(find, f"{names}, shift_date date, level_before double, level_after double")

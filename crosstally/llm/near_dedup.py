"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

1. *Signature.* A document's five-word runs are its elements. Repeats raise an element's weight only
   slightly, so that documents whose sets of runs are alike agree even if one repeats a run often.
   Each element arrives again and again as a Poisson process with its weight as the rate, every
   arrival hits a random register, and a register keeps the element that hits it first. An element
   stops once its next arrival is later than all registers' first ones. Two documents agree in a
   register with their probability Jaccard similarity.
2. *Bands.* Documents that agree in all registers of a band are candidates. In a small bucket all are
   paired; a larger one is put in an order in which documents that agree in the next band stand side by
   side, each meets its neighbours there, and the first of each such run the bucket's first document.
   That links most of a large group with few pairs.
3. *Verification.* A pair is linked if the Jaccard similarity of its sets of runs is high enough.
4. *The rest of large buckets.* Where the links leave a large bucket in several groups, every document
   is compared with those of the other groups, each pair of blocks in a task of its own that returns
   only the links that join groups. Pairs within a group are left out, as they can't change it. So the
   groups are those that comparing all pairs of every bucket gives.

Documents with the same runs are one class and are compared once. Classes are told apart by the number of
one of their rows, so that a document's ID may come with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.shared import blocks, through_shared_folder
from crosstally.operators.clusters import connected_components

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
#: What an element's weight of 1 gains with the logarithm of its count: at 1,000 repeats it is 1.7.
REPEAT_WEIGHT = 0.1
#: At 0.8, a pair misses all bands once in 14,000 times.
BANDS = 24
BAND_REGISTERS = 5
#: Documents of a bucket in which all are paired at once, and neighbours that each one first meets in a larger one.
SMALL_BUCKET = 12
NEIGHBOURS = 3
#: Documents of a bucket that are put in order together.
PART_ROWS = 5_000
BLOCK_BYTES = 2_000_000
#: Documents of a block, of which a task compares two; their runs take about ``BLOCK_BYTES`` at most.
BLOCK_ROWS = 2_000

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += _U(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_runs(texts: list[str | None], length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``length`` words; a shorter text is one run of all its words.

    Words are parted by ASCII white space, and A-Z count as a-z.
    """
    parts = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    spans = np.diff(np.r_[starts, len(raw)])
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    powers = np.multiply.accumulate(np.r_[_U(1), np.full(int(place.max()), _STEP)])
    letters = np.where(inside, _LOWER[raw] + _U(1), _U(0))[starts[0] :]
    words = _mixed(np.add.reduceat(letters * powers[place], starts - starts[0]))
    rows = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
    counts = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(counts) - counts
    last = first + counts
    runs = np.maximum(counts - length + 1, counts > 0)
    row = np.repeat(np.arange(len(texts)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[row]
    total = np.zeros(len(row), dtype=np.uint64)
    for k in range(length):
        there = at + k < last[row]
        total = total * _STEP + np.where(there, words[np.minimum(at + k, len(words) - 1)], _U(k))
    return row, _mixed(total)


def prob_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """The element that hits each register first, for each of ``n_rows`` weighted sets."""
    earliest = np.full(n_rows * registers, np.inf)
    holder = np.zeros(n_rows * registers, dtype=np.uint64)
    time, arrivals = np.zeros(len(row)), 0
    while len(row):
        ahead = 1 if arrivals < 3 else 16  # few elements are left after the first arrivals
        turns = (np.arange(arrivals, arrivals + ahead, dtype=np.uint64) + _U(1)) * _STEP
        draws = _mixed(element[:, None] + turns)
        waits = -np.log((draws >> _U(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        slots = (row[:, None] * registers + (_mixed(draws + _STEP) % _U(registers)).astype(np.int64)).ravel()
        times, source = times.ravel(), np.repeat(np.arange(len(row)), ahead)
        sooner = np.flatnonzero(times < earliest[slots])
        sooner = sooner[np.argsort(-times[sooner], kind="stable")]  # the last written is the earliest
        earliest[slots[sooner]] = times[sooner]
        holder[slots[sooner]] = element[source[sooner]]
        time, arrivals = times[ahead - 1 :: ahead], arrivals + ahead
        open_ = time < earliest.reshape(n_rows, registers).max(axis=1)[row]
        row, element, weight, time = row[open_], element[open_], weight[open_], time[open_]
    return holder.reshape(n_rows, registers)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document with words: doc_id, the hash of its weighted runs, its bands, and its runs' hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            row, run = word_runs(block["text"].to_pylist())
            if not len(row):
                continue
            order = np.lexsort((run, row))
            row, run = row[order], run[order]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (run[1:] != run[:-1])])
            count = np.diff(np.r_[new, len(row)]).astype(np.uint64)
            row, run = row[new], run[new]
            full, row = np.unique(row, return_inverse=True)
            first = np.searchsorted(row, np.arange(len(full)))
            weight = 1 + REPEAT_WEIGHT * np.log(count)
            hit = prob_minhash(row, run, weight, len(full), BANDS * BAND_REGISTERS).reshape(-1, BAND_REGISTERS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), len(full))
            for k in range(BAND_REGISTERS):
                band = _mixed(band * _STEP + hit[:, k])
            content = np.add.reduceat(_mixed(run + count * _STEP), first)
            more = np.add.reduceat(_mixed(run ^ (count * _U(0xD6E8FEB86659FD93))), first)
            short = (run >> _U(32)).astype("<u4").tobytes()
            cuts = (np.r_[first, len(run)] * 4).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"].take(pa.array(full)),
                    pa.array(content.view(np.int64)),
                    pa.array(more.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(band) + 1, BANDS, dtype=np.int32), pa.array(band.view(np.int64))),
                    pa.array([short[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ],
                ["doc_id", "content", "more", "bands", "runs"],
            )

    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return known.mapInArrow(sign, "doc_id long, content long, more long, bands array<long>, runs binary")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """The members of every bucket that several classes (node, bands) share, with its size and first class."""
    following = F.element_at("bands", (F.pmod(F.col("band") + 1, F.lit(BANDS)) + 1).cast("int"))
    members = classes.select("node", "bands", F.posexplode("bands").alias("band", "key")).select("key", "node", following.alias("next"))
    buckets = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("hub")).where("size > 1")
    return members.join(buckets, "key")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (u, v) of the members of shared buckets to verify first, each once."""
    shared = members.withColumn("part", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / PART_ROWS)))
    in_order = Window.partitionBy("key", "part").orderBy("next", F.xxhash64("node"))
    neighbours = F.slice(F.reverse("before"), 1, NEIGHBOURS)
    met = (
        F.when(F.col("size") <= SMALL_BUCKET, F.col("before"))
        .when(F.col("next") == F.col("next_before"), neighbours)  # connected with the first document through them
        .otherwise(F.concat(neighbours, F.array("hub")))
    )
    paired = shared.select(
        "*",
        F.collect_list("node").over(in_order.rowsBetween(1 - SMALL_BUCKET, -1)).alias("before"),
        F.lag("next").over(in_order).alias("next_before"),
    ).select("node", F.explode(met).alias("other"))
    pairs = paired.where(F.col("node") != F.col("other"))
    return pairs.select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v")).distinct()


def _similar(batches: Iterator[pa.RecordBatch], min_similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = []
        for a, b in zip(batch["u_runs"], batch["v_runs"]):
            a, b = (np.frombuffer(x.as_buffer(), dtype="<u4") for x in (a, b))
            common = len(np.intersect1d(a, b))
            close.append(common >= min_similarity * (len(a) + len(b) - common))
        yield batch.select(["u", "v"]).filter(pa.array(close, pa.bool_()))


def join_blocks(rows: pd.DataFrame, min_similarity: float) -> pd.DataFrame:
    """Links (u, v) that join the groups of one bucket's pair of blocks."""
    rows = rows.sort_values(["block", "node"], ignore_index=True)
    names, group = np.unique(rows["cluster_id"].to_numpy(), return_inverse=True)
    runs = [np.frombuffer(x, dtype="<u4") for x in rows["runs"]]
    sizes, runs = np.array([len(x) for x in runs]), [np.unique(x) for x in runs]
    start = np.r_[0, np.cumsum([len(x) for x in runs])]
    different, run = np.unique(np.concatenate(runs), return_inverse=True)
    held = np.zeros(len(different), dtype=np.int32)
    n, second = len(rows), int((rows["block"] == rows["first"]).sum())
    links = []
    # Of two documents in different groups, one at least is outside the largest group.
    for i in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
        a, b = (0, n) if second == n else (second, n) if i < second else (0, second)
        if (group[a:b] == group[i]).all():
            continue
        own = run[start[i] : start[i + 1]]
        held[own] = 1
        common = np.add.reduceat(held[run[start[a] : start[b]]], start[a:b] - start[a])
        held[own] = 0
        near = common >= min_similarity * (sizes[i] + sizes[a:b] - common)
        for other in set(group[a:b][near].tolist()) - {int(group[i])}:
            links.append((names[group[i]], names[other]))
            group[group == other] = group[i]
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def missing_links(members: DataFrame, groups: DataFrame, runs: DataFrame, min_similarity: float) -> DataFrame:
    """Links (u, v) between the ``groups`` (node, cluster_id) that large buckets still hold apart."""
    grouped = members.where(F.col("size") > SMALL_BUCKET).select("key", "node").join(groups, "node")
    size = runs.select("node", F.octet_length("runs").alias("bytes"))
    apart = grouped.groupBy("key").agg(F.min("cluster_id").alias("least"), F.max("cluster_id").alias("most")).where("least < most").select("key")
    open_ = through_shared_folder(grouped.join(apart, "key").join(size, "node"), "near_dedup/apart")
    parts = open_.groupBy("key").agg(F.ceil(F.greatest(F.sum("bytes") / BLOCK_BYTES, F.count(F.lit(1)) / BLOCK_ROWS)).alias("parts"))
    blocks_ = (
        open_.join(parts, "key")
        .join(runs, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "node", "cluster_id", "runs")
    )
    return blocks_.groupBy("key", "first", "second").applyInPandas(lambda rows: join_blocks(rows, min_similarity), "u long, v long")


def group_near_copies(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The near-duplicate group of every document: doc_id, class_id, group_id, kept.

    Documents with the same five-word runs share ``class_id``, and those that links of at least
    ``min_similarity`` connect share ``group_id``; each is the smallest ``doc_id`` of its members,
    and the document with that ID is ``kept``. NULL texts and texts without words are like no other
    and are kept. Rows that repeat a ``doc_id`` count as one document, which all their texts connect.
    Rows without a ``doc_id`` come back alone.
    """
    content = ["content", "more"]
    signed = through_shared_folder(signatures(docs).withColumn("row", F.monotonically_increasing_id()), "near_dedup/signatures")
    classes = through_shared_folder(
        signed.groupBy(*content).agg(F.min("row").alias("node"), F.first("bands").alias("bands")), "near_dedup/classes"
    )
    members = through_shared_folder(shared_buckets(classes), "near_dedup/buckets")
    pairs = through_shared_folder(candidate_pairs(members), "near_dedup/pairs")
    # Written first, so that Spark knows its size when it picks the join: the runs of all documents only move if it is large.
    compared = through_shared_folder(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "near_dedup/compared")
    runs = through_shared_folder(signed.select(F.col("row").alias("node"), "runs").join(compared, "node"), "near_dedup/runs")
    of = lambda side: runs.select(F.col("node").alias(side), F.col("runs").alias(f"{side}_runs"))
    links = (
        pairs.join(of("u"), "u").join(of("v"), "v").select("u", "v", "u_runs", "v_runs").mapInArrow(lambda b: _similar(b, min_similarity), "u long, v long")
    )
    near = through_shared_folder(connected_components(compared, links), "near_dedup/groups")

    named = signed.select("doc_id", *content).join(classes.select(*content, "node"), content).join(near, "node", "left")
    texts = through_shared_folder(named.select("doc_id", "node", F.coalesce("cluster_id", "node").alias("near")), "near_dedup/texts")
    several = texts.groupBy("doc_id").agg(F.min("near").alias("v"), F.max("near").alias("u")).where("v < u").select("doc_id", "v")
    same_document = texts.join(several, "doc_id").where("near != v").select(F.col("near").alias("u"), "v")
    edges = through_shared_folder(missing_links(members, near, runs, min_similarity).unionByName(same_document), "near_dedup/joined")
    joined = connected_components(edges.select(F.explode(F.array("u", "v")).alias("node")), edges)
    grouped = texts.join(joined.select(F.col("node").alias("near"), "cluster_id"), "near", "left").select(
        "doc_id", "node", F.coalesce("cluster_id", "near").alias("group")
    )
    least = lambda of: grouped.groupBy(of).agg(F.min("doc_id").alias(f"{of}_id"))
    of_document = (
        grouped.join(least("node"), "node")
        .join(least("group"), "group")
        .groupBy("doc_id")
        .agg(F.min("node_id").alias("class_id"), F.min("group_id").alias("group_id"))
    )
    found = docs.select(F.col("doc_id").cast("long")).join(of_document, "doc_id", "left")
    return found.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("group_id", "doc_id"), F.lit(True)).alias("kept"),
    )

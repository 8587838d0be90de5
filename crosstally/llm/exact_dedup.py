"""Exact deduplication over an extendible-hash index kept in shared files.

The index maps the 64-bit hash of a text (white space deleted) to the chain of
different texts with that hash. It is built in three steps:

1. *Directory.* Buckets are the leading bits of the hash. A bucket with more
   text than ``capacity`` is split by its next bit, doubling the directory
   there, until it fits. What splitting can't divide, such as one text that makes
   up a third of the corpus, is dealt in shares of that size to several owners.
2. *Owner tasks.* Every bucket, or share of one, goes to one task, which compares
   the bytes of equal hashes, so texts whose hashes collide stay apart.
3. *Files.* The owners' entries are chained by hash, the same text of several
   shares by its digest, and written in bucket order to the shared folder, so each
   file holds a range of hashes.

Documents then follow the directory to the bucket and share that hold their hash, and
take the chain entry of their own digest. Only hashes and digests travel in that step,
not texts, and a very common text is looked up in as many places as it has shares.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.shared import through_shared_folder, without_blanks

#: Characters of text that one owner task compares.
BUCKET_CAPACITY = 8_000_000
#: Buckets are at most ``2**MAX_DEPTH`` before overfull ones are split, and larger corpora are dealt in more shares,
#: so the directory has 2**18 slots at most (about 6 MB) and can be sent to every task.
MAX_DEPTH = 14
#: How often a bucket can be split beyond the depth at which buckets fit on average.
EXTRA_DEPTH = 4
#: What a row costs besides its text, in characters.
ROW_SIZE = 64
_ID_SPAN = Decimal(2**64)
_LAST_ID = Decimal(2**63 - 1)


def _preference(n_points: Column, doc_id: Column) -> Column:
    """One number that is largest for the most code points, then the smallest ``doc_id``.

    A number, unlike a struct, lets Spark aggregate in its hash map without sorting texts.
    """
    later = F.lit(_LAST_ID) - F.coalesce(doc_id.cast("decimal(20,0)"), F.lit(_LAST_ID))
    return (n_points.cast("decimal(12,0)") * F.lit(_ID_SPAN) + later).cast("decimal(38,0)")


def _preferred_id(preference: Column) -> Column:
    return (F.lit(_LAST_ID) - preference % F.lit(_ID_SPAN)).cast("long")


def _leading_bits(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(hashed: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The bucket of every slot (leading ``depth`` bits of ``key``) with its number of shares, and that depth.

    Starts at the depth where buckets fit on average and splits overfull buckets bit by bit. ``hashed`` has a
    ``key`` and ``size`` per document; only sums per slot are gathered.
    """
    total = hashed.agg(F.sum("size")).first()[0] or 0
    base = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, total) / capacity))))
    depth = base + EXTRA_DEPTH
    slots = hashed.groupBy(_leading_bits(F.col("key"), depth).alias("slot")).agg(F.sum("size").alias("size"))
    bucket = F.col("slot")
    for shallower in range(depth - 1, base - 1, -1):
        prefix = F.shiftrightunsigned(F.col("slot"), depth - shallower)
        fits = F.sum("size").over(Window.partitionBy(prefix)) <= capacity
        bucket = F.when(fits, F.shiftleft(prefix, depth - shallower)).otherwise(bucket)
    shares = F.ceil(F.sum("size").over(Window.partitionBy("bucket")) / capacity)
    return slots.select("slot", "size", bucket.alias("bucket")).select("slot", "bucket", shares.alias("shares")), depth


def _placed(rows: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """``rows`` with the bucket and share that the directory gives their ``key``."""
    placed = rows.withColumn("slot", _leading_bits(F.col("key"), depth)).join(F.broadcast(slots), "slot")
    return placed.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")))


def build_index(texts: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """The index: bucket, share, key, chain of (digest, keep_id, group_size); each share of a bucket has all its keys.

    ``texts`` has doc_id, key, content and preference.
    """
    owned = (
        _placed(texts, slots, depth)
        .repartition("bucket", "share")
        .groupBy("bucket", "share", "shares", "key", "content")
        .agg(F.max("preference").alias("preference"), F.count(F.lit(1)).alias("n_rows"))
        .select("bucket", "shares", "key", F.sha2("content", 256).alias("digest"), "preference", "n_rows")
    )
    chains = (
        owned.repartition("bucket", "key")
        .groupBy("bucket", "shares", "key", "digest")
        .agg(_preferred_id(F.max("preference")).alias("keep_id"), F.sum("n_rows").alias("group_size"))
        .groupBy("bucket", "shares", "key")
        .agg(F.array_sort(F.collect_list(F.struct("digest", "keep_id", "group_size"))).alias("chain"))
    )
    every_share = chains.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "key", "chain")
    ordered = every_share.repartitionByRange("bucket", "share", "key").sortWithinPartitions("bucket", "share", "key")
    return through_shared_folder(ordered, "exact_dedup/index")


def mark_exact_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY, key_bits: int = 64) -> DataFrame:
    """Every row of ``docs`` with the copy of its text that stays.

    Texts are equal when they are identical after deleting ASCII white space; NULL
    counts as empty. Of equal texts the one with the most code points stays, then the
    smallest ``doc_id`` (NULL comes last). Rows that repeat a ``doc_id`` count one by one
    in ``group_size`` and share ``kept``. An empty table gives an empty result.
    ``key_bits`` shortens the hash, for tests of colliding texts.
    """
    text = without_blanks(F.col("text"))
    texts = docs.select(
        "doc_id",
        F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits).alias("key"),
        text.alias("content"),
        _preference(F.char_length(F.coalesce("text", F.lit(""))), F.col("doc_id")).alias("preference"),
    )
    size = (F.char_length("content") + ROW_SIZE).alias("size")
    hashed = through_shared_folder(texts.select("doc_id", "key", F.sha2("content", 256).alias("text_sha256"), size), "exact_dedup/hashes")
    slots, depth = directory(hashed, capacity)
    slots = through_shared_folder(slots, "exact_dedup/directory")
    index = build_index(texts, slots, depth)
    found = _placed(hashed, slots, depth).join(index, ["bucket", "share", "key"]).withColumn(
        "entry", F.filter("chain", lambda e: e["digest"] == F.col("text_sha256"))[0]
    )
    keep_id = F.when(F.col("entry.keep_id") != int(_LAST_ID), F.col("entry.keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.col("entry.group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )

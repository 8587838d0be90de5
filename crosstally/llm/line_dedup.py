"""Removing lines that many documents share, with a sharded minimal perfect hash.

1. Each document gives the 128-bit hashes of its different lines, and Spark counts
   the documents of every hash.
2. The hashes of repeated lines are dealt into shards. A minimal perfect hash numbers
   a shard's lines without gaps, and by these numbers compact arrays hold each line's
   fingerprint, document count and the document that keeps it.
3. The documents' hashes travel to their shard and probe its arrays; they are neither
   sorted by line nor joined with a table of lines. What comes back to a document are
   the hashes of the lines it loses.

A line that a third of all documents hold stays harmless: its count is summed before
the shuffle, and a shard that gets many probes has as many copies as these need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.llm.shared import BLANKS, blocks, through_shared_folder

#: Lines with fewer code points, blanks at both ends aside, always stay.
MIN_POINTS = 20
#: Documents that must hold a line before it is dropped.
MIN_DOCS = 3
#: Repeated lines of one shard, about 24 bytes each.
SHARD_LINES = 20_000
#: Probes that one copy of a shard takes, or a ``MAX_HOT_SHARDS``-th of all if that is more.
COPY_PROBES = 100_000
#: So no more shards than this have several copies, and their list can be sent to every task.
MAX_HOT_SHARDS = 10_000
BLOCK_BYTES = 8_000_000
#: Stands for a missing ``doc_id``, the smallest of all; pandas would turn a column with NULL into floats.
NO_ID = -(2**63)
_STEP = 0x9E3779B97F4A7C15


def line_key(line: str) -> bytes | None:
    """What equal lines share: blanks at both ends cut off, A-Z in lower case; None if too short."""
    line = line.strip(BLANKS)
    return line.encode().lower() if len(line) >= MIN_POINTS else None  # bytes.lower() changes A-Z only


def line_hash(key: bytes) -> tuple[int, int]:
    """Two signed 64-bit halves of the key's hash: the place in the index, and the fingerprint."""
    digest = xxhash.xxh3_128_digest(key)
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _slots(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    """A place below ``width`` for each key, another one at every level."""
    x = (keys.view(np.uint64) + np.uint64((level + 1) * _STEP % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(width)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash: numbers ``n`` different 64-bit keys from 0 to ``n - 1``.

    Each level has a place for every key that is left. Keys alone in their place are
    numbered by it, the others go on to the next level.
    """

    def __init__(self, widths: list[int], taken: np.ndarray):
        self.widths, self.taken = widths, taken
        self.rank = np.cumsum(taken) - 1
        self.starts = np.r_[0, np.cumsum(widths)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        widths, levels = [], []
        while len(keys):
            slots = _slots(keys, len(widths), width := 2 * len(keys))
            alone = np.bincount(slots, minlength=width) == 1
            widths.append(width)
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(widths, np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that isn't in the set."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, width in enumerate(self.widths):
            at = self.starts[level] + _slots(keys[left], level, width)
            hit = self.taken[at]
            out[left[hit]] = self.rank[at[hit]]
            left = left[~hit]
        return out


def document_lines(docs: DataFrame) -> DataFrame:
    """The hash halves of every document's different lines: place, mark, doc_id."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            owners, found = [], []
            for i, text in enumerate(block["text"].to_pylist()):
                keys = {k for k in map(line_key, text.split("\n")) if k} if text else ()
                found.extend(map(line_hash, keys))
                owners.extend([i] * len(keys))
            place, mark = np.array(found, dtype=np.int64).reshape(-1, 2).T
            ids = block["doc_id"].take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(mark), ids], ["place", "mark", "doc_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashes, "place long, mark long, doc_id long")


def build_shards(lines: DataFrame, min_docs: int = MIN_DOCS, shard_lines: int = SHARD_LINES) -> tuple[DataFrame, int]:
    """The arrays of each shard of repeated lines, and the number of shards."""
    repeated = through_shared_folder(
        lines.groupBy("place", "mark")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "line_dedup/repeated",
    )
    n_shards = repeated.count() // shard_lines + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        # Lines whose first halves agree can't share an index; the second of such a pair has its own arrays.
        twin = rows.groupby("place").cumcount()
        out = []
        for _, part in rows.groupby(twin):
            places = part["place"].to_numpy(np.int64)
            index = PerfectHash.of(places)
            order = np.argsort(index.numbers(places))
            arrays = (part["mark"].to_numpy(np.int64), part["keeper"].to_numpy(np.int64), np.minimum(part["n_docs"], 2**32 - 1).astype(np.uint32).to_numpy())
            out.append([int(part["shard"].iloc[0]), np.array(index.widths, dtype=np.int64).tobytes(), np.packbits(index.taken).tobytes(), *(a[order].tobytes() for a in arrays)])
        return pd.DataFrame(out, columns=["shard", "widths", "taken", "marks", "keepers", "counts"])

    shards = repeated.withColumn("shard", _shard(n_shards)).groupBy("shard").applyInPandas(
        build, "shard long, widths binary, taken binary, marks binary, keepers binary, counts binary"
    )
    return shards, n_shards


def _shard(n_shards: int) -> Column:
    return F.pmod(F.col("place"), F.lit(n_shards))


def shard_copies(lines: DataFrame, n_shards: int, copy_probes: int = COPY_PROBES) -> DataFrame:
    """The shards that need several copies for their probes, with the number of copies."""
    most = max(copy_probes, lines.count() // MAX_HOT_SHARDS)
    probes = lines.groupBy(_shard(n_shards).alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    return through_shared_folder(probes.where(F.col("n") > most).select("shard", F.ceil(F.col("n") / most).alias("copies")), "line_dedup/copies")


def dropped_lines(lines: DataFrame, shards: DataFrame, n_shards: int) -> DataFrame:
    """The marks of the lines that each document loses, found by probing the shards' arrays."""
    arrays = ["widths", "taken", "marks", "keepers", "counts"]
    hot = F.broadcast(shard_copies(lines, n_shards))
    last = (F.coalesce("copies", F.lit(1)) - 1).cast("int")
    copies = shards.join(hot, "shard", "left").select("shard", F.explode(F.sequence(F.lit(0), last)).alias("copy"), F.struct(*arrays).alias("arrays"))
    probes = lines.withColumn("shard", _shard(n_shards)).join(hot, "shard", "left").select(
        "shard", F.pmod(F.xxhash64("doc_id"), last + 1).cast("int").alias("copy"), "place", "mark", "doc_id"
    )
    routed = (
        copies.unionByName(probes, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
        .select("shard", "copy", "place", "mark", "doc_id", "arrays")
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[tuple]] = {}
        for batch in batches:
            where = np.stack([batch["shard"].to_numpy(), batch["copy"].to_numpy()])
            starts = np.flatnonzero(np.r_[True, (where[:, 1:] != where[:, :-1]).any(axis=0)]) if batch.num_rows else []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part, at = batch.slice(start, end - start), (int(where[0, start]), int(where[1, start]))
                is_index = part["arrays"].is_valid()
                if at not in held:
                    held = {at: []}
                for arrays in part["arrays"].filter(is_index).to_pylist():
                    widths = np.frombuffer(arrays["widths"], dtype=np.int64).tolist()
                    taken = np.unpackbits(np.frombuffer(arrays["taken"], dtype=np.uint8), count=sum(widths)).astype(bool)
                    held[at].append((PerfectHash(widths, taken), *(np.frombuffer(arrays[a], dtype=np.int64) for a in ("marks", "keepers"))))
                part = part.filter(pc.invert(is_index)).select(["place", "mark", "doc_id"])
                place, mark = part["place"].to_numpy(), part["mark"].to_numpy()
                ids = pc.fill_null(part["doc_id"], NO_ID).to_numpy()
                lost = np.zeros(len(part), dtype=bool)
                for index, marks, keepers in held[at]:
                    number = index.numbers(place)
                    lost |= (number >= 0) & (marks[number] == mark) & (keepers[number] != ids)
                if lost.any():
                    yield part.filter(pa.array(lost)).select(["doc_id", "mark"])

    return routed.mapInArrow(probe, "doc_id long, mark long").groupBy("doc_id").agg(F.collect_set("mark").alias("lost"))


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_dropped", T.LongType())]))
def _without_lines(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
    out = []
    for text, marks in zip(texts, lost):
        if marks is None:
            out.append((None, None))
            continue
        gone, lines = set(marks.tolist()), text.split("\n")
        keys = map(line_key, lines)
        stay = [line for line, key in zip(lines, keys) if key is None or line_hash(key)[1] not in gone]
        out.append(("\n".join(stay), len(lines) - len(stay)))
    return pd.DataFrame(out, columns=["text", "n_dropped"])


def without_shared_lines(
    docs: DataFrame, keep_columns: list[str], min_docs: int = MIN_DOCS, shard_lines: int = SHARD_LINES
) -> DataFrame:
    """The named columns of ``docs``, the text without lines that ``min_docs`` documents share, and ``n_dropped``.

    Such lines stay only in the largest ``doc_id`` that holds them. Lines are equal when
    they are after cutting off ASCII white space at both ends and lower-casing A-Z; lines
    of fewer than 20 code points stay. A document loses all lines of such a key. The text
    of a document that loses nothing is unchanged, NULL included; one that loses all its
    lines becomes empty. Every row counts as a document; rows that share the largest
    ``doc_id`` all keep the line, and a NULL ``doc_id`` counts as the smallest.
    """
    lines = through_shared_folder(document_lines(docs), "line_dedup/lines")
    lost = dropped_lines(lines, *build_shards(lines, min_docs, shard_lines))
    loses = F.col("e.lost").isNotNull()
    after = _without_lines(F.when(loses, F.col("d.text")), F.col("e.lost"))
    joined = docs.alias("d").join(lost.alias("e"), F.col("d.doc_id").eqNullSafe(F.col("e.doc_id")), "left")
    return joined.select(*(F.col(f"d.`{c}`") for c in keep_columns), F.struct(F.col("d.text"), loses.alias("loses"), after.alias("after")).alias("_t")).select(
        *(F.col(f"`{c}`") for c in keep_columns),
        F.when(F.col("_t.loses"), F.col("_t.after.text")).otherwise(F.col("_t.text")).alias("text"),
        F.when(F.col("_t.loses"), F.col("_t.after.n_dropped")).otherwise(0).alias("n_dropped"),
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the texts of :func:`without_shared_lines`; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    out = without_shared_lines(docs, others, min_docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return out.select(docs.columns)

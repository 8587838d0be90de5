"""Reading corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.sources.sinks import new_run_folder

#: ASCII white space, the only characters these operators treat as blank.
BLANKS = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def through_shared_folder(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.

    Cuts the lineage: what is read later survives the loss of any executor and
    isn't computed again.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_blanks(text: Column) -> Column:
    """``text`` with every ASCII white-space character deleted; NULL counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds ``size`` bytes at most, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch[column]
        if texts.buffers()[1] is None:
            yield batch
            continue
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(ends, int(ends[start]) + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end

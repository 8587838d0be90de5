"""The small hand-worked reconciliation case, as raw text tables.

All IDs and counts below are made up for the tests.

The feeds use a ``date`` column as their first column, as a spreadsheet export
would; every field is text and an empty field is NULL.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import types as T

from crosstally.sources.tables import RawTable

MAPPING = """row_no,creative_id,rm_id,ads_id
1,"1,001",r1,900
2," 1002 ",r1,900
3,1003,r2,900
4,1004,,900
5,1005,,901
6,1006,r3,
7,1007,,
8,1008,,902
9,1008,,903
"""

DSP = """date,creative_id,dsp_requested,dsp_shown,dsp_clicks,dsp_raw_clicks,dsp_wins
2025-10-01 08:00:00,1001,60,50,3,4,70
2025-10-01 20:00:00,"1,001",40,40,2,2,40
2025-10-01 00:00:00,1002,100,90,5,6,110
2025-10-02 00:00:00,1003,120,100,4,5,130
2025-10-04 00:00:00,1003,0,0,0,0,0
2025-10-01 00:00:00,1004,999,999,9,9,999
2025-10-01 00:00:00,1005,800,junk,0,0,800
2025-10-01 00:00:00,1006,50,45,2,2,55
2025-10-03 00:00:00,1007,10,9,1,1,12
2025-10-01 00:00:00,7777,5,5,5,5,5
Total,1001,5000,5000,50,50,5000
"""

ADS = """date,ads_id,ads_imps,ads_invalid_imps,ads_clicks,ads_invalid_clicks
2025-10-01,900,180,10,8,1
2025-10-02,900,110,0,5,1
2025-10-01,901,799,0,2,0
"""

RM = """date,rm_id,rm_requested,rm_loaded,rm_rendered,rm_clicks
2025-10-01,r1,195,190,185,9
2025-10-02,r2,118,115,110,4
2025-10-01,r3,50,40,40,1
"""


def text_table(spark, name: str, text: str, extra_rows: list[list[str]] = (), drop: tuple[str, ...] = ()) -> RawTable:
    rows = list(csv.reader(io.StringIO(text)))
    header, body = rows[0], rows[1:] + [list(r) for r in extra_rows]
    keep = [i for i, h in enumerate(header) if h not in drop]
    header = [header[i] for i in keep]
    body = [[(r[i] if r[i] != "" else None) for i in keep] for r in body]
    schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    df = spark.createDataFrame(body, schema)
    if "row_no" in header:
        df = df.withColumn("row_no", df["row_no"].cast("bigint"))
    return RawTable(name, df, frozenset(header))

"""Training text from preferred and rejected conversations.

A chosen and a rejected conversation mostly begin alike. The longest common prefix of their
turns is rendered once as the prompt; the turns after it are the two completions. In a
completion only what the assistant says is learned: ``targets`` marks these stretches and
leaves the other roles' turns and the markers before each turn masked.

Turns are compared and rendered one by one, and put together in pieces of ``PIECE_TURNS``
turns, so no task gathers a conversation of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that a piece of text spans. Most conversations fit in the first piece.
PIECE_TURNS = 64
OPENING, CLOSING = "<|", "|>"
END_OF_TURN = "<|end|>\n"


def _safe(text: Column) -> Column:
    """``text`` with a blank put into what would read as a marker; NULL counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPENING), F.lit("< |"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and masked completions of each pair: pair_id, part, piece, text, targets.

    Both tables have pair_id, turn, role and text. ``part`` is prompt, chosen or rejected, and
    pieces are joined in order. ``targets`` are the stretches (start, end exclusive, in code points
    of the piece) to learn; a prompt has none. A part without turns has no row, so equal
    conversations give only a prompt, and a pair in one table only gives that completion.
    Turns are ordered by number, those without one come last, and rows that repeat a turn's number
    count as one turn, ordered by role and text. NULL roles are rendered as ``unknown``. Rows without
    a pair_id form one pair.
    """
    columns = lambda df, side: df.select("pair_id", F.col("turn").cast("long"), F.lower(F.coalesce("role", F.lit("unknown"))).alias("role"), "text", F.lit(side).alias("side"))
    turns = columns(chosen, "chosen").unionByName(columns(rejected, "rejected")).withColumn("turn", F.coalesce("turn", F.lit(2**63 - 1)))
    content = F.xxhash64("role", F.coalesce("text", F.lit(""))).cast("decimal(20,0)")
    of = lambda side: F.sum(F.when(F.col("side") == side, content))
    parting = (
        turns.groupBy("pair_id", "turn")
        .agg(of("chosen").alias("chosen"), of("rejected").alias("rejected"))
        .groupBy("pair_id")
        .agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parting"))
    )
    is_prompt = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    head = F.concat(F.lit(OPENING), _safe(F.col("role")), F.lit(CLOSING + "\n"))
    body = F.concat(_safe(F.col("text")), F.lit(END_OF_TURN))
    rendered = (
        turns.alias("t")
        .join(parting.alias("p"), F.col("t.pair_id").eqNullSafe(F.col("p.pair_id")))
        .where(~is_prompt | (F.col("side") == "chosen"))
        .select(
            "t.pair_id",
            F.when(is_prompt, "prompt").otherwise(F.col("side")).alias("part"),
            F.floor(F.col("turn") / PIECE_TURNS).alias("piece"),
            F.struct("turn", "role", head.alias("head"), body.alias("body"), (~is_prompt & (F.col("role") == "assistant")).alias("learned")).alias("line"),
        )
        .groupBy("pair_id", "part", "piece")
        .agg(F.array_sort(F.collect_list("line")).alias("lines"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("targets"))

    def add(done: Column, line: Column) -> Column:
        begin = done["at"] + F.char_length(line["head"])
        end = begin + F.char_length(line["body"])
        target = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(line["learned"], F.concat(done["targets"], target)).otherwise(done["targets"]).alias("targets"))

    return rendered.select(
        "pair_id",
        "part",
        "piece",
        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"])), "").alias("text"),
        F.aggregate("lines", start, add)["targets"].alias("targets"),
    )

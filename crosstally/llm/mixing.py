"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source whose target exceeds its
size gives whole copies of all its documents first; the rest of its target is
sampled. For that, each document gets a chance of inclusion that grows with its
size, since short texts are more often fragments, and draws a random number from
its ID. Documents are taken in the order of their random odds divided by their
inclusion odds until the source's remaining words are used up (Rosen's Pareto order
sampling, with the sample size counted in words). The gap that whole documents
leave is closed by the one unused document whose size comes nearest to it.

No source is ranked in one task: ranks are cut into ranges, a source's ranges are
summed, and only the range in which its sample ends is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.shared import BLANKS, through_shared_folder

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
MIX_SHARE = 1.5
#: No source, and no document, is taken more often than this.
MAX_COPIES = 2
#: Documents that a range of ranks holds on average.
RANGE_ROWS = 5_000
#: Chances of inclusion stay this far from 0 and 1.
CERTAIN = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.size(F.array_remove(F.split(spaced, " ", -1), "")).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Words to take from each source, from a table of (source, source_size, n_docs).

    Targets share ``share`` of all words by weight. A target stops at ``max_copies``
    times its source's size, and what it can't take goes to the other sources by weight.
    Sources are filled in the order in which rising targets reach their limits, so one
    pass over the list of sources finds all targets. The list has a row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_copies))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = (
        listed.withColumns({"limit": limit, "full_at": limit / F.col("weight")})
        .withColumn("level", level)
        .withColumn("is_full", F.col("full_at") <= F.col("level"))
        .withColumn("rest_level", F.max(F.when(~F.col("is_full"), F.col("level"))).over(everything))
    )
    target = F.when(F.col("is_full"), F.col("limit")).otherwise(F.col("weight") * F.col("rest_level"))
    return filled.select("source", "source_size", "n_docs", F.least(target, F.col("limit")).alias("target"))


def take_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document: ``taken``, of ``size``, in ``copies``.

    Documents are taken whole, so ``taken`` is a multiple of ``size``. NULL sources
    form a source of their own, NULL texts have no words and are never taken. Draws
    depend on ``doc_id``, ``source`` and ``seed`` alone, so a rerun takes the same documents; rows
    that repeat a ``doc_id`` share its draw. An empty table gives an empty result.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source")), 11)
    sized = through_shared_folder(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            ((draw.cast("double") + 0.5) / F.lit(2.0**53)).alias("draw"),
        ),
        "mixing/sizes",
    )
    ranked = _ranked(sized, weights, share, max_copies)
    sampled = ranked.where("inclusion > 0 AND size > 0")
    ends = _sample_ends(sampled)
    placed = ranked.alias("d").join(ends.alias("e"), _same("source"), "left").select("d.*", "end_range", "last_rank", "gap")
    in_sample = (F.col("inclusion") > 0) & (
        (F.col("range") < F.col("end_range")) | ((F.col("range") == F.col("end_range")) & (F.col("rank") <= F.col("last_rank")))
    )
    placed = placed.withColumn("in_sample", F.coalesce(in_sample, F.lit(False)))
    misfit = F.abs(F.col("size") - F.col("gap"))
    closing = (
        placed.where("NOT in_sample AND inclusion > 0 AND size > 0")
        .where(misfit < F.col("gap"))
        .groupBy("source")
        .agg(F.min(F.struct(misfit, "doc_id")).alias("best"))
        .select("source", F.col("best.doc_id").alias("closing_id"))
    )
    copies = F.col("copies") + (F.col("in_sample") | F.coalesce(F.col("doc_id") == F.col("closing_id"), F.lit(False))).cast("long")
    return (
        placed.alias("d")
        .join(closing.alias("e"), _same("source"), "left")
        .select("doc_id", "d.source", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))
    )


def _same(column: str) -> Column:
    return F.col(f"d.{column}").eqNullSafe(F.col(f"e.{column}"))


def _ranked(sized: DataFrame, weights: tuple[float, ...], share: float, max_copies: int) -> DataFrame:
    """Documents with their source's whole copies and remaining words, and their own rank and range."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0).cast("long"))
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    inclusion = F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (
        source_targets(totals, weights, share, max_copies)
        .withColumn("copies", copies)
        .withColumn("rest", rest)
        .withColumn("inclusion", inclusion)
        .withColumn("ranges", F.ceil(F.col("n_docs") / RANGE_ROWS))
    )
    # From 0 to twice the source's share, which a document of average size has.
    own = F.col("inclusion") * 2 * F.col("size") / (F.col("size") + F.col("source_size") / F.col("n_docs"))
    own = F.greatest(F.least(own, F.lit(1 - CERTAIN)), F.lit(CERTAIN))
    odds = lambda chance: chance / (1 - chance)
    sampled = F.col("inclusion") > 0
    # Ranks against the source's own odds are spread over 0 to 1, so equal steps hold similar numbers of documents.
    spread = F.col("rank") * odds(F.col("inclusion"))
    return (
        sized.alias("d")
        .join(plan.alias("e"), _same("source"))
        .select("d.*", "source_size", "n_docs", "target", "copies", "rest", "inclusion", "ranges")
        .withColumn("rank", F.when(sampled, odds(F.col("draw")) / odds(own)))
        .withColumn("range", F.when(sampled, F.least(F.floor(spread / (1 + spread) * F.col("ranges")), F.col("ranges") - 1)))
        .drop("n_docs")
    )


def _sample_ends(sampled: DataFrame) -> DataFrame:
    """Per source: the range and rank at which its sample ends, and the words still missing there."""
    in_order = Window.partitionBy("source").orderBy("range")
    ranges = (
        sampled.groupBy("source", "range", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("words_before", F.sum("words").over(in_order) - F.col("words"))
        .where("words_before <= rest AND rest < words_before + words")
        .select("source", F.col("range").alias("end_range"), "words_before")
    )
    by_rank = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("words") <= F.col("rest")
    return (
        sampled.alias("d")
        .join(ranges.alias("e"), _same("source") & (F.col("range") == F.col("end_range")))
        .select("d.source", "doc_id", "rank", "size", "rest", "end_range", "words_before")
        .withColumn("words", F.col("words_before") + F.sum("size").over(by_rank))
        .groupBy("source", "rest", "end_range", "words_before")
        .agg(F.max(F.when(fits, F.col("rank"))).alias("last_rank"), F.max(F.when(fits, F.col("words"))).alias("words"))
        .select("source", "end_range", "last_rank", (F.col("rest") - F.coalesce("words", "words_before")).alias("gap"))
    )

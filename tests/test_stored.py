"""Stored tables apply each load exactly once, also after a stop between staging and applying."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.sources import sinks
from crosstally.sources.stored import StoredTable, replace_rows

SCHEMA = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType()), T.StructField("day", T.DateType())]
)


def rows(spark, data):
    """Rows made up for the tests: key, value, day."""
    return spark.createDataFrame(data, "k string, v double, day string").withColumn("day", F.col("day").cast("date"))


def current(table):
    return sorted((r.k, r.v, str(r.day)) for r in table.read().collect())


def test_load_applies_once(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="stored-"), SCHEMA, "day")
    first = rows(spark, [("a", 1.0, "2026-07-01"), ("b", 2.0, "2026-07-02")])
    assert table.apply("load-1", lambda cur: first)
    update = rows(spark, [("a", 5.0, "2026-07-01"), ("c", 3.0, "2026-07-01")])
    assert table.apply("load-2", lambda cur: replace_rows(cur, update, ["k", "day"], "day"))
    assert not table.apply("load-2", lambda cur: replace_rows(cur, update, ["k", "day"], "day"))
    assert current(table) == [("a", 5.0, "2026-07-01"), ("b", 2.0, "2026-07-02"), ("c", 3.0, "2026-07-01")]
    assert sorted(table.applied_loads()) == ["load-1", "load-2"]


def test_stop_after_staging_replays_the_staged_content(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="stored-"), SCHEMA, "day")
    table.apply("load-1", lambda cur: rows(spark, [("a", 1.0, "2026-07-01")]))
    # A first attempt at load-2 staged its content and stopped before replacing partitions.
    staged = f"{table.root}/staged/load=load-2/attempt=stopped"
    sinks.write_table(rows(spark, [("a", 7.0, "2026-07-01")]).select(*SCHEMA.fieldNames()), staged)
    table._record("load-2", "staged", staged)

    def must_not_recompute(cur):
        raise AssertionError("a staged load is replayed, not recomputed")

    assert table.apply("load-2", must_not_recompute)
    assert current(table) == [("a", 7.0, "2026-07-01")]
    assert not table.apply("load-2", must_not_recompute)


def test_a_stopped_load_is_finished_before_the_next_one(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="stored-"), SCHEMA, "day")
    table.apply("load 1", lambda cur: rows(spark, [("a", 1.0, "2026-07-01")]))
    staged = f"{table.root}/staged/load=2/attempt=stopped"
    sinks.write_table(rows(spark, [("a", 1.0, "2026-07-01"), ("b", 2.0, "2026-07-01")]).select(*SCHEMA.fieldNames()), staged)
    table._record("load 2", "staged", staged)
    update = rows(spark, [("c", 3.0, "2026-07-01")])
    assert table.apply("load 3 at 00:00:00", lambda cur: replace_rows(cur, update, ["k", "day"], "day"))
    assert not table.apply("load 2", lambda cur: update)
    assert current(table) == [("a", 1.0, "2026-07-01"), ("b", 2.0, "2026-07-01"), ("c", 3.0, "2026-07-01")]


def test_a_partition_gets_few_files_from_many_tasks(spark):
    table = StoredTable(spark, tempfile.mkdtemp(prefix="stored-"), SCHEMA, "day")
    many = rows(spark, [(f"{n}", 1.0, f"2026-07-0{1 + n % 3}") for n in range(60)]).repartition(6)
    packed = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for every staged file
    try:
        table.apply("load-1", lambda cur: many)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", packed)
    assert table.read().select(F.input_file_name()).distinct().count() == 3


def test_few_tasks_list_the_folders_of_a_table(spark, tmp_path):
    path = sinks.write_table(spark.range(150).selectExpr("id", "id AS folder"), f"{tmp_path}/table", ("folder",))
    spark.sparkContext.setJobGroup("listing", "")
    with sinks.folders_listed_together(spark):
        table = sinks.read_table_back(spark, path, spark.range(0).selectExpr("id", "id AS folder").schema)
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [status.getStageInfo(stage).numTasks for stage in stages] == [min(150, spark.sparkContext.defaultParallelism)]
    assert table.where("id = folder").count() == 150

"""Session helpers: shared scratch folders and lineage cutting."""

from martlake.session import checkpoint_root, cut_lineage, scratch_path


def test_scratch_folders_are_unique_and_under_the_shared_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    plan = cut._sc._jvm.PythonSQLUtils.explainString(cut._jdf.queryExecution(), "simple")
    assert "Range" not in plan

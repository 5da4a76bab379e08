"""Labels are joined without a job beforehand, and Spark chooses how by their size."""

from cellscope.operators import labels as lb


def _mapping(spark):
    # Made-up mapping rows; one has NULL labels, one workbook is listed twice.
    rows = [("a.xlsx", "Finance", "Budget"), ("b.xlsx", "Sales", None), ("b.xlsx", "Sales", "Forecast"),
            ("c.xlsx", "Operations", "Planning")]
    return spark.createDataFrame(rows, "WB string, Process string, Purpose string")


def test_join_starts_no_job_and_follows_the_size(spark):
    cells = spark.createDataFrame([("a.xlsx", 3), ("b.xlsx", 5)], "WB string, n bigint")
    spark.sparkContext.setJobGroup("label-join", "building a join")
    joined = lb.attach(cells, lb.labels(_mapping(spark)))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("label-join")
    assert sorted(r["n"] for r in joined.collect()) == [3, 5]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan

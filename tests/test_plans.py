"""The physical plans keep the shape the design relies on."""

from tripmart import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_shuffle(spark, root_small):
    text = plan_text(jobs.keep_latest(spark, root_small))
    assert "WindowGroupLimit" in text

"""Physical plan checks: pushed-down time filters, pruned columns, no unpartitioned windows."""

import re

import pytest

from pulseboard import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def has_unpartitioned_window(plan: str) -> bool:
    """A Window whose nearest exchange below gathers everything into one partition."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1:] if "Exchange" in x), "")
            if "SinglePartition" in below:
                return True
    return False


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_kpis_pushes_time_filter_and_prunes_columns(spark, sf):
    plan = plan_of(jobs.daily_kpis_job(spark, sf))
    assert re.search(r"PushedFilters: \[IsNotNull\(time\), GreaterThanOrEqual\(time,", plan)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"time", "user_id", "post_id", "action"}


@pytest.mark.parametrize(
    "name",
    ["mann_whitney_ctr_test", "ctr_box_stats", "typical_user_day", "retention_by_source", "audience_churn",
     "anomaly_scores", "user_profiles_latest", "drop_diagnosis", "treatment_segment_ctr"],
)
def test_no_unpartitioned_window(spark, sf, name):
    df = getattr(jobs, f"{name}_job")(spark, sf)
    df.write.format("noop").mode("overwrite").save()
    assert not has_unpartitioned_window(plan_of(df))


def test_unpartitioned_window_is_detected(spark):
    # Positive control: an ordered window without partition keys.
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    daily = spark.range(5).withColumn("x", F.sum("id").over(Window.orderBy("id")))
    assert has_unpartitioned_window(plan_of(daily))


@pytest.mark.parametrize(
    "name, feed_reads",
    [("mann_whitney_ctr_test", 0), ("ctr_box_stats", 0), ("active_users", 0), ("demographics", 1),
     ("alert_context", 1), ("audience_churn", 0), ("campaign_quality", 0), ("welch_ctr_test", 0)],
)
def test_events_read_once(spark, sf, name, feed_reads):
    # Reused intermediate results are stored once, so the remaining plan reads the
    # events at most the expected number of times (0 when they were read while storing).
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf))
    assert len(re.findall(r"feed_actions", plan)) <= feed_reads

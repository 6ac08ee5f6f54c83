"""Tests that streaming aggregations scale task count, not task size, with the backlog."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import input_file_name

from cardwatch.plans.catalog import QUERIES
from cardwatch.plans.data_folder import DataFolder
from cardwatch.plans.sql import equivalent_sql
from cardwatch.streaming import intake, summaries
from cardwatch.streaming.runner import GROUPS_PER_TASK_SETTING, StreamJob
from tests.support.builders import make_payment, write_data_folder
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.feeding import feed_in_batches

GROUPS_PER_TASK = 50
# Each card has one payment at a unique location. Duplicates arrive after all the originals.
PAYMENTS = [
    make_payment(seq, card_id=seq % 250, latitude=seq % 250 / 4) for seq in range(500)
]


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(GROUPS_PER_TASK_SETTING, str(GROUPS_PER_TASK))
    yield
    spark.conf.unset(GROUPS_PER_TASK_SETTING)


@pytest.fixture
def backlog_dir(tmp_path, small_tasks):
    return write_data_folder(tmp_path / "backlog", payments=PAYMENTS)


@pytest.mark.parametrize(
    "name",
    [
        "stream_velocity_windows",
        "stream_activity_summary",
        "stream_heat_map",
        "stream_daily_spend",
        "stream_drop_resends",
    ],
)
def test_groups_per_task_stay_within_limit(spark, backlog_dir, name):
    output_df = QUERIES[name](spark, backlog_dir)
    assert_same_rows(output_df, run_duckdb_query(backlog_dir, equivalent_sql(name)))
    task_row_counts = output_df.groupBy(input_file_name()).count().collect()
    assert max(row["count"] for row in task_row_counts) <= GROUPS_PER_TASK


def test_large_file_is_repartitioned_before_window_expansion(
    spark, backlog_dir, tmp_path, capsys
):
    original_conf = spark.conf.getAll
    payments_df = DataFolder(spark, backlog_dir).stream("payments")
    job = replace(StreamJob.under(str(tmp_path)), batch_rows=len(PAYMENTS))
    live_table = summaries.keep_busy_windows(payments_df, job)
    live_table.final()
    live_table.query.explain()
    assert "RoundRobinPartitioning" in capsys.readouterr().out.partition("Expand")[2]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("name", "aggregation"),
    [
        ("stream_velocity_windows", summaries.keep_busy_windows),
        ("stream_drop_resends", intake.drop_resends),
    ],
)
def test_job_resumes_after_batch_size_changes(
    spark, backlog_dir, tmp_path, name, aggregation
):
    batch_sizes = iter([250, 0, 500, 300])

    def start_job(data, job):
        return aggregation(
            data.stream("payments"), replace(job, batch_rows=next(batch_sizes))
        )

    output_df = feed_in_batches(spark, tmp_path, {"payments": PAYMENTS}, start_job)
    assert_same_rows(output_df, run_duckdb_query(backlog_dir, equivalent_sql(name)))

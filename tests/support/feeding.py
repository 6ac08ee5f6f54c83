"""Helpers for running a streaming job over several micro-batches, with restarts and a simulated crash."""

from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.data_folder import DataFolder
from cardwatch.streaming.runner import LiveTable, StreamJob
from tests.support.builders import add_table_file

# Cumulative fraction of rows delivered after each batch. The second batch is tiny, so most cards
# receive no rows in it and their state must persist across it.
_BATCH_BOUNDARIES = (0, 0.4, 0.42, 1)


def feed_in_batches(
    spark: SparkSession,
    base_dir: Path,
    tables: Mapping[str, list[dict]],
    start_job: Callable[[DataFolder, StreamJob], LiveTable],
) -> DataFrame:
    """Restart the job for each batch, force a replay of the last batch and return the final output."""
    data = DataFolder(spark, str(base_dir / "input"))
    job = StreamJob.under(str(base_dir))
    for lower, upper in pairwise(_BATCH_BOUNDARIES):
        for name, rows in tables.items():
            add_table_file(
                base_dir / "input",
                name,
                rows[int(lower * len(rows)) : int(upper * len(rows))],
            )
        start_job(data, job).query.awaitTermination()
    _delete_last_commit(job)
    replay = start_job(data, job)
    output_df = replay.final()
    assert replay.query.recentProgress[0].batchId == len(_BATCH_BOUNDARIES) - 2
    return output_df


def _delete_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash after the output was written."""
    for commit_file in Path(job.restart, "checkpoint", "commits").glob(
        f"*{len(_BATCH_BOUNDARIES) - 2}*"
    ):
        commit_file.unlink()

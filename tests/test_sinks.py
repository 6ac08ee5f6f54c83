"""Test the micro-batch sink tables and the shared folder for intermediate results."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, sha2

from cardwatch.sources import folders
from cardwatch.streaming.sinks import AppendTable, KeyedTable


def create_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key STRING, value INT")


def content(df):
    return dict(df.collect())


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(create_key_value_df(spark, a=batch_id), batch_id)
    assert sorted(table.read().collect()) == [("a", 0), ("a", 1)]


def test_each_batch_reads_snapshot_of_previous_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_runs=3)
    assert table.read() is None
    table.initialize(create_key_value_df(spark, a=0, z=0))
    table.initialize(create_key_value_df(spark, ignored=0))
    snapshots = [{"a": 0, "z": 0}]
    for batch_id, changes in enumerate(
        [{"a": 1}, {"b": 2}, {"a": 3, "c": 3}, {}, {"b": 5}]
    ):
        table.upsert(create_key_value_df(spark, **changes), batch_id)
        table.upsert(create_key_value_df(spark, **changes), batch_id)
        snapshots.append(snapshots[-1] | changes)
    assert [content(table.read(batch_id)) for batch_id in range(6)] == snapshots
    assert content(
        table.read(matching=create_key_value_df(spark, b=0, x=0).select("key"))
    ) == {"b": 5}
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_small_batch_has_low_read_and_write_amplification(spark, tmp_path):
    def create_cards_df(*range_args):
        return spark.range(*range_args).withColumn(
            "memory", sha2(col("id").cast("string"), 512)
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], max_runs=3)
    table.initialize(create_cards_df(0, 400_000, 1, 1))
    initial_bytes = folders.size_in_bytes(spark, str(tmp_path))
    for batch_id in range(6):
        table.upsert(
            create_cards_df(7, 8).withColumn("memory", lit(f"batch {batch_id}")),
            batch_id,
        )
    assert folders.size_in_bytes(spark, str(tmp_path)) < 1.01 * initial_bytes

    matched_df = table.read(matching=create_cards_df(7, 8).select("id"))
    assert content(matched_df) == {7: "batch 5"}
    assert (
        0
        < count_scanned_rows(matched_df._jdf.queryExecution().executedPlan())
        < 400_000 / 10
    )


def count_scanned_rows(plan) -> int:
    """Return the total number of rows read by the Parquet scans in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return count_scanned_rows(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
    if name.startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    children = plan.children()
    return sum(count_scanned_rows(children.apply(i)) for i in range(children.size()))


def test_read_ignores_uncommitted_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_key_value_df(spark, a=1), 0)
    table.upsert(create_key_value_df(spark, a=2), 1)
    max(tmp_path.glob("**/_SUCCESS")).unlink()
    assert content(table.read()) == {"a": 1}


def test_upsert_works_with_success_markers_disabled(spark, tmp_path):
    config_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    table = KeyedTable(spark, str(tmp_path), ["key"])
    spark.conf.set(config_key, "false")
    try:
        table.upsert(create_key_value_df(spark, a=1), 0)
    finally:
        spark.conf.unset(config_key)
    assert content(table.read()) == {"a": 1}


def mock_cluster_session(**settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_work_folders_use_configured_checkpoint_dir():
    session = mock_cluster_session(**{folders.CHECKPOINT_SETTING: "hdfs:///shared/"})
    first, second = (folders.new_work_folder(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(ValueError, match=folders.CHECKPOINT_SETTING):
        folders.get_shared_folder(mock_cluster_session())

"""Merge the partitions of a broker log into a single log for the streaming jobs to consume."""

from pyspark.sql import DataFrame

from cardwatch import schemas
from cardwatch.operators.log_order import merge_partitions
from cardwatch.sources import logs


def merge_log(broker_log: DataFrame, output_dir: str) -> DataFrame:
    """Append messages that are not yet in the `messages` log, and return the full log.

    Positions never change once assigned, so consumers can resume. Late-arriving messages are
    placed after all messages from earlier runs, regardless of timestamp.
    """
    path = f"{output_dir}/messages"
    existing_log = logs.read_log(broker_log.sparkSession, path, schemas.MERGED_LOG)
    new_messages = merge_partitions(
        broker_log, logs.get_last_position(existing_log) or 0, existing_log
    )
    return logs.append_to_log(new_messages, path)

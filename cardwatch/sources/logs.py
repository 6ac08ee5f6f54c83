"""Append-only message logs, stored as Parquet folders and streamed in `msg_seq` order.

Each file holds one `msg_seq` range, and files are added in that order with increasing modification
times. A reader can therefore consume any number of files per batch and resume after later appends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardwatch.sources import folders


def read_log(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame | None:
    """Read a message log, or return None if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path) if folders.exists(spark, path) else None
    )


def get_last_position(log: DataFrame | None) -> int | None:
    return None if log is None else log.agg(F.max("msg_seq")).first()[0]


def append_to_log(
    messages: DataFrame, path: str, messages_per_file: int = 1_000_000
) -> DataFrame:
    """Append messages whose `msg_seq` is not already in the log, and return the full log.

    New messages must come after the last position, since readers may have advanced past any
    earlier one. A failed run leaves a prefix of the new messages, and a retry appends the rest.
    Concurrent writers are not supported.
    """
    spark = messages.sparkSession
    log = read_log(spark, path, messages.schema)
    if (last_position := get_last_position(log)) is not None:
        overlapping_positions = messages.select("msg_seq").filter(
            col("msg_seq") <= last_position
        )
        if not overlapping_positions.join(log, "msg_seq", "anti").isEmpty():
            raise ValueError(
                f"{path} ends at position {last_position}; nothing can be added before that"
            )
        messages = messages.filter(col("msg_seq") > last_position)
    writer = messages.orderBy("msg_seq").write.option(
        "maxRecordsPerFile", messages_per_file
    )
    folders.append_in_order(writer, spark, path)
    return read_log(spark, path, messages.schema)

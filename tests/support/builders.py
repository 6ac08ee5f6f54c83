"""Builders for small test rows and tables. All IDs, amounts and locations are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas

START = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
    "MAP<STRING,STRING>": pa.map_(pa.string(), pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_payment(seq: int, seconds: float = 0, **fields) -> dict:
    """Build a payment with non-anomalous defaults, overridden by `fields`."""
    defaults = {
        "value": 150.0,
        "card_id": 1,
        "user_id": 1,
        "available_limit": 5000.0,
        "latitude": 0.0,
        "longitude": 0.0,
        "anomaly": False,
        "anomaly_type": None,
    }
    return {"seq": seq, "ts": at(seconds), **defaults, **fields}


def wire_fields(payment: dict) -> dict:
    """Convert a payment row to the message payload a producer would send."""
    fields = {key: value for key, value in payment.items() if key not in ("seq", "ts")}
    return {"timestamp": payment["ts"] and payment["ts"].timestamp(), **fields}


def make_message(
    msg_seq: int, payload, topic: str = schemas.TRANSACTIONS_TOPIC
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict | list) else payload
    return {
        "msg_seq": msg_seq,
        "topic": topic,
        "appended_at": at(msg_seq * 600),
        "payload": text,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing fields are null."""
    columns = [column.split() for column in schemas.TABLES[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_table_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # A running stream ignores hidden files, so it never reads a partially written file.
    staging_file = table_dir / ".incoming"
    pq.write_table(make_arrow_table(table_name, rows), staging_file)
    staging_file.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in schemas.TABLES:
        add_table_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)

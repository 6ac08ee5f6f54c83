"""Read input tables from a data folder and allocate query output locations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas
from cardwatch.jobs.log_merging import merge_log
from cardwatch.operators.detection import DetectorState
from cardwatch.operators.validation import delivered_alarms, valid_payments
from cardwatch.sources.folders import new_work_folder
from cardwatch.sources.tables import read_files, stream_files
from cardwatch.streaming.runner import StreamJob


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return read_files(
            self.spark, f"{self.path}/{name}.parquet", schemas.TABLES[name]
        )

    def stream(self, name: str) -> DataFrame:
        return stream_files(
            self.spark, f"{self.path}/{name}.parquet", schemas.TABLES[name]
        )

    def merged_log(self) -> tuple[DataFrame, DataFrame]:
        """Merge the broker log into a global order and return it as a table and a stream."""
        output_dir = self.new_output("merging")
        log = merge_log(self.table("broker_log"), output_dir)
        return log, stream_files(
            self.spark, f"{output_dir}/messages", schemas.MERGED_LOG
        )

    def valid_payments(self) -> DataFrame:
        return valid_payments(self.table("payments"))

    def delivered_alarms(self) -> DataFrame:
        return delivered_alarms(self.table("alarm_feed"))

    def cards(self) -> DataFrame:
        return self.table("card_profiles")

    def users(self) -> DataFrame:
        return self.table("user_profiles")

    def rule_memory(self) -> DetectorState:
        """Return the initial detector state, before any archived payment is processed."""
        return DetectorState.from_profiles(self.cards())

    def new_output(self, purpose: str) -> str:
        return new_work_folder(self.spark, purpose)

    def new_job(self, purpose: str) -> StreamJob:
        return StreamJob.under(self.new_output(purpose))

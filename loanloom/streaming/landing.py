"""Streaming ingestion of legacy repayment files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom import layouts
from loanloom.ingest.records import parse_legacy_records
from loanloom.sources.deliveries import data_lines, read_batch_lines
from loanloom.sources.keyed import BatchLog
from loanloom.sources.scratch import tidy_scratch
from loanloom.streaming.live import StreamingTable

_TABLE = "loan_repayments"


def _parse_repayment_lines(lines: DataFrame) -> DataFrame:
    return parse_legacy_records(data_lines(lines), _TABLE).select(
        "file_name", *layouts.LEGACY_SCHEMAS[_TABLE].names
    )


class LandedRepayments(StreamingTable):
    """Every delivered repayment line, ingested exactly once, with its source file name.

    The stream contains either numbered lines or file paths. Files are read with the batch loader's
    reader so that streaming and batch ingestion load the same lines.
    """

    source = "legacy_csv_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._loaded = BatchLog(spark, f"{folder}/table", "repayment_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with tidy_scratch(self.spark):
            lines = (
                batch_df if "line" in batch_df.columns else read_batch_lines(batch_df)
            )
            self._loaded.append(batch_id, _parse_repayment_lines(lines))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._loaded.read() or _parse_repayment_lines(self._no_input())

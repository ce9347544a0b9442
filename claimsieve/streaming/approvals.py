"""Incremental ingestion of primary approval workbooks, file by file rather than in monthly batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimsieve.operators import deliveries
from claimsieve.operators.sheets import PRIMARY
from claimsieve.sources.warehouse import PeriodTable
from claimsieve.sources.workbooks import read_sheet_rows
from claimsieve.streaming.sinks import MergeSink

_PARTITIONS_PER_MONTH = 16


def upsert_approvals(
    stream_df: DataFrame, approvals: PeriodTable, quarantine: PeriodTable
) -> DataStreamWriter:
    """Upsert one row per period and scheme into `approvals`, and record invalid files in `quarantine`.

    Rows with a serial number take precedence, then rows from the most recently modified file. Precedence
    does not depend on arrival time, so files may arrive in any order.
    """
    layout = deliveries.PRIMARY_LAYOUT
    precedence = [F.isnull("sr_no"), F.desc("modified_at"), "path", "row_no"]
    merge_approvals = MergeSink(
        approvals,
        ["scheme_code"],
        F.pmod(F.hash("scheme_code"), _PARTITIONS_PER_MONTH),
        precedence,
    )
    merge_quarantine = MergeSink(quarantine, ["path"], F.lit(0))

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        sheet_rows_df = read_sheet_rows(files_df).persist()
        try:
            metadata_df = deliveries.add_file_metadata(files_df, sheet_rows_df, layout)
            invalid_df = deliveries.validate_headers(
                metadata_df, layout, ["period", "path"]
            ).where("reason IS NOT NULL")
            merge_quarantine(invalid_df, batch_id)
            records_df = deliveries.extract_sheet_records(
                metadata_df.join(invalid_df, "path", "left_anti"), sheet_rows_df
            )
            complete_df = records_df.where(~deliveries.is_any_blank(layout.required))
            columns = deliveries.cells(deliveries.PRIMARY_COLUMNS)
            merge_approvals(
                complete_df.select("period", *columns, "modified_at", "path", "row_no"),
                batch_id,
            )
        finally:
            sheet_rows_df.unpersist()

    return (
        deliveries.classify_files(stream_df)
        .where(F.col("kind") == PRIMARY)
        .writeStream.foreachBatch(process_batch)
    )

"""Read and write CSV files with headers, preserving values verbatim."""

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, validating their headers against `schema`. Empty values are read as null.

    Quoted values may contain commas, quotes and line breaks. A mismatched header or a malformed row fails
    the job instead of loading misaligned columns.
    """
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )


def write_csv(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write `df` as CSV files with headers, overwriting the directory at `path`.

    If `split_by` is set, partition the output by that column.
    """
    writer = (
        df.write.partitionBy(split_by).option("partitionOverwriteMode", "static")
        if split_by
        else df.write
    )
    writer.csv(path, mode="overwrite", **_CSV_OPTIONS)

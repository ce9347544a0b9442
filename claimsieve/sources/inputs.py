"""Input tables for the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.session import apply_defaults, run_concurrently
from claimsieve.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS, validate_schema


class Inputs:
    """Exposes the tables in `SCHEMAS` as attributes, such as `inputs.claims`.

    Each table is read from `<folder>/<name>.parquet` with its declared schema on first access. A table
    stored elsewhere can be passed by name: `Inputs(spark, folder, claims=spark.table(...))`.
    Tables in `OPTIONAL_SCHEMAS` are None unless provided explicitly.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = apply_defaults(spark)
        self.folder = folder
        self._handed_in = set(tables)
        for name, df in tables.items():
            validate_schema(name, df.schema)
            setattr(self, name, df)

    def __getattr__(self, name: str) -> DataFrame | None:
        if name in OPTIONAL_SCHEMAS:
            return None
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table {name}")
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        setattr(self, name, df)
        return df

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(
            self.spark,
            self.folder,
            **{name: getattr(self, name) for name in self._handed_in} | tables,
        )

    def verify(self, *names: str) -> None:
        """Raise `SchemaError` if the files of any named table do not match its declared schema.

        A plain read would not catch this, because the Parquet reader fills missing columns with nulls.
        """

        def validate_table(name: str) -> None:
            validate_schema(name, self.spark.read.parquet(self._path(name)).schema)

        run_concurrently(
            self.spark,
            validate_table,
            [name for name in names if name not in self._handed_in],
        )

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"Table {name} was not handed in, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"

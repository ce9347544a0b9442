"""Control totals and report formatting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from claimsieve.functions.money import total
from claimsieve.operators.relational import union_by_name


def period_profile(df: DataFrame, control_col: str = "0") -> DataFrame:
    """Compute `row_count`, `distinct_rows` and the `control_total` of `control_col` per period.

    A period that was loaded twice has twice as many rows as distinct rows.
    """
    return (
        df.groupBy(df.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("period")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            total("control_total", of=f"copies * {control_col}"),
        )
    )


def row_changes(
    snapshots: Mapping[int, DataFrame], versions: Sequence[int], control_col: str
) -> DataFrame:
    """Compute `row_count`, `control_total`, `rows_added` and `rows_removed` per period and table `version`.

    Each of `versions` is diffed against the previous one in a single shuffle, using null-safe row
    comparison. A version missing from `snapshots` is treated as empty.
    """
    rows = union_by_name(
        *[
            df.withColumn("_version", F.lit(version))
            for version, df in snapshots.items()
        ]
    )
    counts = [F.expr(f"count_if(_version = {version:d})") for version in versions]
    transitions = [
        F.struct(
            F.lit(version).alias("version"),
            current.alias("now"),
            previous.alias("before"),
        )
        for version, current, previous in zip(versions, counts, [F.expr("0L"), *counts])
    ]
    distinct_rows = rows.groupBy(rows.drop("_version").columns).agg(
        F.array(*transitions).alias("_steps")
    )
    return (
        distinct_rows.select(
            "period", F.expr(f"{control_col} AS value"), F.inline("_steps")
        )
        .groupBy("version", "period")
        .agg(
            F.expr("sum(now) AS row_count"),
            total("control_total", of="now * value"),
            F.expr("sum(greatest(now - before, 0)) AS rows_added"),
            F.expr("sum(greatest(before - now, 0)) AS rows_removed"),
        )
    )


def require_same_totals(before: DataFrame, after: DataFrame, column: str) -> None:
    """Raise `ValueError` if a step that should only add columns changed the row count or a control total."""
    signed = before.selectExpr("-1 AS sign", column).unionByName(
        after.selectExpr("1 AS sign", column)
    )
    row_diff, total_diff = signed.agg(
        total("sign", as_type="bigint"), total(column, of=f"sign * {column}")
    ).first()
    if row_diff or total_diff:
        raise ValueError(
            f"The step changed the row count by {row_diff} and the total of {column} by {total_diff}"
        )


def format_report(df: DataFrame, scale: int = 2, hide: Sequence[str] = ()) -> DataFrame:
    """Drop the `hide` columns and round each amount independently to `scale` decimals, half away from zero."""
    report = df.drop(*hide)
    amount_cols = [
        field.name
        for field in report.schema
        if isinstance(field.dataType, FractionalType)
    ]
    return report.withColumns(
        {name: F.col(name).cast(f"decimal(38,{scale})") for name in amount_cols}
    )


def site_report(site_summary: DataFrame) -> DataFrame:
    """Format a site summary for finance. The settlement disallowance is included only in the totals."""
    return format_report(site_summary, hide=["settlement"])


def format_headers(df: DataFrame) -> DataFrame:
    """Replace underscores with spaces in column names."""
    return df.toDF(*[name.replace("_", " ") for name in df.columns])

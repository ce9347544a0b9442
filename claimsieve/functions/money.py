"""Column expressions for exact monetary amounts. Amounts are always decimals, and empty sums return 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,6)"


def total(
    name: str,
    of: str | None = None,
    where: str | None = None,
    as_type: str = TOTAL_TYPE,
) -> Column:
    """Sum the expression `of` over the rows matching `where`, and alias the result as `name`.

    `of` defaults to the column `name`.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(
        f"CAST(coalesce(sum({of or name}){filter_clause}, 0) AS {as_type}) AS {name}"
    )


def goods_totals(where: str | None = None) -> list[Column]:
    """Return aggregate expressions that sum `qty`, `gross` and `net` over product lines."""
    return [
        total("qty", where=where, as_type="bigint"),
        total("gross", where=where, as_type=MONEY_TYPE),
        total("net", where=where, as_type=MONEY_TYPE),
    ]


def to_money(expression: str) -> Column:
    """Cast a SQL expression to the decimal type used for individual claim amounts."""
    return F.expr(f"CAST({expression} AS {MONEY_TYPE})")


def amount_if(condition: Column, amount_col: str = "amount") -> Column:
    """Return `amount_col` where the condition is true, otherwise 0."""
    return F.when(condition, F.col(amount_col)).otherwise(0)


def percentage(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is not positive."""
    return F.expr(
        f"IF({denominator} > 0, 100 * double({numerator}) / double({denominator}), NULL)"
    )

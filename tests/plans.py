"""Helpers for inspecting Spark physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LONG_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@contextmanager
def settings(spark, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_broadcast_tables(plan: str) -> set[str]:
    """Return the input and staging tables scanned under a BroadcastExchange."""
    tables, broadcast_depth = set(), None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if broadcast_depth is None or depth <= broadcast_depth:
            broadcast_depth = depth if "BroadcastExchange" in line else None
        else:
            tables.update(re.findall(r"/([\w-]+?)(?:\.parquet|-[0-9a-f]{32})\]", line))
    return tables


def find_operators_before_join(plan: str, table: str) -> list[list[str]]:
    """Return the operators between each scan of the path `table` and its first downstream join."""
    ancestors, operator_chains = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [(level, name) for level, name in ancestors if level < depth]
        if "FileScan" in operator and table in operator:
            names = [name for _, name in reversed(ancestors)]
            operator_chains.append(
                names[
                    : next((n for n, name in enumerate(names) if "Join" in name), None)
                ]
            )
        ancestors.append((depth, operator.partition(" ")[0]))
    return operator_chains

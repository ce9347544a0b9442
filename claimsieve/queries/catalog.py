"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimsieve.queries import (
    channels,
    intake,
    ledger,
    monitoring,
    payouts,
    rates,
    returns,
    schemes,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        intake,
        schemes,
        rates,
        returns,
        channels,
        ledger,
        payouts,
        monitoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

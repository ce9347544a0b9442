"""Lookups for the sales hierarchy: distributor, site, branch and retailer. Each has one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.text import folded
from claimsieve.operators.relational import lookup


def branch_sites(branches: DataFrame) -> DataFrame:
    """Return the `site` of each branch."""
    return branches.groupBy("branch_id").agg(F.min(folded("site")).alias("site"))


def with_distributor_name(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the `distributor_name` column."""
    distributor_names = branches.groupBy("distributor_id").agg(
        F.expr("min(distributor_name) AS distributor_name")
    )
    return lookup(df, distributor_names, "distributor_id")


def retailer_outlets(retailers: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the name, branch and site per retailer and period, using the lowest branch ID if there are several."""
    outlets = (
        retailers.groupBy("retailer_id", "period")
        .agg(F.expr("min(struct(branch_id, retailer_name, branch_name)) AS outlet"))
        .select("period", "retailer_id", "outlet.*")
    )
    return lookup(outlets, branch_sites(branches), "branch_id")

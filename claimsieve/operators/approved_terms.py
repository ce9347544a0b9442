"""Reconcile the pricing terms of claimed schemes against their approved terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dates import parse_date
from claimsieve.functions.money import total
from claimsieve.functions.text import folded, split_comma_list, plain_number
from claimsieve.operators.claims import SCHEME_KEY
from claimsieve.operators.master import member_list
from claimsieve.operators.relational import lookup
from claimsieve.operators.sheets import PRIMARY, SECONDARY, filter_by_sheet
from claimsieve.sources.staging import materialize


def approved_terms_audit(
    claims: DataFrame, master: DataFrame, scheme_sheets: DataFrame
) -> DataFrame:
    """Find rates, products, levels and start or end dates that differ between a period's approvals and the master.

    Covers schemes claimed in the period and present in both sources. `only_in` names the value's source and
    `claimed` is the scheme's claim total. Values are compared as sets, ignoring duplicates, order and empty values.
    """
    approvals = filter_by_sheet(scheme_sheets, PRIMARY, SECONDARY)
    audited_schemes = (
        claims.groupBy(SCHEME_KEY)
        .agg(total("claimed", of="amount"))
        .join(approvals.select(SCHEME_KEY).distinct(), SCHEME_KEY, "left_semi")
        .join(master.select("scheme_code").distinct(), "scheme_code", "left_semi")
    )
    audited_schemes = materialize(audited_schemes, "audited-schemes")
    approved_terms = _explode_term_values(
        approvals,
        SCHEME_KEY,
        rate=F.transform(F.split("applicable_perc", ","), plain_number),
        product=split_comma_list("base_condition_product_list"),
        level=F.array(folded("base_condition_product_level")),
        start=F.array(parse_date("start_date")),
        end=F.array(parse_date("end_date")),
    )
    master_terms = _explode_term_values(
        master,
        ["scheme_code"],
        rate=F.array(
            F.concat(
                F.expr("IF(rate < 0, '-', '')"),
                plain_number(F.abs("rate").cast("string")),
            )
        ),
        product=F.transform(member_list(), folded),
        level=F.array(folded("level_type")),
        start=F.array("valid_from"),
        end=F.array("valid_to"),
    )
    approved_terms = lookup(
        approved_terms, audited_schemes, SCHEME_KEY, "inner"
    ).withColumn("side", F.lit("approval"))
    master_terms = lookup(
        master_terms, audited_schemes, "scheme_code", "inner"
    ).withColumn("side", F.lit("master"))
    return (
        approved_terms.unionByName(master_terms)
        .groupBy(*SCHEME_KEY, "term", "value")
        .agg(
            F.expr("min(side) AS only_in"),
            F.expr("min(claimed) AS claimed"),
            F.expr("count(*) AS sides"),
        )
        .where("sides = 1")
        .drop("sides")
    )


def _explode_term_values(
    df: DataFrame, key_cols: list[str], **terms: Column
) -> DataFrame:
    """Explode each term's array into distinct, non-empty (`term`, `value`) rows per key."""
    term_structs = [
        F.struct(F.lit(term).alias("term"), items.cast("array<string>").alias("items"))
        for term, items in terms.items()
    ]
    unpivoted = df.select(*key_cols, F.inline(F.array(*term_structs)))
    return (
        unpivoted.select(*key_cols, "term", F.explode("items").alias("value"))
        .where("value != ''")
        .distinct()
    )

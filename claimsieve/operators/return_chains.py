"""Resolution of return chains (returns that reference other returns) to their original invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.relational import flag_exists, union_by_name
from claimsieve.sources.staging import materialize


def return_chain_origins(document_lines: DataFrame) -> DataFrame:
    """Resolve the `origin_id`, number of `hops` and `status` of each document that references an original.

    Uses pointer jumping: each iteration advances an unresolved path to its target's current target,
    doubling the distance covered, so a chain of n documents takes about log2(n) iterations. Only
    unresolved paths are rewritten. If an iteration resolves none, the remaining paths must lead into
    cycles, because a terminating chain has a document at every distance from its origin.
    """
    open_paths = materialize(
        document_lines.where("original_invoice_id != ''")
        .groupBy("document_id")
        .agg(
            F.expr("min(original_invoice_id) AS target"),
            F.expr("1L AS hops"),
            F.expr("true AS open"),
        ),
        "return-walks",
    )
    resolved_paths: list[DataFrame] = []
    while True:
        successors = union_by_name(open_paths, *resolved_paths).toDF(
            "target", "next_target", "next_hops", "next_open"
        )
        extended_paths = materialize(
            open_paths.join(successors, "target", "left").selectExpr(
                "document_id",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "next_open IS TRUE AS open",
            ),
            "return-walks",
        )
        open_paths = extended_paths.where("open")
        resolved_paths.append(extended_paths.where("NOT open"))
        if not extended_paths.selectExpr("bool_or(open) AND bool_or(NOT open)").first()[
            0
        ]:
            break

    documents = document_lines.selectExpr("document_id AS target")
    return flag_exists(
        union_by_name(open_paths, *resolved_paths), documents, ["target"], "known"
    ).selectExpr(
        "document_id",
        "IF(open, NULL, target) AS origin_id",
        "IF(open, NULL, int(hops)) AS hops",
        "CASE WHEN open THEN 'loop' WHEN known THEN 'found' ELSE 'unknown' END AS status",
    )

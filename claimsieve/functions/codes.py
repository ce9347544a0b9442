"""Column expressions for parsing and classifying scheme codes and document numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme codes, as SQL LIKE patterns.
CENTRAL_CODE_PATTERN = "L%"
FREE_GOODS_CODE_PATTERN = "LFG%"
NATIONAL_PLAN_CODE_PATTERN = "LTR____N%"
ANY_CHANNEL_CODE_PATTERN = "LTR____E%"
UNPRICED_CODE_PATTERN = "RKWI%"
TRADE_PLAN_PREFIXES = ("LTR", "LTT", "LSS")

# Regex for national plan codes ending in a variant letter, and the suffix that does not denote a variant.
_VARIANT_CODE_PATTERN = r"^LTR....N.*[A-Z]\z"
NO_VARIANT_SUFFIX = "_NC"


def base_code(code: Column | str) -> Column:
    """Trim the code and strip the trailing variant letter from national plan codes."""
    code = F.trim(code)
    return F.when(
        code.rlike(_VARIANT_CODE_PATTERN), F.left(code, F.length(code) - 1)
    ).otherwise(code)


def is_free_goods(code: Column | str) -> Column:
    """Check whether the scheme gives free goods instead of money. The match is case-sensitive."""
    return F.like(code, F.lit(FREE_GOODS_CODE_PATTERN))


def is_site_code(code: Column | str) -> Column:
    """Check whether the scheme was created by a site rather than centrally."""
    return ~F.like(code, F.lit(CENTRAL_CODE_PATTERN))


def is_return_document(document_id: Column | str) -> Column:
    """Check whether a document number, such as ABCD-24-R000000017, identifies a return."""
    return F.split_part(document_id, F.lit("-"), F.lit(3)).startswith("R")

"""Audit of trade-promotion claims on Apache Spark.

Distributors give retailers promotional discounts and claim the money back. This library calculates
the expected amount of each claim, disallows the excess and reports what is payable, twice a month.
"""

from claimsieve.config import AuditRules, SchemeSelection
from claimsieve.plans.audit import AuditPlan
from claimsieve.plans.invoice_feed import InvoiceFeed
from claimsieve.plans.line_feeds import DocumentFeed
from claimsieve.plans.register import OverrideRegister
from claimsieve.plans.versions import compare_versions, roll_back
from claimsieve.run_window import RunWindow
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.warehouse import Warehouse

__all__ = [
    "AuditPlan",
    "AuditRules",
    "DocumentFeed",
    "Inputs",
    "InvoiceFeed",
    "OverrideRegister",
    "RunWindow",
    "SchemeSelection",
    "Warehouse",
    "compare_versions",
    "roll_back",
]

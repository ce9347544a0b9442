"""The audit pipeline, defined as a lazily evaluated DAG of steps."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import call, or_
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from claimsieve.config import AuditRules
from claimsieve.operators import (
    channels,
    classification,
    invoice_headers,
    ledger,
    lines,
    overrides,
    pricing,
    rates,
    readiness,
    release_rules,
    returns,
    statement,
    summaries,
)
from claimsieve.operators.claims import (
    AUDIT_KEY,
    SCHEME_KEY,
    consolidate_claims,
    consolidate_claims_for_keys,
)
from claimsieve.operators.master import SchemeTerms, get_claimed_master_rows
from claimsieve.operators.outlets import retailer_outlets
from claimsieve.operators.relational import (
    hint_shuffle_hash,
    lookup,
    build_membership_filter,
    hint_no_broadcast,
)
from claimsieve.run_window import RunWindow
from claimsieve.session import run_concurrently
from claimsieve.sources.buckets import compute_bucket_count
from claimsieve.sources.inputs import Inputs
from claimsieve.sources.staging import materialize

Value = TypeVar("Value")

# Steps that are joined on the document key. They are bucketed by that key when materialized.
_STEPS_PARTITIONED_BY_DOCUMENT = ("claims_to_price", "sold_goods", "original_goods")
# Pricing sorts and hashes each row several times, so it uses smaller partitions than a join does.
_PRICING_WEIGHT = 2
_HEADER_FIELDS = (
    "invoice_id",
    "retailer_id",
    "invoice_date",
    "channel",
    "txn_customer_type",
)


class step(Generic[Value]):
    """Thread-safe cached property that builds a plan step once, on first access."""

    def __init__(self, build: Callable[[AuditPlan], Value]) -> None:
        self.build = build
        self.__doc__ = build.__doc__

    def __get__(self, plan: AuditPlan | None, owner: type) -> Value:
        if plan is None:
            return self
        name = self.build.__name__
        with plan.lock(name):
            if name not in vars(plan):
                plan.provide(name, self.build)
        return vars(plan)[name]


class AuditPlan:
    """Audit results for one `RunWindow`, exposed as attributes such as `plan.claim_ledger`.

    Accessing a result builds only the steps it depends on. A step with several consumers is first
    materialized to shared storage, so it is computed once and survives executor loss.
    """

    def __init__(
        self,
        inputs: Inputs,
        window: RunWindow = RunWindow(),
        rules: AuditRules = AuditRules(),
    ) -> None:
        self.inputs = inputs
        self.window = window
        self.rules = rules
        self._locks: dict[str, threading.RLock] = {}
        self._written: set[str] = set()
        self._shared: set[str] = set()
        self._borrowed: dict[str, Callable[[], DataFrame]] = {}

    def provide(self, name: str, build: Callable[[AuditPlan], object]) -> None:
        """Resolve step `name`: reuse the other cycle's result, or build it and materialize it if shared."""
        if name in self._borrowed:
            self.use(name, self._borrowed[name]())
        elif name in self._shared:
            self.use(name, self._staged(build(self), name))
        else:
            setattr(self, name, build(self))

    def use(self, name: str, df: DataFrame) -> None:
        """Register a stored table as the result of step `name`, so downstream steps do not recompute it."""
        if not isinstance(getattr(type(self), name, None), step):
            raise ValueError(f"The audit has no step {name}")
        with self.lock(name):
            setattr(self, name, df)
            self._written.add(name)

    def written(self, name: str) -> DataFrame:
        """Return the result of step `name`, materializing it if needed so that repeated reads are cheap."""
        with self.lock(name):
            df = getattr(self, name)
            if name not in self._written:
                self.use(name, self._staged(df, name))
            return getattr(self, name)

    def all_written(self, *names: str) -> list[DataFrame]:
        """Materialize the named steps concurrently and return their results."""
        return run_concurrently(self.inputs.spark, self.written, names)

    def all_built(self, *names: str) -> list[DataFrame]:
        """Build the named steps and their dependencies concurrently and return their results."""
        return run_concurrently(
            self.inputs.spark, lambda name: getattr(self, name), names
        )

    def lock(self, name: str) -> threading.RLock:
        """Return the lock that is held while step `name` is built."""
        return self._locks.setdefault(name, threading.RLock())

    # Claims and schemes

    @step
    def claim_rows(self) -> DataFrame:
        """Claim feed rows with a ship date in the window."""
        return self.inputs.claims.where(self.window.covers("ship_date"))

    @step
    def claim_buckets(self) -> int:
        """Bucket count for claims, chosen to bound the number of rows per task."""
        return compute_bucket_count(self.inputs.spark, self.claim_rows.count())

    @step
    def claims(self) -> DataFrame:
        """Consolidated claims with a ship date in the window."""
        return consolidate_claims(self.claim_rows, self.claim_buckets)

    @step
    def periods(self) -> list[str]:
        """Periods to process: the window's periods if set, otherwise every month with claims."""
        if self.window.periods:
            return self.window.periods
        return sorted(
            row.period
            for row in self.written("claims").select("period").distinct().collect()
        )

    @step
    def sheets(self) -> DataFrame:
        """Monthly scheme sheet rows for the periods being processed."""
        return self.inputs.scheme_sheets.where(self.window.covers_period())

    @step
    def master(self) -> DataFrame:
        """Effective master rows for the claimed schemes."""
        return get_claimed_master_rows(self.inputs.scheme_master, self.claim_rows)

    @step
    def rule_matches(self) -> DataFrame:
        """Matching release rules for each claimed scheme."""
        return release_rules.match_rules(self.claim_rows, self.inputs.release_rules)

    @step
    def resolved_rules(self) -> DataFrame:
        """Effective release rule for each period and claimed scheme."""
        return release_rules.resolve_release_rules(self.written("rule_matches"))

    @step
    def scheme_overrides(self) -> DataFrame | None:
        """Claimed schemes marked held, waived or listed in the override register, or None if there is no register."""
        if self.inputs.overrides is None:
            return None
        entries = self.inputs.overrides.where(self.window.covers_period())
        overridden = overrides.scheme_overrides(self.written("claims"), entries).where(
            "held OR waived OR listed"
        )
        return materialize(overridden, "scheme_overrides")

    @step
    def readiness_check(self) -> DataFrame:
        """Gaps in the master data."""
        claims, _ = self.all_written("claims", "rule_matches")
        master_tables = (
            self.inputs.scheme_master,
            self.inputs.scheme_mapping,
            self.sheets,
        )
        return readiness.readiness_check(claims, self.resolved_rules, *master_tables)

    @step
    def brand_sets(self) -> DataFrame:
        """Brand families promoted by each trade plan."""
        rule_matches, master = self.all_written("rule_matches", "master")
        families = classification.product_families(
            self.inputs.products, self.inputs.brand_map
        )
        candidates = classification.classification_candidates(rule_matches)
        return classification.scheme_brand_sets(candidates, master, families)

    @step
    def classify_schemes(self) -> DataFrame:
        """Schemes classified as laundry or multi-brand."""
        return classification.classify_schemes(self.written("brand_sets"), self.rules)

    # Sales lines. Each feed is pre-aggregated for the audits, so both cycles can share the result.

    @step
    def line_count(self) -> int:
        """Number of billing lines dated in the window."""
        return self._lines()[0].count()

    @step
    def sale_buckets(self) -> int:
        """Bucket count for co-partitioning billing lines and their claims."""
        return max(
            self.claim_buckets, compute_bucket_count(self.inputs.spark, self.line_count)
        )

    @step
    def sold_goods(self) -> DataFrame:
        """Sales per invoice and product, read from stored aggregates if they cover the window in both feeds."""
        inputs, covers = self.inputs, self.window.covers
        if (
            inputs.billed_goods is None
            or inputs.sale_forms is None
            or not inputs.undelivered_invoice_lines.where(
                covers("invoice_date")
            ).isEmpty()
            or not inputs.undelivered_document_lines.where(
                covers("document_date")
            ).isEmpty()
        ):
            return lines.invoiced_goods(*self._lines(), self.window, self.sale_buckets)
        goods, forms = (
            df.where(covers("invoice_date"))
            for df in (inputs.billed_goods, inputs.sale_forms)
        )
        return lines.invoiced_goods_from_sums(goods, forms, self.window)

    @step
    def invoice_heads(self) -> DataFrame:
        """Invoice headers (date, retailer and channel) from the billing feed for the window."""
        return lines.invoice_heads(self._lines()[0])

    @step
    def document_heads(self) -> DataFrame:
        """Document headers (sub-channel) from the document feed for the window."""
        return lines.document_heads(self._lines()[1])

    @step
    def return_lines(self) -> DataFrame:
        """Document lines in the window that reference an original invoice."""
        return self._lines()[1].where(
            "original_invoice_id != '' OR original_invoice_id = document_id"
        )

    @step
    def header_lines(self) -> DataFrame:
        """Billing lines, of any date, used to derive the ledger's invoice headers.

        A run limited to specific periods looks up stored headers instead of reading the raw lines.
        For periods without stored headers, it filters out unrelated invoices during the scan.
        """
        if self.window.periods is None:
            return self.inputs.invoice_lines
        claims, returned = self.all_written("claims", "return_audit")
        in_ledger = build_membership_filter(
            claims.select("invoice_id").union(returned.select("invoice_id")),
            "invoice_id",
        )
        # The mid-month cycle only includes lines up to a cutoff date, so it needs the daily headers.
        stored_headers = (
            self.inputs.invoice_days
            if self.window.fortnight
            else self.inputs.invoice_headers
        )
        if stored_headers is None:
            billing_lines = self.inputs.invoice_lines.where(in_ledger)
        else:
            keys = claims.unionByName(self.history).select(invoice_headers.key_hash())
            headers = invoice_headers.filter_by_key_hash(
                stored_headers, keys
            ).withColumnRenamed("sub_channel", "txn_customer_type")
            fallback_lines = self.inputs.lines_without_header.where(in_ledger)
            billing_lines = headers.select(*_HEADER_FIELDS).union(
                fallback_lines.select(*_HEADER_FIELDS)
            )
        if self.window.fortnight and self.window.end:
            return billing_lines.where(billing_lines.invoice_date <= self.window.end)
        return billing_lines

    # Rate audit

    @step
    def price_buckets(self) -> int:
        """Bucket count for pricing. Each task also holds its claims' goods, so the line count is factored in."""
        return max(
            self.claim_buckets,
            compute_bucket_count(self.inputs.spark, _PRICING_WEIGHT * self.line_count),
        )

    @step
    def rate_terms(self) -> SchemeTerms:
        """Scheme terms used to price claims."""
        return SchemeTerms.for_rates(self.written("master"), self.price_buckets)

    @step
    def claims_to_price(self) -> DataFrame:
        """Active claims, with one row per product level used by their scheme."""
        return rates.claims_to_price(
            self.written("claims"), self.rate_terms, self.window
        )

    @step
    def eligible_baskets(self) -> DataFrame:
        """Promoted goods on each claim's invoice."""
        _, sold_goods = self._claims_and("sold_goods")
        goods = sold_goods.drop("early_sub_brandform")
        return pricing.build_baskets(
            self.claims_to_price, goods, self.inputs.products, self.rate_terms
        )

    @step
    def priced_claims(self) -> DataFrame:
        """Slab price of each claim."""
        baskets = self.eligible_baskets
        usage = rates.retailer_usage(self.written("claims"), self.rate_terms)
        return rates.price_claims(baskets, usage, self.rate_terms)

    @step
    def expected_discount(self) -> DataFrame:
        """Expected discount for each claim."""
        return rates.expected_discount(
            rates.add_limited_use_number(self.priced_claims), self.rules
        )

    @step
    def rate_audit(self) -> DataFrame:
        """Claims made at an incorrect rate."""
        return rates.rate_audit(
            self.expected_discount, self.window, self.rules, self.scheme_overrides
        )

    # Return audit

    @step
    def return_terms(self) -> SchemeTerms:
        """Scheme terms used to reprice the goods remaining after returns."""
        return SchemeTerms.for_returns(self.written("master"), self.claim_buckets)

    @step
    def returned_goods(self) -> DataFrame:
        """Promoted goods returned with each reversal."""
        claims, return_lines = self._claims_and("return_lines")
        return returns.returned_goods(
            claims, return_lines, self.inputs.products, self.return_terms
        )

    @step
    def history(self) -> DataFrame:
        """Superset of the claims with returns, built without consolidating the full lookback window."""
        if self.window.covers_all_dates:
            return self._maybe_returned(self.written("claims"))
        lookback_claims = self._maybe_returned(
            self.inputs.claims.where(self.window.reaches("ship_date"))
        )
        return materialize(
            consolidate_claims_for_keys(lookback_claims, self._named_by_returns()),
            "history",
        )

    @step
    def original_goods(self) -> DataFrame:
        """Original sales per product for invoices with returns, within either payout cycle's lookback window.

        A run limited to specific periods looks up its original claims in the stored aggregates, if available.
        """
        plans = [self, self.first_half] if "original_goods" in self._shared else [self]

        def filter_lookback(
            df: DataFrame, date_column: str = "document_date"
        ) -> DataFrame:
            return df.where(
                reduce(or_, [plan.window.reaches(date_column) for plan in plans])
            )

        if self.inputs.document_goods is None or self.window.periods is None:
            return returns.original_goods(
                filter_lookback(self.inputs.document_lines),
                self.written("returned_goods"),
            )
        originals = reduce(DataFrame.unionByName, [plan.history for plan in plans])
        undelivered_lines = filter_lookback(self.inputs.undelivered_document_lines)
        extra_goods = (
            None
            if undelivered_lines.isEmpty()
            else returns.document_goods(undelivered_lines)
        )
        return returns.original_goods_from_sums(
            filter_lookback(self.inputs.document_goods, "ship_date"),
            originals,
            extra_goods,
        )

    @step
    def remaining_baskets(self) -> DataFrame:
        """Baskets of goods remaining after returns."""
        returned = self.written("returned_goods")
        history, goods = self.all_built("history", "original_goods")
        originals = returns.original_claims(returned, history, self.window)
        return returns.remaining_baskets(
            originals, returned, goods, self.inputs.products, self.return_terms
        )

    @step
    def reprice_remaining(self) -> DataFrame:
        """Discount earned on the remaining goods."""
        return returns.reprice_remaining(self.remaining_baskets, self.return_terms)

    @step
    def variety_check(self) -> DataFrame:
        """Whether the remaining goods meet the variety requirement."""
        return returns.variety_check(self.remaining_baskets, self.return_terms)

    @step
    def return_links(self) -> DataFrame:
        """Mapping of reversals to their original claims."""
        return returns.return_links(
            self.remaining_baskets, self.written("returned_goods")
        )

    @step
    def return_audit(self) -> DataFrame:
        """Discount clawed back after returns."""
        self.written("remaining_baskets")
        repriced = self.reprice_remaining
        if self.rules.enforce_variety:
            repriced = returns.enforce_variety(repriced, self.variety_check)
        totals = returns.return_totals(self.return_links)
        return returns.return_audit(totals, repriced, self.rules, self.scheme_overrides)

    # Channel audit

    @step
    def invoice_channels(self) -> DataFrame:
        """Channel and sub-channel of each invoice, derived from its lines."""
        if "invoice_heads" in self._shared or "invoice_heads" in self._borrowed:
            return channels.invoice_channels(
                *self.all_built("invoice_heads", "document_heads")
            )
        return channels.invoice_channels(*self._lines())

    @step
    def channel_audit(self) -> DataFrame:
        """Whether each claim was sold through an allowed channel."""
        sales = channels.claim_channels(
            self.written("claims"),
            hint_no_broadcast(self.invoice_channels),
            self.window,
        )
        return channels.channel_audit(sales, self.inputs.scheme_sheets)

    # Ledger

    @step
    def population(self) -> DataFrame:
        """Ledger claims with their period flags and return findings."""
        return self.population_with()

    def population_with(
        self, *transforms: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Build `population` with extra `transforms` that join findings without reshuffling the claims."""
        return_audit = self.written("return_audit")
        transforms = (
            *transforms,
            partial(ledger.with_return_findings, return_audit=return_audit),
        )
        df = ledger.select_ledger_claims(
            self.written("claims"), self.history, return_audit, self.window, transforms
        )
        return ledger.with_period_flags(df, self.window)

    @step
    def release_terms(self) -> DataFrame:
        """Payout cycles in which each claimed scheme is released."""
        scheme_classes = self.classify_schemes
        return ledger.release_terms(self.resolved_rules, scheme_classes)

    @step
    def payout_terms(self) -> DataFrame:
        """Combined release and approval terms, so that claims are joined to their scheme only once."""
        return ledger.approval_terms(
            self.release_terms, self.sheets, self.inputs.scheme_mapping
        )

    @step
    def outlets(self) -> DataFrame:
        """Name, branch and site of each retailer for the periods being processed."""
        return retailer_outlets(
            self.inputs.retailers.where(self.window.covers_period()),
            self.inputs.branches,
        )

    def located(self, df: DataFrame) -> DataFrame:
        """Enrich ledger rows with their outlet and invoice header."""
        return ledger.with_outlet(
            ledger.with_invoice_header(df, self.header_lines, self.window), self.outlets
        )

    def remarked(self, df: DataFrame) -> DataFrame:
        """Add payouts and remarks to audited ledger rows. These columns widen the rows, so they are added last."""
        return (
            lookup(df, hint_shuffle_hash(self.written("payout_terms")), SCHEME_KEY)
            .transform(ledger.with_settlement)
            .transform(ledger.with_payouts, self.rules, self.scheme_overrides)
            .transform(ledger.with_remarks)
        )

    @step
    def remarked_claims(self) -> DataFrame:
        """Ledger claims with their payouts, rate and return findings, and remarks."""
        rate_audit, *_ = self.all_written("rate_audit", "payout_terms", "return_audit")
        return self.remarked(
            self.population_with(
                partial(ledger.with_rate_findings, rate_audit=rate_audit)
            )
        )

    @step
    def channel_mismatches(self) -> DataFrame:
        """Invoices and schemes that failed the channel audit."""
        return ledger.channel_mismatches(self.channel_audit)

    @step
    def audited_claims(self) -> DataFrame:
        """Ledger claims with the findings of all three audits."""
        mismatches, rate_audit, *_ = self.all_written(
            "channel_mismatches", "rate_audit", "payout_terms", "return_audit"
        )
        add_channel_findings = partial(
            ledger.with_channel_findings, mismatches=mismatches
        )
        return self.population_with(
            add_channel_findings,
            partial(ledger.with_rate_findings, rate_audit=rate_audit),
        )

    @step
    def claim_ledger(self) -> DataFrame:
        """Every claim with its outlet, audit results, payouts, disallowances and remarks."""
        return (
            self.audited_claims.transform(self.located)
            .transform(self.remarked)
            .transform(ledger.with_date_check, self.rules)
            .selectExpr(*ledger.LEDGER_COLUMNS)
        )

    def ledger_extract(self, columns: Sequence[str]) -> DataFrame:
        """Return a materialized subset of `AMOUNT_COLUMNS`: read from the stored ledger, or compute only these."""
        if "claim_ledger" in self._written:
            return self.claim_ledger.select(*columns)
        df = self.remarked(ledger.with_outlet(self.audited_claims, self.outlets))
        return ledger.extract_with_date_check(
            df, columns, self.header_lines, self.window, self.rules
        )

    # Summaries and statement

    @step
    def scheme_profiles(self) -> DataFrame:
        """Level, brand type and approval status of each claimed scheme."""
        master_tables = (
            self.sheets,
            self.inputs.scheme_master,
            self.inputs.scheme_mapping,
        )
        return summaries.scheme_profiles(self.resolved_rules, *master_tables)

    @step
    def ledger_amounts(self) -> DataFrame:
        """Materialized ledger amounts. Detail columns are only computed if the full ledger is stored."""
        return self.ledger_extract(ledger.AMOUNT_COLUMNS)

    @step
    def scheme_summary(self) -> DataFrame:
        """Payout per distributor, site and scheme for the window's cycle."""
        steps = (lambda: self.ledger_amounts, lambda: self.written("scheme_profiles"))
        amounts, profiles = run_concurrently(self.inputs.spark, call, steps)
        return summaries.scheme_summary(
            amounts, profiles, self.inputs.branches, self.window
        )

    @step
    def site_summary(self) -> DataFrame:
        """Net payout per site for the window's cycle."""
        summary = self.scheme_summary
        return summaries.site_summary(
            summary, self.ledger_amounts, self.inputs.branches, self.window, self.rules
        )

    @step
    def deductions(self) -> DataFrame:
        """Deductions per claim for the window's cycle."""
        summary = self.scheme_summary
        rate_audit = self.written("rate_audit")
        return summaries.deduction_advice(
            self.ledger_amounts, summary, rate_audit, self.window, self.rules
        )

    # Cross-cycle results

    @step
    def first_half(self) -> AuditPlan:
        """Mid-month audit plan for the same dates. Reuses this plan's consolidated claims and sales aggregates."""
        plan = AuditPlan(self.inputs, self.window.first_half(), self.rules)
        plan.claim_buckets = self.claim_buckets

        def read_first_half(name: str, date_column: str) -> DataFrame:
            return self.written(name).where(plan.window.covers(date_column))

        plan._borrowed = {
            "claims": lambda: read_first_half("claims", "ship_date"),
            "invoice_heads": lambda: read_first_half("invoice_heads", "invoice_date"),
            "document_heads": lambda: read_first_half(
                "document_heads", "document_date"
            ),
            "claims_to_price": lambda: read_first_half("claims_to_price", "ship_date"),
            "returned_goods": lambda: read_first_half("returned_goods", "return_date"),
            "original_goods": lambda: self.written("original_goods"),
            "sold_goods": lambda: lines.first_half_goods(
                self.written("sold_goods"), plan.window
            ),
            "master": lambda: self.written("master"),
        }
        self._shared.update(plan._borrowed)
        if self.window.covers_all_dates:
            plan._borrowed["history"] = lambda: plan._maybe_returned(
                self.written("claims")
            )
            plan._borrowed["header_lines"] = self._borrowed["header_lines"] = (
                lambda: self.written("invoice_heads")
            )
        return plan

    def in_both_cycles(self, name: str) -> list[DataFrame]:
        """Build step `name` concurrently for both cycles and return the mid-month and month-end results."""
        return run_concurrently(
            self.inputs.spark, lambda plan: getattr(plan, name), [self.first_half, self]
        )

    @step
    def first_half_summary(self) -> DataFrame:
        """Scheme summary on which the mid-month payout was based."""
        return self.first_half.scheme_summary

    @step
    def statement_audit_lines(self) -> DataFrame:
        """Audit disallowances per distributor for both payout cycles."""
        if "first_half_summary" not in self._written:
            self.in_both_cycles("scheme_summary")
        return statement.statement_audit_lines(
            self.first_half_summary, self.scheme_summary
        )

    @step
    def distributor_statement(self) -> DataFrame:
        """Monthly statement for each distributor."""
        audit_lines = self.statement_audit_lines
        claim_lines = statement.statement_claim_lines(
            self.ledger_amounts, self.window, self.rules
        )
        untagged = statement.untagged_returns(self.return_lines, self.window)
        return statement.distributor_statement(
            claim_lines, audit_lines, untagged, self.inputs.branches
        )

    @step
    def payout_reconciliation(self) -> DataFrame:
        """Reconciliation of each distributor's statement against its site payouts."""
        payouts = summaries.union_site_payouts(*self.in_both_cycles("site_summary"))
        ledgers = (self.ledger_amounts, self.first_half.ledger_amounts)
        differences = statement.release_differences(*ledgers, self.window, self.rules)
        return statement.payout_reconciliation(
            self.distributor_statement, differences, payouts
        )

    @step
    def deduction_advice(self) -> DataFrame:
        """Deductions per claim for both payout cycles."""
        return DataFrame.unionByName(*self.in_both_cycles("deductions"))

    def _claims_and(self, name: str) -> list[DataFrame]:
        """Return the materialized claims and the result of step `name`, building both and `master` concurrently."""
        steps = (
            lambda: self.written("claims"),
            lambda: getattr(self, name),
            lambda: self.written("master"),
        )
        return run_concurrently(self.inputs.spark, call, steps)[:2]

    def _named_by_returns(self) -> DataFrame:
        """Select the `invoice_id` and `scheme_code` of claims referenced by returns in the window."""
        if "return_audit" in self._written:
            return self.return_audit.select("invoice_id", "scheme_code")
        return self.written("returned_goods").selectExpr(
            "original_invoice_id AS invoice_id", "scheme_code"
        )

    def _maybe_returned(self, claims: DataFrame) -> DataFrame:
        """Pre-filter `claims` to invoices with returns to reduce shuffle size. False positives may remain."""
        return claims.where(
            build_membership_filter(self._named_by_returns(), "invoice_id")
        )

    def _lines(self) -> tuple[DataFrame, DataFrame]:
        """Return the invoice lines and document lines dated in the window."""
        return (
            self.inputs.invoice_lines.where(self.window.covers("invoice_date")),
            self.inputs.document_lines.where(self.window.covers("document_date")),
        )

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        if name == "claims":
            return materialize(df, name, AUDIT_KEY, self.claim_buckets)
        if name in _STEPS_PARTITIONED_BY_DOCUMENT:
            bucket_count = (
                self.claim_buckets if name == "original_goods" else self.sale_buckets
            )
            return materialize(df, name, lines.DOCUMENT_KEY, bucket_count)
        return materialize(df, name)

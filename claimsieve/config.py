"""Audit business rules that a finance team can configure."""

from __future__ import annotations

from dataclasses import dataclass, is_dataclass, replace
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SchemeSelection:
    """Filter for the schemes that an override applies to. The default selects nothing.

    Attributes:
        period: The period (yyyyMM) the filter applies to, or None for all periods.
        patterns: SQL LIKE patterns for the scheme codes to select.
        exceptions: Codes excluded from pattern matching.
        codes: Codes selected regardless of the patterns.
    """

    period: str | None = None
    patterns: tuple[str, ...] = ()
    exceptions: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.patterns or self.codes)

    def matches(self) -> Column:
        """Return a predicate for rows whose `period` and `scheme_code` match this selection."""
        code = F.col("scheme_code")
        is_selected = code.isin(*self.codes)
        for pattern in self.patterns:
            is_selected |= code.like(pattern) & ~code.isin(*self.exceptions)
        return (
            is_selected
            if self.period is None
            else is_selected & (F.col("period") == self.period)
        )


@dataclass(frozen=True)
class ProgrammeRemarks:
    """Ledger remarks that identify the claims of each excluded programme in the statement.

    Deferred schemes use a different remark at month end, so they have a second list. By default the
    second list for laundry schemes does not include their month-end remark, 'Laundry Plan'.
    """

    site: tuple[str, ...] = ("Not Consider - Site Plan",)
    account: tuple[str, ...] = (
        "Not Consider-PPD",
        "Not Consider-CPC",
        "Not Consider-Ullage",
        "Not Consider - Key Account",
    )
    corporate: tuple[str, ...] = ("Not Consider - Productivity", "Not Consider - GB")
    price_reset: tuple[str, ...] = ("Not Consider-MR-I-Adaptive",)
    laundry: tuple[str, ...] = ("Not Consider - Laundry Plan",)
    laundry_second_half: tuple[str, ...] = ("Not Consider - Laundry Plan",)
    multi_brand: tuple[str, ...] = ("Not Consider - Multi Brand Scheme",)
    multi_brand_second_half: tuple[str, ...] = ("Multi Brand Scheme",)

    def in_first_half(self, programme: str) -> tuple[str, ...]:
        """Return the mid-month remarks for a programme."""
        return getattr(self, programme)

    def in_second_half(self, programme: str) -> tuple[str, ...]:
        """Return the month-end remarks for a programme, falling back to its mid-month remarks."""
        return getattr(self, f"{programme}_second_half", self.in_first_half(programme))


@dataclass(frozen=True)
class AuditRules:
    """Thresholds, brand lists, options and overrides for one run.

    Attributes:
        rate_tolerance: A claim fails the rate check when it is off by more than this amount.
        grace_days: Days after the settlement date on which an invoice still passes the date check.
        investigate_above_pct: Percentage of a scheme's claims above which its disallowance is flagged.
        laundry_families: A scheme that promotes all these brand families is a laundry scheme.
        single_brand_sets: Sets of families that count as one brand.
        placeholder_family: Placeholder value for brands without a family.
        ignore_placeholder_family: Do not count the placeholder as a brand when classifying.
        enforce_all_groups: An invoice that is missing any of a scheme's groups is ineligible.
        enforce_variety: Goods retained after a return are ineligible below a group's minimum variety.
        strict_return_months: Never deduct the same return in both months of the site summary.
        second_half_disallowed: Schemes whose second-half claims are disallowed in full at month end.
        waived_returns: Schemes whose returns are not clawed back.
        held_first_payouts: Schemes whose mid-month payout is withheld.
        programme_remarks: Remarks that identify the claims the statement shows as excluded.
    """

    rate_tolerance: Decimal = Decimal("0.2")
    grace_days: int = 2
    investigate_above_pct: Decimal = Decimal(2)
    laundry_families: tuple[str, ...] = ("sudvara", "brivane")
    single_brand_sets: tuple[tuple[str, ...], ...] = (
        ("kestrov", "velmiq"),
        ("kestrov", "tarn musk"),
    )
    placeholder_family: str = "na"
    ignore_placeholder_family: bool = False
    enforce_all_groups: bool = False
    enforce_variety: bool = False
    strict_return_months: bool = False
    second_half_disallowed: SchemeSelection = SchemeSelection()
    waived_returns: SchemeSelection = SchemeSelection()
    held_first_payouts: SchemeSelection = SchemeSelection()
    programme_remarks: ProgrammeRemarks = ProgrammeRemarks()

    def without_overrides(self) -> AuditRules:
        """Return a copy of these rules with all scheme overrides cleared."""
        empty = SchemeSelection()
        return replace(
            self,
            second_half_disallowed=empty,
            waived_returns=empty,
            held_first_payouts=empty,
        )

    @classmethod
    def from_dict(cls, settings: dict[str, Any]) -> AuditRules:
        """Build rules from parsed JSON. Omitted settings keep their defaults."""
        return _coerce_setting(cls(), settings, "rules")


def _coerce_setting(default: Any, value: Any, name: str) -> Any:
    """Coerce the JSON `value` of the setting `name` to the type of its default."""
    if is_dataclass(default) and isinstance(value, dict):
        if unknown := sorted(value.keys() - vars(default).keys()):
            raise ValueError(f"Unknown settings in {name}: {', '.join(unknown)}")
        return replace(
            default,
            **{
                key: _coerce_setting(getattr(default, key), field_value, key)
                for key, field_value in value.items()
            },
        )
    if isinstance(default, Decimal) and type(value) in (int, float):
        return Decimal(str(value))
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(tuple(item) if isinstance(item, list) else item for item in value)
    if type(value) is type(default) or default is None and isinstance(value, str):
        return value
    raise ValueError(f"The setting {name} cannot be {value!r}")

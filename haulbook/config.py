"""Business configuration for the freight report and related jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from typing import NamedTuple


@dataclass(frozen=True, order=True)
class FiscalQuarter:
    """A quarter in the corporate fiscal calendar, formatted like ``2026Q2``."""

    year: int
    number: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 4:
            raise ValueError(f"a fiscal quarter is numbered 1 to 4, not {self.number}")

    def __str__(self) -> str:
        return f"{self.year}Q{self.number}"

    @classmethod
    def parse(cls, label: str) -> FiscalQuarter:
        match = re.fullmatch(r"([0-9]{4})Q([1-4])", label)
        if not match:
            raise ValueError(f"expected a fiscal quarter such as 2026Q2, not {label!r}")
        return cls(int(match[1]), int(match[2]))

    def shift(self, quarters: int) -> FiscalQuarter:
        """Return this quarter offset by ``quarters``; negative values shift backward."""
        year, index = divmod(4 * self.year + self.number - 1 + quarters, 4)
        return FiscalQuarter(year, index + 1)


@dataclass(frozen=True)
class Scope:
    """Filters that select the charge rows a job processes.

    An empty ``excluded_delivery_types`` or ``quarters=None`` disables the corresponding filter. The quarter
    window ends at ``last_quarter`` if set, otherwise at the quarter with offset 0 in the stored charges.
    """

    directions: tuple[str, ...] = ("OB",)
    costed_only: bool = True
    # Delivery type codes excluded from the report.
    excluded_delivery_types: tuple[str, ...] = ("NL", "NLCC", "LR")
    quarters: int | None = 6
    last_quarter: FiscalQuarter | None = None

    def __post_init__(self) -> None:
        if isinstance(self.directions, str) or not self.directions:
            raise ValueError(
                "directions must list at least one direction, such as ('OB',)"
            )
        if self.quarters is not None and self.quarters < 1:
            raise ValueError("a scope covers at least one quarter")

    def over_all_time(self) -> Scope:
        """Return a copy without the quarter filter."""
        return replace(self, quarters=None)

    def over_all_deliveries(self) -> Scope:
        """Return a copy without the quarter and delivery type filters."""
        return replace(self, excluded_delivery_types=(), quarters=None)

    def recent(self) -> Scope:
        """Return a copy limited to the last two quarters, including uncosted charges and all delivery types."""
        return replace(self, costed_only=False, excluded_delivery_types=(), quarters=2)


REPORT_SCOPE = Scope()
BOTH_DIRECTIONS = ("OB", "IB")


class LegFamily(NamedTuple):
    """A group of legs aggregated into one set of report columns.

    Weights and costs are summed over all ``codes``; the carrier comes from ``identity_code`` only.
    """

    suffix: str
    codes: tuple[str, ...]
    identity_code: str
    billed_weight_column: str = "billed_wt_kg"


class Legs(NamedTuple):
    """The three leg families, in travel order."""

    first_segment: LegFamily = LegFamily("sg", ("SEG1",), "SEG1")
    line_haul: LegFamily = LegFamily("lh", ("LH1", "LH2", "LH3"), "LH1")
    final_leg: LegFamily = LegFamily("fl", ("FL",), "FL", "billed_final_wt_kg")

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(code for family in self for code in family.codes)


LEGS = Legs()


@dataclass(frozen=True)
class ReportConfig:
    """Configurable business rules for the report.

    Attributes:
        scope: The charge rows that the report covers.
        legs: Mapping of leg codes to the report's column families.
        calendar_region: The region whose fiscal calendar is used as the corporate calendar.
        as_of: The quarter with offset 0 in the stored charges. Used to derive offsets for feed rows and the
            legacy model, which have none. Never read from the system clock, so reruns are deterministic.
        as_of_date: Reference date for aging open accruals.
        hierarchy, group_prefix, group_owner: Select the finance groups in the product hierarchy.
        legacy_category: Selects the finance groups in the legacy hierarchy.
        excluded_group: Product group to exclude. Group names are published in uppercase, so the
            mixed-case default matches nothing unless ``exclude_ignore_case`` is set.
        backfill_ship_points: Fill missing ship-point types from the site master.
        store_origins: Site types that reclassify a ``DIRECT`` ship point as a retail store.
        proxy_prefix: Route labels with this prefix are copied to proxy countries.
        source_dataset: Tag identifying the data model a row came from.
        base_charge: The only charge name that the report expects.
        tolerance: Maximum difference, in dollars, that the validation checks accept.
        sample_limit: Maximum number of failing records listed per check.
    """

    scope: Scope = REPORT_SCOPE
    legs: Legs = LEGS
    calendar_region: str = "AMR"
    as_of: FiscalQuarter = FiscalQuarter(2026, 2)
    as_of_date: date = date(2026, 7, 19)
    hierarchy: str = "PRD"
    group_prefix: str = "PRD"
    group_owner: str = "finance"
    legacy_category: str = "all"
    excluded_group: str = "PRD_Software_Other"
    exclude_ignore_case: bool = False
    backfill_ship_points: bool = False
    store_origins: tuple[str, ...] = ("STORE",)
    proxy_prefix: str = "INTERNATIONAL_FD_BULK"
    source_dataset: str = "V2"
    base_charge: str = "BASE FREIGHT"
    tolerance: Decimal = Decimal("0.01")
    sample_limit: int = 100

    def with_scope(self, **changes) -> ReportConfig:
        """Return a copy with the given scope fields overridden."""
        return replace(self, scope=replace(self.scope, **changes))


DEFAULT_CONFIG = ReportConfig()

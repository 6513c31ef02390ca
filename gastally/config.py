"""Audit configuration: market identifiers, rates, tolerances and site filters."""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from decimal import Context, Decimal

from gastally.errors import AuditInputError


@dataclass(frozen=True)
class Market:
    """Source-system identifiers for the audited grid, its hub and its price index."""

    country: str = "BE"
    hub_code: str = "ZTPH"
    hub_feed_name: str = "ZTPH Hub (H-Zone)"
    price_series_keys: str = "ZTP,Day"
    price_column: str = "Index"
    price_package: str = "GasSpotIndex"


class _DecimalSettings:
    """Base class that coerces every field to ``Decimal``, so comparisons at a threshold are exact."""

    def __post_init__(self) -> None:
        for setting in fields(self):
            raw_value = getattr(self, setting.name)
            # With traps disabled, non-numeric strings parse as NaN instead of raising.
            value = Decimal(str(raw_value), Context(traps=[]))
            if not value.is_finite() or value < 0:
                raise AuditInputError(
                    f"{setting.name} must be a number of at least 0, not {raw_value!r}"
                )
            object.__setattr__(self, setting.name, value)


@dataclass(frozen=True)
class Rates(_DecimalSettings):
    """Rates agreed with the grid operator."""

    energy_share: Decimal = Decimal("0.0008")
    trading_fee_eur_mwh: Decimal = Decimal("0.00195")


@dataclass(frozen=True)
class Tolerances(_DecimalSettings):
    """Thresholds for acceptable differences. Fields ending in ``_pct`` are percentages."""

    capacity_pct: Decimal = Decimal("1")
    allocation_dead_band_kwh: Decimal = Decimal("10")
    settlement_kwh: Decimal = Decimal("10")
    settlement_eur: Decimal = Decimal("1")
    settlement_price: Decimal = Decimal("0.0001")
    fee_volume_pct: Decimal = Decimal("1")
    fee_entry_exit_mwh: Decimal = Decimal("0.01")
    energy_qty_pct: Decimal = Decimal("1")
    energy_price: Decimal = Decimal("0.000001")
    energy_idle_qty: Decimal = Decimal("0.0001")
    energy_total_pct: Decimal = Decimal("0.1")
    dispute_eur: Decimal = Decimal("1")


@dataclass(frozen=True)
class Sites:
    """Per-check overrides for the end-user sites, which default to the domestic sites in the sites table.

    The settlement check excludes sites whose code matches a SQL LIKE pattern in ``settlement_omits``, such as
    ``%MILL``. Each list may also be passed as a comma-separated string.
    """

    settlement_sites: tuple[str, ...] | None = None
    energy_sites: tuple[str, ...] | None = None
    settlement_omits: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for setting in fields(self):
            if (raw_value := getattr(self, setting.name)) is not None:
                codes = (
                    filter(None, raw_value.split(","))
                    if isinstance(raw_value, str)
                    else raw_value
                )
                object.__setattr__(self, setting.name, tuple(sorted(set(codes))))


@dataclass(frozen=True)
class AuditConfig:
    """Top-level audit configuration, excluding the input tables."""

    market: Market = field(default_factory=Market)
    rates: Rates = field(default_factory=Rates)
    tolerances: Tolerances = field(default_factory=Tolerances)
    sites: Sites = field(default_factory=Sites)

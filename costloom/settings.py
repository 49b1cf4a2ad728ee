"""Accounting policy settings: currencies, open accounting years, source defaults, alert thresholds and escalations."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from costloom.errors import ConfigurationError

ANNUAL_AVERAGE = "ANNUAL_AVERAGE"
YEAR_END = "YEAR_END"
RATE_POLICIES = (ANNUAL_AVERAGE, YEAR_END)

# Alert severities, most urgent first.
SEVERITIES = ("CRITICAL", "PRIORITY_REVIEW", "WARNING", "DATA_QUALITY")


@dataclass(frozen=True)
class Threshold:
    """Threshold value and severity for an alert rule."""

    value: float
    severity: str

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ConfigurationError(
                f"Unknown severity {self.severity!r}; use one of {SEVERITIES}"
            )


# Default threshold and severity for each alert rule.
DEFAULT_THRESHOLDS = {
    "cost_overrun": Threshold(0, "WARNING"),
    "material_variance": Threshold(10, "PRIORITY_REVIEW"),
    "budget_ahead": Threshold(1.15, "WARNING"),
    "high_overhead": Threshold(45, "WARNING"),
    "missing_revenue": Threshold(0, "DATA_QUALITY"),
    "service_deficit": Threshold(0, "PRIORITY_REVIEW"),
    "negative_margin": Threshold(0, "PRIORITY_REVIEW"),
    "low_cost_recovery": Threshold(0.85, "PRIORITY_REVIEW"),
    "critical_deficit": Threshold(0.7, "CRITICAL"),
    "high_indirect_share": Threshold(60, "WARNING"),
    "revenue_shortfall": Threshold(-5, "WARNING"),
    "data_quality": Threshold(0, "DATA_QUALITY"),
}


@dataclass(frozen=True)
class Escalation:
    """Escalation path and expected response time for an alert."""

    path: str
    response_time: str


# Default escalation policies, keyed by alert rule.
DEFAULT_ESCALATIONS = {
    "cost_overrun": Escalation("Finance Controller", "5 working days"),
    "material_variance": Escalation(
        "Finance Director and Operational Manager", "3 working days"
    ),
    "budget_ahead": Escalation("Finance Controller", "5 working days"),
    "high_overhead": Escalation("Finance Director", "Quarterly review"),
    "missing_revenue": Escalation(
        "Revenue Owner and Finance Controller", "2 working days"
    ),
    "service_deficit": Escalation("Finance Director", "5 working days"),
    "negative_margin": Escalation("Finance and Service Manager", "5 working days"),
    "low_cost_recovery": Escalation("Finance Director", "10 working days"),
    "critical_deficit": Escalation("Port Director and Finance Director", "Same day"),
    "high_indirect_share": Escalation("Finance Controller", "10 working days"),
    "revenue_shortfall": Escalation("Commercial Manager", "5 working days"),
}


@dataclass(frozen=True)
class Settings:
    """Run configuration set by the finance team rather than derived from the data."""

    base_currency: str = "GBP"
    display_currencies: tuple[str, ...] = ("GBP", "EUR", "USD", "XOF")
    max_rate_age_days: int = 400
    annual_rate_policy: str = ANNUAL_AVERAGE

    first_year: int = 2020
    last_year: int = 2026

    ledger_system: str = "ERP"
    ledger_type: str = "AA"
    ledger_currency: str = "GBP"
    ledger_amount_divisor: int = 1
    ledger_amount_multiplier: int = 1

    view_currency: str = "XOF"
    view_amount_multiplier: int = 1
    # Without trimming, strings that differ only in padding are treated as distinct centres, products, etc.
    trim_view_texts: bool = True

    thresholds: Mapping[str, Threshold] = field(default_factory=DEFAULT_THRESHOLDS.copy)
    escalations: Mapping[str, Escalation] = field(
        default_factory=DEFAULT_ESCALATIONS.copy
    )

    def __post_init__(self) -> None:
        if self.annual_rate_policy not in RATE_POLICIES:
            raise ConfigurationError(
                f"Unknown annual rate policy {self.annual_rate_policy!r}"
            )
        if self.first_year > self.last_year:
            raise ConfigurationError("first_year lies after last_year")
        if self.max_rate_age_days < 0 or self.ledger_amount_divisor == 0:
            raise ConfigurationError(
                "max_rate_age_days must not be negative, nor ledger_amount_divisor zero"
            )

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file. A ``thresholds`` or ``escalations`` table fully replaces its defaults."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            for section, entry_cls in (
                ("thresholds", Threshold),
                ("escalations", Escalation),
            ):
                if section in config:
                    config[section] = {
                        rule: entry_cls(**entry)
                        for rule, entry in config[section].items()
                    }
            if "display_currencies" in config:
                config["display_currencies"] = tuple(config["display_currencies"])
            return cls(**config)
        except TypeError as error:
            raise ConfigurationError(f"{path}: {error}") from error


DEFAULTS = Settings()

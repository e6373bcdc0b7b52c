"""Data contracts: declarative checks, validation reports, freshness, quarantine and profiling."""

from martwright.contracts.checks import (
    AcceptedValues,
    Castable,
    Check,
    NotNull,
    Positive,
    PositiveText,
    Relationship,
    RowCheck,
    Rule,
    TableRule,
    Unique,
    WellFormed,
)
from martwright.contracts.runner import (
    Contract,
    ContractViolation,
    Report,
    evaluate,
    run_checks,
)

__all__ = [
    "AcceptedValues",
    "Castable",
    "Check",
    "Contract",
    "ContractViolation",
    "NotNull",
    "Positive",
    "PositiveText",
    "Relationship",
    "Report",
    "RowCheck",
    "Rule",
    "TableRule",
    "Unique",
    "WellFormed",
    "evaluate",
    "run_checks",
]

"""Load contracts from TOML, so producers and consumers can define them without writing Python::

[raw_orders.customer_id]
not_null = true
relationships = "raw_customers.customer_id"

[raw_orders.total_amount]
castable = "decimal(12,2)"
rules = { implausibly_large = "total_amount > 1000000" }
"""

import tomllib
from pathlib import Path

from martwright.contracts import checks
from martwright.contracts.runner import Contract

# Setting name -> factory that builds checks from the column name and the setting's value.
CHECK_FACTORIES = {
    "not_null": lambda column, _: [checks.NotNull(column)],
    "unique": lambda column, _: [checks.Unique(column)],
    "positive": lambda column, _: [checks.Positive(column)],
    "accepted_values": lambda column, values: [
        checks.AcceptedValues(column, tuple(values))
    ],
    "relationships": lambda column, parent: [
        checks.Relationship(column, *parent.split(".", 1))
    ],
    "castable": lambda column, sql_type: [checks.Castable(column, sql_type)],
    "well_formed": lambda column, kind: [checks.WellFormed(column, kind)],
    "rules": lambda column, rules: [
        checks.Rule(column, *rule) for rule in rules.items()
    ],
}


def load_contract(path: str | Path) -> Contract:
    """Load a TOML contract. Reject unknown settings so a typo cannot silently disable a check."""
    contract = {}
    for table, columns in tomllib.loads(Path(path).read_text(encoding="utf-8")).items():
        contract[table] = []
        for column, settings in columns.items():
            for name, value in settings.items():
                if name not in CHECK_FACTORIES:
                    raise ValueError(
                        f"{table}.{column}: {name} is none of {', '.join(CHECK_FACTORIES)}"
                    )
                if value is not False:
                    contract[table] += CHECK_FACTORIES[name](column, value)
    return contract

"""Run the declared data tests and quality gate rules against a warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.jobs import layers
from launchboard.operators import quality
from launchboard.operators.rules import QUALITY_GATE_RULES, MODEL_RULES, SOURCE_RULES
from launchboard.storage.warehouse import Warehouse

SUITES = {"source": SOURCE_RULES, "model": MODEL_RULES, "gate": QUALITY_GATE_RULES}
SUITE_BY_RELATION = {
    rule.relation: suite for suite, rules in SUITES.items() for rule in rules
}


def audit_warehouse(
    warehouse: Warehouse, relations: Collection[str] | None = None
) -> DataFrame:
    """Return the ``failures`` count per rule for the given relations (default: all). Read-only."""
    selected_relations = set(relations or SUITE_BY_RELATION)
    if unknown_relations := selected_relations.difference(SUITE_BY_RELATION):
        raise ValueError(
            f"No rules are declared on {', '.join(sorted(unknown_relations))}."
        )
    rules = [
        rule
        for suite in SUITES.values()
        for rule in suite
        if rule.relation in selected_relations
    ]
    suite_map = F.create_map(
        *(F.lit(name) for pair in SUITE_BY_RELATION.items() for name in pair)
    )
    return quality.evaluate_rules(
        rules, layers.read_stored_relations(warehouse)
    ).select(
        suite_map[F.col("relation")].alias("suite"),
        "relation",
        "rule",
        "column_name",
        "failures",
    )

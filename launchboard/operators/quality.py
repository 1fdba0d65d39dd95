"""Declarative data-quality rules, evaluated together in one Spark query.

Each relation is scanned once. Every row emits a marker listing the row-level rules it violates,
which is pre-aggregated before the shuffle, and its value for each key that a rule checks. All
relations are then unioned into one aggregation that counts each key value per relation, however
many rules use that key. As a result, no rule needs a join and hot keys do not cause skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

WHOLE_ROW = "*"

_ROW_RULE_KINDS = ("not_null", "key_nulls", "non_empty")


@dataclass(frozen=True)
class Rule:
    """A data-quality check on one column of a relation, or on its rows as a whole."""

    relation: str
    kind: str
    column: str
    arguments: tuple[str, ...] = ()
    parent: str | None = None

    @property
    def key(self) -> tuple[str, ...]:
        """The columns the rule groups by; empty for row-level rules."""
        if self.kind in _ROW_RULE_KINDS:
            return ()
        return self.arguments if self.kind == "unique_key" else (self.column,)


def define_rules(
    relation: str,
    *,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    accepted_values: Mapping[str, Sequence[str]] | None = None,
    relationships: Mapping[str, str] | None = None,
    non_empty: bool = False,
    key_nulls: Sequence[str] = (),
    unique_key: Sequence[str] = (),
) -> list[Rule]:
    """Declare the rules for a relation. Each kind counts the following as one failure:

    - ``not_null``: a row with a null in the column.
    - ``unique``: a non-null value that occurs more than once.
    - ``accepted_values``: a distinct non-null value that is not in the column's allowed list.
    - ``relationships``: a row whose non-null value is not in the parent relation's same column.
    - ``non_empty``: a relation with no rows.
    - ``key_nulls``: a row with a null in any of the columns.
    - ``unique_key``: a composite key value that occurs more than once.
    """
    rules = [Rule(relation, "not_null", column) for column in not_null]
    rules += [Rule(relation, "unique", column) for column in unique]
    for column, values in (accepted_values or {}).items():
        rules.append(Rule(relation, "accepted_values", column, tuple(values)))
    for column, parent in (relationships or {}).items():
        rules.append(Rule(relation, "relationships", column, parent=parent))
    if non_empty:
        rules.append(Rule(relation, "non_empty", WHOLE_ROW))
    if key_nulls:
        rules.append(Rule(relation, "key_nulls", WHOLE_ROW, tuple(key_nulls)))
    if unique_key:
        rules.append(Rule(relation, "unique_key", WHOLE_ROW, tuple(unique_key)))
    return rules


def evaluate_rules(
    rules: Sequence[Rule], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per rule with its ``failures`` and ``rows_affected`` counts."""
    # Add a zero-count row per rule so that rules with no violations still appear in the result.
    spark = relations[rules[0].relation].sparkSession
    zero_counts_df = spark.range(len(rules), numPartitions=1).select(
        F.col("id").cast("int").alias("rule_no"),
        F.lit(0).alias("failures"),
        F.lit(0).alias("rows"),
    )
    totals_df = (
        _find_violations(rules, relations)
        .select("rule_no", "failures", "rows")
        .unionByName(zero_counts_df)
        .groupBy("rule_no")
        .agg(F.sum("failures").alias("failures"), F.sum("rows").alias("rows"))
    )
    is_non_empty_rule = _is_rule_kind(rules, "non_empty")
    empty_flag = (F.col("rows") == 0).cast("bigint")
    return totals_df.select(
        *_rule_metadata_columns(rules),
        F.when(is_non_empty_rule, empty_flag)
        .otherwise(F.col("failures"))
        .alias("failures"),
        F.when(is_non_empty_rule, 0).otherwise(F.col("rows")).alias("rows_affected"),
    )


def find_failing_values(
    rules: Sequence[Rule], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each failing value with its row count. Null checks report a null ``bad_value``."""
    is_null_check = _is_rule_kind(rules, "not_null", "key_nulls")
    return (
        _find_violations(rules, relations)
        .filter(~_is_rule_kind(rules, "non_empty"))
        .groupBy(
            *_rule_metadata_columns(rules),
            F.when(~is_null_check, F.col("value")).alias("bad_value"),
        )
        .agg(F.sum("rows").alias("rows_affected"))
    )


def format_failures(results: Sequence[Row]) -> str:
    """Format rows collected from :func:`evaluate_rules` as one line for an error message."""
    return ", ".join(
        f"{row.rule} on {row.relation}.{row.column_name} ({row.failures})"
        for row in sorted(results)
    )


def _find_violations(
    rules: Sequence[Rule], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the values that violate each rule, with their ``rows`` and ``failures`` counts."""
    relations_by_key: dict[tuple[str, ...], set[str]] = {}
    for rule in rules:
        relations_by_key.setdefault(rule.key, set()).update(
            filter(None, (rule.relation, rule.parent))
        )
    keys = list(relations_by_key)
    relation_names = sorted(set().union(*relations_by_key.values()))

    def unpivot_keys(name: str) -> DataFrame:
        stack_args = []
        for key in (key for key in keys if name in relations_by_key[key]):
            numeric_value = F.lit(None)
            text_value = F.lit(None)
            if not key:
                text_value = _violated_row_rules(rules, name)
            elif len(key) > 1:
                text_value = F.to_json(F.struct(*key))
            elif all(
                _is_integral(relations[relation], *key)
                for relation in relations_by_key[key]
            ):
                numeric_value = F.col(*key)
            else:
                text_value = F.col(*key)
            stack_args += [
                F.lit(keys.index(key)),
                numeric_value.cast("long"),
                text_value.cast("string"),
            ]
        stacked = F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
            "key_no", "number", "text"
        )
        return relations[name].select(
            F.lit(relation_names.index(name)).alias("relation_no"), stacked
        )

    def count_col_name(name: str) -> str:
        return f"rows_{relation_names.index(name)}"

    def count_violating_rows(rule_no: int, rule: Rule) -> Column:
        count_col = count_col_name(rule.relation)
        is_applicable = F.expr(f"key_no = {keys.index(rule.key)} AND {count_col} > 0")
        parent_count_col = rule.parent and count_col_name(rule.parent)
        return F.when(
            is_applicable & _is_violation(rule_no, rule, count_col, parent_count_col),
            F.col(count_col),
        )

    counts = (
        F.count_if(F.col("relation_no") == relation_names.index(name))
        for name in relation_names
    )
    violations = [
        count_violating_rows(rule_no, rule) for rule_no, rule in enumerate(rules)
    ]
    key_violations = [
        violation for violation, rule in zip(violations, rules, strict=True) if rule.key
    ]
    is_row_marker = F.col("key_no").isin([keys.index(())] if () in keys else [])
    is_per_value_rule = _is_rule_kind(rules, "unique", "unique_key", "accepted_values")
    return (
        reduce(DataFrame.union, map(unpivot_keys, relation_names))
        .filter(F.isnotnull("number") | F.isnotnull("text"))
        .groupBy("key_no", "number", "text")
        .agg(
            *(
                count.alias(count_col_name(name))
                for count, name in zip(counts, relation_names, strict=True)
            )
        )
        .filter(is_row_marker | F.isnotnull(F.coalesce(*key_violations, F.lit(None))))
        .select(
            F.coalesce("text", F.col("number").cast("string")).alias("value"),
            F.posexplode(F.array(*violations)).alias("rule_no", "rows"),
        )
        .filter(F.isnotnull("rows"))
        .withColumn("failures", F.when(is_per_value_rule, 1).otherwise(F.col("rows")))
    )


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _violated_row_rules(rules: Sequence[Rule], relation: str) -> Column:
    """Return the comma-separated indexes of the null checks a row fails; empty for a valid row."""
    violated_rule_nos = (
        F.when(
            reduce(or_, map(F.isnull, rule.arguments or [rule.column])), str(rule_no)
        )
        for rule_no, rule in enumerate(rules)
        if rule.relation == relation and rule.kind in ("not_null", "key_nulls")
    )
    return F.concat_ws(",", *violated_rule_nos)


def _is_violation(
    rule_no: int, rule: Rule, count_col: str, parent_count_col: str | None
) -> Column:
    """Check whether a value violates a rule, given its row counts in the relation and the parent."""
    match rule.kind:
        case "not_null" | "key_nulls":
            return F.expr(f"find_in_set('{rule_no}', text) > 0")
        case "non_empty":
            return F.lit(True)
        case "unique" | "unique_key":
            return F.col(count_col) > 1
        case "relationships":
            return F.col(parent_count_col) == 0
        case "accepted_values":
            return ~F.coalesce("text", F.col("number").cast("string")).isin(
                *rule.arguments
            )
    raise ValueError(f"Unknown kind of rule: {rule.kind}")


def _is_rule_kind(rules: Sequence[Rule], *kinds: str) -> Column:
    return F.col("rule_no").isin(
        [rule_no for rule_no, rule in enumerate(rules) if rule.kind in kinds]
    )


def _rule_metadata_columns(rules: Sequence[Rule]) -> list[Column]:
    metadata = {
        "relation": [rule.relation for rule in rules],
        "rule": [rule.kind for rule in rules],
        "column_name": [rule.column for rule in rules],
    }
    return [
        F.get(F.lit(values), "rule_no").alias(name) for name, values in metadata.items()
    ]

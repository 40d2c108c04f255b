"""Data quality expectations that warn, drop rows or fail the update on a violation."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Expectation:
    """A named SQL condition that every row should satisfy. A null result is a violation.

    A violating row is counted and kept (``warn``), is counted and dropped (``drop``), or aborts
    the update (``fail``).
    """

    name: str
    condition: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"rule {self.name}: action {self.action!r} is not one of {ACTIONS}"
            )

    def holds(self) -> Column:
        """Return a non-null boolean column that is true for rows satisfying the condition."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


class ExpectationFailed(Exception):
    """Raised when an update is aborted because a row violates a ``fail`` rule."""

    def __init__(self, rule: Expectation):
        super().__init__(
            f"a row breaks the quality rule '{rule.name}': {rule.condition}"
        )
        self.rule = rule


def enforce_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Apply the ``drop`` and ``fail`` rules to a batch or streaming DataFrame.

    Both are combined into one predicate. The optimizer would prune a ``fail`` check in an unused
    column, and could reorder one in a separate filter to run after the ``drop`` filter.
    """
    predicate = reduce(
        and_, (rule.holds() for rule in rules if rule.action == "drop"), F.lit(True)
    )
    for rule in reversed(rules):
        if rule.action == "fail":
            error = F.raise_error(F.lit(str(ExpectationFailed(rule))))
            predicate = F.when(rule.holds(), predicate).otherwise(error)
    return df.filter(predicate)


@contextmanager
def naming_failures(rules: Sequence[Expectation]) -> Iterator[None]:
    """Re-raise job failures caused by ``enforce_expectations`` as ``ExpectationFailed``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for failure in map(ExpectationFailed, rules):
            if f"[USER_RAISED_EXCEPTION] {failure}" in str(error):
                raise failure from error
        raise


def violated_warn_rules(rules: Sequence[Expectation]) -> Column:
    """Return the comma-separated names of the ``warn`` rules a row violates, in rule order."""
    violations = [
        F.when(~rule.holds(), rule.name) for rule in rules if rule.action == "warn"
    ]
    return F.concat_ws(",", *violations)


def expectation_aggregates(rules: Sequence[Expectation]) -> list[Column]:
    """Build the ``agg`` or ``observe`` metrics consumed by ``build_expectation_results``."""
    pass_counts = [
        F.count_if(rule.holds()).alias(f"passed_{i}") for i, rule in enumerate(rules)
    ]
    return [F.count("*").alias("rows"), *pass_counts]


def build_expectation_results(
    rules: Sequence[Expectation], metrics: Mapping
) -> list[dict]:
    """Build one result per rule from ``expectation_aggregates`` metrics (numbers or columns)."""
    return [
        {
            "rule_name": rule.name,
            "action": rule.action,
            "passed": metrics[f"passed_{i}"],
            "failed": metrics["rows"] - metrics[f"passed_{i}"],
        }
        for i, rule in enumerate(rules)
    ]


def evaluate_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Count passed and failed rows for each rule independently, in a single pass."""
    metrics = df.agg(*expectation_aggregates(rules))
    result_structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in result.items()))
        for result in build_expectation_results(
            rules, {name: metrics[name] for name in metrics.columns}
        )
    ]
    return metrics.select(F.inline(F.array(*result_structs)))


def build_expectation_log(
    spark: SparkSession, updates: Sequence[list[dict]]
) -> DataFrame:
    """Build a DataFrame of a table's recorded expectation results, numbering updates from 1."""
    rows = [
        {"update_no": update_no, **result}
        for update_no, results in enumerate(updates, start=1)
        for result in results
    ]
    schema = (
        "update_no int, rule_name string, action string, passed bigint, failed bigint"
    )
    return spark.createDataFrame(rows, schema)

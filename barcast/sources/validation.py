"""Row-level validation that splits an input into valid and quarantined rows."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

# Ordered mapping of failure reason to the condition a row must meet. False or null fails the check.
Checks = Mapping[str, Column]


def passes_checks(checks: Checks) -> Column:
    """Combine the checks with a plain AND, so Spark can push the predicate down to the file scan."""
    return reduce(operator.and_, checks.values())


def with_failure_reason(df: DataFrame, checks: Checks) -> DataFrame:
    """Add a ``reason`` column with the first failed check, or null for a valid row."""
    failure_reasons = [
        when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    ]
    return df.withColumn("reason", coalesce(*failure_reasons))


def filter_failing_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that fail any check, with their failure reason."""
    return with_failure_reason(
        df.filter(~passes_checks(checks).eqNullSafe(True)), checks
    )

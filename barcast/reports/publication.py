"""Data quality checks for staged runs, following the write-audit-publish pattern.

A run overwrites all output for its date, so a rerun during an outage or on mis-scaled prices could
replace good data with bad. The gate reads back the staged files and blocks such runs from publication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    to_json,
    when,
)

from barcast.functions.display import DISPLAY_FIELDS
from barcast.sinks.outputs import RUN_KEY, RUN_SCHEMA, Outputs, RunSnapshot


@dataclass(frozen=True)
class PublicationGate:
    """Validate a run against its baseline, the run that stays visible if publication is blocked.

    A forecast is an outlier (``wild_forecasts``) if its absolute return exceeds ``max_return`` percent. It is
    a price jump if the ratio of its price to the baseline's is above ``max_price_ratio`` or below its inverse.
    Individual symbols can split or rally, so these only block a run when their share exceeds ``max_odd_share``.
    """

    max_lost_share: float = 0.25
    max_odd_share: float = 0.05
    max_return: float = 30.0
    max_price_ratio: float = 2.0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_lost_share <= 1
            and 0 <= self.max_odd_share <= 1
            and self.max_price_ratio >= 1
        ):
            raise ValueError(
                "shares must lie between 0 and 1, and the price ratio must be at least 1"
            )

    def __call__(self, staged: RunSnapshot, outputs: Outputs) -> DataFrame:
        """Return the violations in ``staged`` (job_version, as_of, rule, detail). An empty result allows publication."""
        run_pairs = [
            (run, baseline)
            for run in staged.attempts
            if (baseline := outputs.baseline(run))
        ]
        date_rows = [
            (run.job_version, baseline.as_of, run.as_of) for run, baseline in run_pairs
        ]
        # Small enough to broadcast: one row per staged date.
        date_lookup = broadcast(
            outputs.spark.createDataFrame(date_rows, f"{RUN_SCHEMA}, staged_as_of date")
        )
        baselines = (
            outputs.runs(sorted({baseline for _, baseline in run_pairs}))
            .forecasts()
            .join(date_lookup, list(RUN_KEY))
        )
        comparison = self.compare(
            staged.forecasts(),
            baselines.withColumn("as_of", col("staged_as_of")),
            RUN_KEY,
        )
        counts_json = to_json(
            struct(*comparison.drop(*RUN_KEY, *self._rules()).columns)
        )
        violations = _rule_violations(
            comparison, counts_json, {rule: col(rule) for rule in self._rules()}
        )
        return violations.union(find_inconsistencies(staged))

    def compare(
        self, forecasts: DataFrame, baselines: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Compare each run with its baseline, returning counts and a violation flag per rule.

        Rows in ``baselines`` must have the ``key`` of the run being checked. Rows are joined on run and
        symbol and then only counted, so no task holds a whole run.
        """
        price = col("predicted_price")
        baseline_price = col("baseline_price")
        current = forecasts.select(
            *key, "symbol", "predicted_return", price, lit(True).alias("in_run")
        )
        previous = baselines.select(
            *key,
            "symbol",
            price.alias("baseline_price"),
            lit(True).alias("in_baseline"),
        )
        is_jump = (price > self.max_price_ratio * baseline_price) | (
            baseline_price > self.max_price_ratio * price
        )
        counts = (
            current.join(previous, [*key, "symbol"], "full")
            .groupBy(*key)
            .agg(
                count("in_run").alias("symbols"),
                count("in_baseline").alias("baseline_symbols"),
                count_if(isnull("in_run")).alias("lost_symbols"),
                count_if(isnull("in_baseline")).alias("new_symbols"),
                count_if(F.abs("predicted_return") > self.max_return).alias(
                    "wild_forecasts"
                ),
                count_if(is_jump).alias("price_jumps"),
            )
        )
        return counts.withColumns(self._rules())

    def replay(self, records: DataFrame) -> DataFrame:
        """Apply ``compare`` to a stored table of logged forecasts to show how often the rules would trigger.

        Each run's baseline is the previous run of the same version. That is the run readers actually saw,
        since no runs were blocked at the time.
        """
        window = Window.partitionBy("job_version").orderBy("started_at", "run_id")
        runs = records.select("run_id", *RUN_KEY, "started_at").distinct()
        runs = runs.select(
            "run_id", *RUN_KEY, lag("run_id").over(window).alias("baseline_run_id")
        )
        baselines = records.select(
            col("run_id").alias("baseline_run_id"), "symbol", "predicted_price"
        )
        comparison = self.compare(
            records, baselines.join(runs, "baseline_run_id"), ["run_id"]
        )
        return runs.join(comparison, "run_id").withColumn(
            "held", greatest(*self._rules())
        )

    def _rules(self) -> dict[str, Column]:
        matched_count = col("symbols") - col("new_symbols")
        return {
            "too_many_lost": col("lost_symbols")
            > self.max_lost_share * col("baseline_symbols"),
            "too_many_wild": col("wild_forecasts")
            > self.max_odd_share * col("symbols"),
            "too_many_jumps": col("price_jumps") > self.max_odd_share * matched_count,
        }


def find_inconsistencies(runs: RunSnapshot) -> DataFrame:
    """Find inconsistencies between a run's stored tables, such as those caused by a missing or duplicate file.

    Each symbol must have one forecast and one matching payload record. Each ticker must be either
    published or rejected exactly once, and published tickers must have lineage. The ``detail`` column
    contains the affected symbol or ticker.
    """
    record = struct(*DISPLAY_FIELDS)
    forecasts = runs.forecasts()
    stored_records = forecasts.select(*RUN_KEY, "symbol", record.alias("stored"))
    payload_records = runs.payload_records().select(
        *RUN_KEY, "symbol", record.alias("sent")
    )
    symbols = (
        stored_records.unionByName(payload_records, allowMissingColumns=True)
        .groupBy(*RUN_KEY, "symbol")
        .agg(
            count("stored").alias("forecasts"),
            count("sent").alias("records"),
            (F.max("stored") != F.max("sent")).alias("differs"),
        )
    )
    symbol_rules = {
        "symbol_repeated": expr("forecasts > 1 OR records > 1"),
        "not_in_payload": expr("records = 0"),
        "only_in_payload": expr("forecasts = 0"),
        "payload_differs": col("differs"),
    }

    def tag_rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select(*RUN_KEY, "ticker", lit(kind).alias("kind"))

    outcomes = tag_rows(forecasts, "published").union(
        tag_rows(runs.rejects(), "rejected")
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(kind)
        for kind in ("published", "rejected", "traced")
    ]
    tickers = (
        outcomes.union(tag_rows(runs.lineage(), "traced"))
        .groupBy(*RUN_KEY, "ticker")
        .agg(*count_exprs)
    )
    ticker_rules = {
        "no_outcome": expr("published + rejected = 0"),
        "several_outcomes": expr("published + rejected > 1"),
        "no_lineage": expr("published > 0 AND traced = 0"),
    }
    return _rule_violations(symbols, col("symbol"), symbol_rules).union(
        _rule_violations(tickers, col("ticker"), ticker_rules)
    )


def _rule_violations(
    df: DataFrame, detail: Column, rules: dict[str, Column]
) -> DataFrame:
    violated_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return df.select(
        *RUN_KEY, explode(violated_rules).alias("rule"), detail.alias("detail")
    )

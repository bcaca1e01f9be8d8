"""Build a job's model inputs in stages, from the bars of listed tickers to one row per ticker.

Every stage is a window or aggregation keyed by ticker, so the cleaned bars are shuffled only once.
"""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    first,
    isnull,
    last,
    lit,
    max_by,
    when,
    xxhash64,
)

from barcast.operators import scaling, screens, sequences
from barcast.plans.jobs import MARKET_FEATURES, ForecastJob
from barcast.plans.run_data import RunData
from barcast.runtime import materialize
from barcast.sources.prices import BAR_KEY, BAR_VALUES


class Dataset:
    """Feature pipeline stages for all listed tickers, or for a given subset.

    If ``traced`` is set, each ticker gets an input_digest, a hash of all its bar values and market
    features. Matching digests indicate that two runs read the same data for that ticker.
    """

    def __init__(
        self,
        job: ForecastJob,
        data: RunData,
        listed: DataFrame | None = None,
        traced: bool = False,
    ):
        self.job = job
        self.data = data
        self.traced = traced
        self.listed = materialize(
            data.listed(job.default_tickers) if listed is None else listed
        )

    @classmethod
    def for_models(
        cls, job: ForecastJob, data: RunData, models: DataFrame, traced: bool = False
    ) -> "Dataset":
        """Create a dataset limited to the listed tickers in ``models``, since no others can be scored."""
        model_tickers = models.select("ticker").distinct()
        return cls(
            job,
            data,
            screens.restrict_to_universe(
                data.listed(job.default_tickers), model_tickers
            ),
            traced,
        )

    def bars(self) -> DataFrame:
        """Return the listed tickers' bars within the lookback. Indicators use no earlier history."""
        return self.job.select_bars(
            self.data, BAR_VALUES if self.traced else self.job.bar_values, self.listed
        )

    def features(self) -> DataFrame:
        """Return the training table: complete rows for the tickers that pass all checks."""
        return _usable(self._featured).select(
            *BAR_KEY, *self.job.features, *self.job.outcomes
        )

    def scalers(self) -> DataFrame:
        """Fit scalers on the full training table, including rows that are later held out."""
        return scaling.fit_scalers(self.features(), self.job.scaled_columns)

    def scaled(self) -> DataFrame:
        """Return the training table as a standardized ``features`` vector and a label ``y``."""
        return _usable(self._scaled).select(*BAR_KEY, "features", "y")

    def sequences(self) -> DataFrame:
        """Return one row per sample, with its input window x, label y and is_train flag."""
        samples = sequences.make_sequences(
            self.scaled(), self.job.steps, self.job.label_gap
        )
        split_samples = sequences.chronological_split(samples, self.job.train_share)
        return split_samples.select(*BAR_KEY, "x", "y", "is_train")

    def tickers(self, train_fraction: Fraction | None = None) -> DataFrame:
        """Return one row of model inputs per ticker in the training table.

        Each row holds the packed samples; the scoring window x (null if incomplete) and its end_date;
        label_mean and label_scale; last_date and last_close; and the job's context columns.
        """
        return self._summaries(train_fraction).filter(isnull("stage"))

    def roster(self, for_training: bool = True) -> DataFrame:
        """Return model inputs for every listed ticker, with a stage and reason for skipped tickers.

        Scoring saved models needs no samples, so ``for_training=False`` omits the sample columns and check.
        """
        roster = self._with_verdicts(self._summaries(), for_training)
        return roster if for_training else roster.drop(*sequences.SAMPLE_COLUMNS)

    def digest(self) -> DataFrame:
        """Return a lightweight roster with the ``samples`` count and the window's latest ``features``.

        Values are read from each ticker's latest bar to avoid collecting its history into arrays.
        """
        ticker_window = self.data.timeline.whole
        in_window = col("in_window")
        is_scorable = in_window & screens.is_complete(self.job.features)
        latest_bars = self._scaled.withColumns(
            {
                "row_count": count_if("complete").over(ticker_window),
                "has_window": count_if(is_scorable).over(ticker_window)
                == self.job.steps,
                "features": last(
                    when(in_window, col("features")), ignorenulls=True
                ).over(ticker_window),
                "last_date": col("bar_date"),
                "last_close": col("close_px"),
            }
        ).filter("is_last")
        summary_columns = [
            "bars",
            "stage",
            "last_date",
            "last_close",
            "samples",
            "features",
        ]
        return self._with_verdicts(latest_bars).select(
            *self.data.timeline.key, *summary_columns
        )

    def _with_verdicts(
        self, summaries: DataFrame, for_training: bool = True
    ) -> DataFrame:
        job = self.job
        window_count = col("row_count") - (job.steps + job.label_gap - 1)
        sample_count = sequences.training_size(window_count, job.train_share)
        stage = coalesce(
            when(self.data.may_lack_a_file(job.bar_source()), "file_failed"),
            when(job.bar_source().isin(list(self.data.outages)), "source_failed"),
            when(isnull("bars"), "no_bars"),
            "stage",
            when((sample_count < 1) & for_training, "split"),
            when(~col("has_window"), "window"),
        )
        # Spark's size estimates assume one element per array. Force a sort-merge join to prevent a broadcast.
        return (
            self.listed.join(
                summaries.hint("merge"), list(self.data.timeline.key), "left"
            )
            .withColumns(
                {
                    "stage": stage,
                    "bars": coalesce("bars", lit(0)),
                    "samples": sample_count,
                }
            )
            .withColumn("reason", self._reason())
        )

    @cached_property
    def _featured(self) -> DataFrame:
        """Bars with features, scalers, a ``complete`` flag and the ``stage`` that rejected the ticker, if any."""
        job, timeline = self.job, self.data.timeline
        below_min_bars = ~screens.has_min_history(job.min_bars, timeline)
        screened_bars = job.with_screen(
            self.data.in_series(self.bars(), self.listed), timeline
        ).withColumns(
            {
                "bars": timeline.length(),
                "stage": when(below_min_bars, "history").when(
                    ~col("screened"), "screen"
                ),
                "is_last": timeline.in_tail(1),
            }
        )
        # Keep one row per skipped ticker so that it can be reported without a second pass.
        filtered_bars = screened_bars.filter(isnull("stage") | col("is_last"))
        is_complete = screens.is_complete([*job.features, *job.outcomes])
        below_min_rows = ~screens.has_min_valid_rows(
            col("complete"), job.min_rows, timeline
        )
        return (
            job.with_features(filtered_bars, self.data)
            .withColumn("complete", is_complete)
            .transform(scaling.with_scalers, job.scaled_columns, "complete", timeline)
            .withColumn("stage", coalesce("stage", when(below_min_rows, "valid_rows")))
        )

    @cached_property
    def _scaled(self) -> DataFrame:
        job, is_complete = self.job, col("complete")
        if job.label in job.scaled_columns:
            y = scaling.scaled(job.label)
            mean = col(f"{job.label}_mean")
            scale = col(f"{job.label}_scale")
        else:
            y = col(job.label).cast("double")
            mean = lit(0.0)
            scale = lit(1.0)
        is_scorable = None if job.scores_unlabelled_bars else is_complete
        return self._featured.withColumns(
            {
                "features": scaling.assemble_features(job.features),
                "y": y,
                "label_mean": mean,
                "label_scale": scale,
                "in_window": self.data.timeline.in_tail(job.steps, is_scorable),
            }
        )

    def _summaries(self, train_fraction: Fraction | None = None) -> DataFrame:
        job = self.job
        is_complete = col("complete")
        in_window = col("in_window")
        aggregates = {
            "row_count": count_if(is_complete),
            "features": sequences.collect_in_order(is_complete, "features")["features"],
            "outcomes": sequences.collect_in_order(is_complete, "y", job.label),
            "x": sequences.collect_in_order(in_window, "features")["features"],
            "has_window": count_if(in_window & screens.is_complete(job.features))
            == job.steps,
            "end_date": F.max(when(in_window, col("bar_date"))),
            "label_mean": first("label_mean"),
            "label_scale": first("label_scale"),
            "last_date": F.max("bar_date"),
            "last_close": max_by("close_px", "bar_date"),
            **job.context(is_complete),
        }
        if self.traced:
            market_features = [name for name in job.features if name in MARKET_FEATURES]
            aggregates["input_digest"] = bit_xor(
                xxhash64("bar_date", *BAR_VALUES, *market_features)
            )
        fraction = job.train_share if train_fraction is None else train_fraction
        return (
            self._scaled.groupBy(*self.data.timeline.key, "bars", "stage")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .withColumn("x", when(col("has_window"), col("x")))
            .transform(
                sequences.with_packed_samples, job.steps, fraction, job.label_gap
            )
            .drop("features", "outcomes")
        )

    def _reason(self) -> Column:
        job = self.job
        reasons = {
            "file_failed": "a file that may hold some of its bars could not be read",
            "source_failed": "the source of its bars could not be read",
            "no_bars": "no valid bar within the lookback",
            "history": f"fewer than {job.min_bars} bars within the lookback",
            "screen": f"no volume spike in the last {screens.RECENT_BARS} bars",
            "valid_rows": f"fewer than {job.min_rows} bars have all features and a label",
            "split": "no sample is left to train on after the split",
            "window": f"a feature is missing in the last {job.steps} bars",
        }
        stage = col("stage")
        return coalesce(
            *(when(stage == name, message) for name, message in reasons.items())
        )


def _usable(bars: DataFrame) -> DataFrame:
    return bars.filter(isnull("stage") & col("complete"))

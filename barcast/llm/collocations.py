"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    transform,
)

from barcast.llm.frames import salt, salted_join, store
from barcast.llm.phrase_counts import PhraseCounter

SCORE_SCALE = 1000
# Products of counts below 10**17 are exact within Spark's 38-digit decimal precision.
EXACT_DECIMAL_TYPE = "decimal(17, 0)"


@dataclass(frozen=True)
class CollocationMiner:
    """Ranks the frequent multi-word phrases found by ``counter``, per language.

    A phrase is dropped if a longer frequent phrase containing it has at least ``absorbed_percent`` of its count.
    """

    counter: PhraseCounter = PhraseCounter()
    absorbed_percent: int = 100

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return lang, phrase, a (phrase count), l and r (part counts), n (language word count) and score.

        The score is the minimum of floor(1000 * a * n / (l * r)) over all split points; ties go to the
        earliest split. See ``PhraseCounter.counts`` for how nulls, duplicate rows, long texts and other
        columns are handled. Input with no frequent phrases, including empty input, yields no rows.
        """
        return self.score_counts(store(self.counter.counts(docs), "phrases"))

    def top(self, docs: DataFrame, per_language: int = 2000) -> DataFrame:
        """Return the top phrases per language, with a 1-based ``rank`` by score, then count, then phrase bytes."""
        ranked_df = self.scores(docs).withColumn("salt", salt("phrase"))
        # Take the top N per salt bucket first, so that no single task sorts an entire language.
        for partition_cols in (["lang", "salt"], ["lang"]):
            rank_window = Window.partitionBy(*partition_cols).orderBy(
                desc("score"), desc("a"), "phrase"
            )
            ranked_df = ranked_df.withColumn(
                "rank", row_number().over(rank_window)
            ).filter(col("rank") <= per_language)
        return ranked_df.select(
            "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
        )

    def score_counts(self, counts_df: DataFrame) -> DataFrame:
        """Compute ``scores`` from materialised ``PhraseCounter.counts`` output, which must include all subphrases."""
        candidates_df = self._unabsorbed(
            counts_df.filter("words >= 2").withColumnRenamed("count", "a")
        )
        split_points = sequence(lit(1), col("words") - 1)
        parts = array_distinct(
            concat(
                array(lit("")),
                transform(split_points, _phrase_prefix),
                transform(split_points, _phrase_suffix),
            )
        )
        parts_df = candidates_df.withColumn("part", explode(parts)).withColumn(
            "key", struct("lang", "part")
        )
        lookup_df = counts_df.select(
            struct("lang", col("phrase").alias("part")).alias("key"), "count"
        )
        scored_df = (
            salted_join(parts_df, lookup_df, "key", salt_by="phrase", how="inner")
            .groupBy("lang", "phrase", "words", "a")
            .agg(
                map_from_entries(collect_list(struct("part", "count"))).alias("counts")
            )
            .withColumn("n", col("counts")[""])
            .withColumn("cut", array_min(transform(split_points, _score_split)))
        )
        return scored_df.select(
            "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
        )

    def _unabsorbed(self, candidates_df: DataFrame) -> DataFrame:
        """Drop subsumed phrases. Checking one-word extensions suffices, as longer ones cannot be more frequent."""
        subphrase = explode(
            array(_phrase_prefix(col("words") - 1), _phrase_suffix(lit(1)))
        )
        extensions_df = candidates_df.filter("words > 2").select(
            "lang", subphrase.alias("phrase"), "a"
        )
        max_counts_df = extensions_df.groupBy("lang", "phrase").agg(
            F.max("a").alias("longer")
        )
        is_subsumed = (
            col("longer").cast(EXACT_DECIMAL_TYPE) * 100
            >= col("a").cast(EXACT_DECIMAL_TYPE) * self.absorbed_percent
        )
        return (
            candidates_df.join(max_counts_df, ["lang", "phrase"], "left")
            .filter(~is_subsumed.eqNullSafe(True))
            .drop("longer")
        )


def _phrase_prefix(cut: Column) -> Column:
    return call_function("substring_index", col("phrase"), lit(" "), cut)


def _phrase_suffix(cut: Column) -> Column:
    return call_function("substring_index", col("phrase"), lit(" "), cut - col("words"))


def _score_split(cut: Column) -> Column:
    left_count = col("counts")[_phrase_prefix(cut)]
    right_count = col("counts")[_phrase_suffix(cut)]
    numerator = (
        col("a").cast(EXACT_DECIMAL_TYPE)
        * col("n").cast(EXACT_DECIMAL_TYPE)
        * SCORE_SCALE
    )
    score = call_function(
        "div",
        numerator,
        left_count.cast(EXACT_DECIMAL_TYPE) * right_count.cast(EXACT_DECIMAL_TYPE),
    )
    return struct(
        score.alias("score"),
        cut.alias("cut"),
        left_count.alias("l"),
        right_count.alias("r"),
    )

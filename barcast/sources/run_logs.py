"""Ensemble member predictions and saved models from previous runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, when

from barcast.operators.latest import latest_per_key


def latest_attempts(outputs: DataFrame, n_members: int) -> DataFrame:
    """Return the latest attempt, valid or not, of members 0 to ``n_members - 1`` per run and ticker.

    ``attempts`` is an array in member order, with null for a member that produced no output.
    last_output_id is the maximum over all the ticker's outputs in the run. This is a single aggregation,
    so it works on both streaming and batch DataFrames.
    """
    attempt = struct("produced_at", "output_id", "prediction")
    member_no = col("member_no")
    latest_by_member = [F.max(when(member_no == i, attempt)) for i in range(n_members)]
    return outputs.groupBy("run_id", "ticker").agg(
        array(*latest_by_member).alias("attempts"),
        F.max("output_id").alias("last_output_id"),
    )


def latest_models(stored_models: DataFrame, version: str) -> DataFrame:
    """Return a version's latest saved model per ticker and member, even if it is corrupt."""
    version_models = stored_models.filter(col("job_version") == version)
    latest = latest_per_key(
        version_models, ["ticker", "member_no"], ["trained_at", "model_id"]
    )
    return latest.select("ticker", "member_no", "model_id", "weights")

"""Tests for holding runs that fail quality checks, releasing held runs and withdrawing published runs."""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit

from barcast import files
from barcast.cli import main
from barcast.plans.forecast import run_forecasts
from barcast.queries import AS_OF, RUN_TIME
from barcast.reports.publication import PublicationGate, find_inconsistencies
from barcast.sinks.outputs import Outputs, JobResults, RunStatus
from tests.quick_jobs import QUICK_JOBS

ONE_DAY = dt.timedelta(days=1)
# Synthetic symbols that include JSON delimiters and characters that need escaping.
SYMBOLS = ["005930", "AAA", '{"}', "한\n,"]


@pytest.fixture
def gated(outputs) -> Outputs:
    return replace(outputs, gate=PublicationGate())


def results(
    spark, symbols=SYMBOLS, price: float = 10.0, change: float = 1.0
) -> JobResults:
    df = (
        spark.range(1)
        .select(explode(lit(symbols)).alias("symbol"))
        .withColumn("ticker", col("symbol"))
    )
    values = {"predicted_price": price, "predicted_return": change}
    values |= {
        "pred": f"${price}",
        "expected_return": f"{change}%",
        "confidence": "50.0점",
    }
    df = df.withColumns({name: lit(value) for name, value in values.items()})
    return JobResults(df, df.limit(0), df)


def publish(outputs: Outputs, as_of: dt.date = AS_OF, **result_kwargs) -> RunStatus:
    return outputs.publish(
        outputs.begin("v1", [as_of]), results(outputs.spark, **result_kwargs)
    )[0]


def get_current_predicted_prices(outputs: Outputs) -> list[float]:
    return [
        row.predicted_price
        for row in outputs.current(as_of=AS_OF).forecasts().collect()
    ]


def test_run_failing_quality_checks_is_held_released_and_withdrawn(gated):
    assert publish(gated) is RunStatus.PUBLISHED and gated.findings().isEmpty()
    assert (
        publish(gated, symbols=SYMBOLS[:2], price=21.0, change=-31.0) is RunStatus.HELD
    )
    assert (
        gated.status("v1", AS_OF) is RunStatus.HELD
        and get_current_predicted_prices(gated) == [10.0] * 4
    )
    findings = {row.rule: json.loads(row.detail) for row in gated.findings().collect()}
    assert set(findings) == {"too_many_lost", "too_many_wild", "too_many_jumps"}
    assert list(findings["too_many_lost"].values()) == [2, 4, 2, 0, 2, 2]

    cli_args = [f"--output={gated.folder}", "--job=v1", f"--as-of={AS_OF}"]
    main(["release", *cli_args])
    assert (
        gated.status("v1", AS_OF) is RunStatus.PUBLISHED
        and get_current_predicted_prices(gated) == [21.0] * 2
    )
    main(["withdraw", *cli_args])
    assert (
        gated.status("v1", AS_OF) is RunStatus.WITHDRAWN
        and get_current_predicted_prices(gated) == [10.0] * 4
    )
    gated.withdraw("v1", AS_OF)
    assert get_current_predicted_prices(gated) == []
    for action in (gated.withdraw, gated.release):
        with pytest.raises(LookupError):
            action("v1", AS_OF)


def test_run_exactly_at_all_thresholds_is_published(gated):
    publish(gated)
    assert (
        publish(gated, symbols=SYMBOLS[:3], price=20.0, change=30.0)
        is RunStatus.PUBLISHED
    )


def test_each_date_is_validated_against_same_or_earlier_date(spark, outputs, gated):
    publish(outputs, price=100.0)
    dates = [AS_OF - ONE_DAY, AS_OF, AS_OF + ONE_DAY]
    job_results = JobResults(
        *(df.withColumn("as_of", explode(lit(dates))) for df in results(spark))
    )
    assert gated.publish(gated.begin("v1", dates), job_results) == [
        RunStatus.PUBLISHED,
        RunStatus.HELD,
        RunStatus.HELD,
    ]
    assert sorted(row[1:3] for row in gated.findings().collect()) == [
        (date, "too_many_jumps") for date in dates[1:]
    ]


def test_audit_detects_inconsistencies_between_tables(spark, outputs):
    forecasts = results(spark, ["A", "B", "C", "D"]).forecasts
    rejects = results(spark, ["A"]).forecasts
    lineage = results(spark, ["A", "C", "D", "E"]).forecasts
    outputs.publish(
        outputs.begin("v1", [AS_OF]), JobResults(forecasts, rejects, lineage)
    )
    (path,) = outputs.current().payload_files()
    line_a, line_b, line_c, _ = files.read_text(spark, path).splitlines()
    # Corrupt the payload: modify one record, duplicate another and truncate the last.
    files.write_text(
        spark,
        path,
        "\n".join([line_a, line_b.replace("$10", "$11"), line_c, line_c, '"D":{"pr']),
    )
    assert {row[2:] for row in find_inconsistencies(outputs.current()).collect()} == {
        ("payload_differs", "B"),
        ("symbol_repeated", "C"),
        ("not_in_payload", "D"),
        ("only_in_payload", None),
        ("several_outcomes", "A"),
        ("no_lineage", "B"),
        ("no_outcome", "E"),
    }
    with pytest.raises(SystemExit, match="7 inconsistencies"):
        main(["audit", f"--input={outputs.folder}", f"--output={outputs.folder}-audit"])


def test_rerun_during_outage_does_not_replace_complete_run(awkward, outputs):
    gated = replace(outputs, gate=PublicationGate(max_lost_share=0))
    jobs = [job for job in QUICK_JOBS if job.version == "v2"]
    assert run_forecasts(awkward, gated, RUN_TIME, jobs) == {"v2": RunStatus.PUBLISHED}
    attempts = gated.current().attempts
    outage_inputs = replace(awkward, paths={"korean_bars": f"{outputs.folder}/absent"})
    assert run_forecasts(outage_inputs, gated, RUN_TIME, jobs) == {"v2": RunStatus.HELD}
    assert gated.current().attempts == attempts and [
        row.rule for row in gated.findings().collect()
    ] == ["too_many_lost"]
    assert run_forecasts(awkward, gated, RUN_TIME, jobs, resume=True) == {
        "v2": RunStatus.PUBLISHED
    }
    assert gated.findings().isEmpty()

"""Queries that load raw inputs into cleaned tables."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barcast.operators.screens import restrict_to_universe
from barcast.plans.dataset import Dataset
from barcast.plans.jobs import DIRECTION_JOB, JOBS, RETURN_JOB, load_run_data
from barcast.plans.loads import load_table, merge_bar_files
from barcast.plans.run_data import RunData
from barcast.queries import AS_OF, AS_OF_SQL
from barcast.runtime import materialize, new_work_folder, run_concurrently
from barcast.sinks.parquet import write_table
from barcast.sources.bar_folders import FORMAT_OPTIONS, PARTITION_COLUMN, BarFolder
from barcast.sources.indices import read_market
from barcast.sources.prices import BAR_KEY, BAR_VALUES, clean_bars, quarantine_report
from barcast.sources.tables import Inputs
from barcast.sources.universe import listed_tickers, read_universe, resolve_symbols

MARKET_OF_TICKER = (
    "if(regexp_full_match(ticker, '[0-9]+') OR contains(ticker, '.KS'), 'KR', 'US')"
)


def universe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all watchlist entries with their positions, falling back to default tickers for invalid lists."""
    return read_universe(Inputs(spark, data_dir))


def universe_sql(default_tickers_sql: str, lists_table: str = "ticker_lists") -> str:
    return f"""
    WITH checked AS (
        SELECT list_id, body, CASE
            WHEN NOT coalesce(json_valid(body), false) THEN true
            WHEN json_type(body) <> 'ARRAY' THEN true
            ELSE len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'VARCHAR')) > 0
        END AS is_default
        FROM {lists_table}
    ), lists AS (
        SELECT *, CASE WHEN is_default THEN {default_tickers_sql} ELSE body ->> '$[*]' END AS entries
        FROM checked
    ), entries AS (
        SELECT list_id, is_default, unnest(entries) AS entry, unnest(range(len(entries))) AS pos
        FROM lists
    )
    SELECT list_id, pos::INT AS pos,
        if(regexp_full_match(entry, '[0-9]+'), entry || '.KS', entry) AS ticker,
        replace(ticker, '.KS', '') AS symbol, is_default
    FROM entries
    """


UNIVERSE_LOAD_SQL = universe_sql("['005930.KS', '000660.KS', 'AAPL', 'TSLA']")
DIRECTION_UNIVERSE_SQL = universe_sql(
    "['005930.KS', '000660.KS', '035420.KS', '068270.KS']"
)


def universe_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each published symbol to its ticker, currency rule and market."""
    return resolve_symbols(read_universe(Inputs(spark, data_dir)))


UNIVERSE_SYMBOLS_SQL = f"""
SELECT symbol, ticker, list_id, pos,
    count(*) OVER (PARTITION BY symbol) AS entries,
    count(DISTINCT ticker) OVER (PARTITION BY symbol) AS tickers,
    regexp_full_match(symbol, '[0-9]+') AS is_korean, {MARKET_OF_TICKER} AS market
FROM ({UNIVERSE_LOAD_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY list_id DESC, pos DESC) = 1
"""


def bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars deduplicated by ticker and exchange date, and quarantine invalid rows."""
    return _load(spark, data_dir, "price_bars").drop("symbol", PARTITION_COLUMN)


CHECKED_ROWS_SQL = """
SELECT *, (bar_ts + to_minutes(coalesce(utc_offset, 0)))::DATE AS bar_date, CASE
    WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
    WHEN bar_ts IS NULL THEN 'no_time'
    WHEN open_px IS NULL OR NOT isfinite(open_px) OR open_px <= 0 THEN 'bad_open'
    WHEN close_px IS NULL OR NOT isfinite(close_px) OR close_px <= 0 THEN 'bad_close'
    WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
END AS reason
FROM price_bars
"""
VALID_ROWS_SQL = f"SELECT * FROM ({CHECKED_ROWS_SQL}) WHERE reason IS NULL"
BARS_SQL = f"""
SELECT * FROM ({VALID_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, row_id DESC) = 1
"""
BARS_LOAD_SQL = f"""
SELECT ticker, bar_date, open_px, if(isfinite(high_px), high_px, NULL) AS high_px,
    if(isfinite(low_px), low_px, NULL) AS low_px, close_px, volume, fetched_at
FROM ({BARS_SQL})
"""


def bars_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid price rows with their rejection reason and whether a valid version exists."""
    report = quarantine_report(Inputs(spark, data_dir).read("price_bars"))
    stored_report = write_table(report, new_work_folder(spark, "quarantine"))
    return stored_report.select(
        "row_id", "ticker", "bar_date", "reason", "copies", "covered"
    )


BARS_QUARANTINE_SQL = f"""
SELECT *, EXISTS (
    SELECT 1 FROM ({VALID_ROWS_SQL}) AS good
    WHERE good.ticker = bad.ticker AND good.bar_date = bad.bar_date
) AS covered
FROM (
    SELECT row_id, ticker, bar_date, reason, count(*) AS copies
    FROM ({CHECKED_ROWS_SQL}) WHERE reason IS NOT NULL GROUP BY ALL
) AS bad
"""


def korean_bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned bars from the Korean source and quarantine invalid rows."""
    return _load(spark, data_dir, "korean_bars")


KOREAN_BARS_LOAD_SQL = """
SELECT symbol, bar_date, open_px::DOUBLE AS open_px, close_px::DOUBLE AS close_px, volume
FROM (
    SELECT *, try_strptime(replace(bar_day, '-', ''), '%Y%m%d')::DATE AS bar_date
    FROM korean_bars WHERE regexp_full_match(bar_day, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
WHERE symbol <> '' AND year(bar_date) > 0 AND open_px > 0 AND close_px > 0 AND volume >= 0
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, row_id DESC) = 1
"""


def bar_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars from downloaded CSV files and quarantine invalid files and lines."""
    return _load(spark, data_dir, "bar_files").drop("symbol", PARTITION_COLUMN)


BAR_FILES_LOAD_SQL = r"""
WITH files AS (
    SELECT *, string_split_regex(body, '\r?\n') AS lines, string_split(lines[1], ',') AS header
    FROM bar_files
), lines AS (
    SELECT file_id, ticker, fetched_at, header, string_split(unnest(lines), ',') AS fields,
        unnest(range(len(lines))) AS line_index
    FROM files
), texts AS (
    SELECT *, fields[1][:10] AS day_text, fields[list_position(header, 'Open')] AS open_text,
        fields[list_position(header, 'Close')] AS close_text,
        fields[list_position(header, 'Volume')] AS volume_text
    FROM lines WHERE line_index > 0 AND len(fields) = len(header)
)
SELECT ticker, try_cast(day_text AS DATE) AS bar_date, try_cast(open_text AS DOUBLE) AS open_px,
    try_cast(close_text AS DOUBLE) AS close_px, try_cast(volume_text AS BIGINT) AS volume,
    file_id, fetched_at
FROM texts
WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(bar_date) > 0
    AND regexp_full_match(open_text, '[0-9]+(\.[0-9]+)?') AND open_px > 0
    AND regexp_full_match(close_text, '[0-9]+(\.[0-9]+)?') AND close_px > 0
    AND regexp_full_match(volume_text, '[0-9]{1,18}')
QUALIFY row_number() OVER (
    PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, file_id DESC, line_index DESC
) = 1
"""


def market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid close per market series and date, or no rows if the source is unreadable."""
    return read_market(Inputs(spark, data_dir))


MARKET_LOAD_SQL = """
SELECT series, bar_date, close_px FROM index_closes
WHERE series IN ('^KS11', '^GSPC', 'KRW=X', '^VIX', '^SOX')
    AND bar_date IS NOT NULL AND isfinite(close_px) AND close_px > 0
QUALIFY row_number() OVER (PARTITION BY series, bar_date ORDER BY fetched_at DESC, row_id DESC) = 1
"""


def uploads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forecasts from published payloads as typed rows and quarantine malformed uploads."""
    return _load(spark, data_dir, "past_uploads")


UPLOAD_RECORDS_SQL = """
WITH objects AS (
    SELECT DISTINCT upload_id, job_version, received_at,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM past_uploads
), records AS (
    SELECT upload_id, job_version, received_at, unnest(json_keys(body)) AS symbol,
        unnest(body -> '$.*') AS record, unnest(range(len(json_keys(body)))) AS key_no
    FROM objects
)
SELECT *, record ->> 'pred' AS pred, record ->> 'expected_return' AS expected_return,
    record ->> 'confidence' AS confidence
FROM (FROM records QUALIFY key_no = max(key_no) OVER (PARTITION BY upload_id, symbol))
QUALIFY bool_and(
    json_type(record, ['$.pred', '$.expected_return', '$.confidence'])
        IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR']
) OVER (PARTITION BY upload_id)
"""


def _number_sql(text: str) -> str:
    stripped = f"regexp_replace({text}, '[$,%점]', '', 'g')"
    return rf"try_cast(regexp_extract({stripped}, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


UPLOADS_LOAD_SQL = f"""
SELECT job_version, (received_at + INTERVAL 9 HOUR)::DATE AS as_of, symbol,
    pred, expected_return, confidence, {_number_sql("pred")} AS predicted_price,
    {_number_sql("expected_return")} AS predicted_return, {_number_sql("confidence")} AS score
FROM ({UPLOAD_RECORDS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY job_version, as_of, symbol ORDER BY received_at DESC, upload_id DESC
) = 1
"""


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's bars, upsert bars from the downloaded files, and return the merged table."""
    return merge_bar_files(Inputs(spark, data_dir), new_work_folder(spark, "bars"))


BARS_UPSERT_SQL = f"""
SELECT ticker, bar_date, open_px, close_px, volume, fetched_at, CASE
    WHEN is_stored THEN 'kept'
    WHEN count(*) OVER (PARTITION BY ticker, bar_date) = 2 THEN 'updated'
    ELSE 'inserted'
END AS outcome
FROM (
    SELECT *, true AS is_stored FROM ({BARS_LOAD_SQL})
    UNION ALL BY NAME SELECT *, false AS is_stored FROM ({BAR_FILES_LOAD_SQL})
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, is_stored DESC
) = 1
"""


def universe_bars_scan(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write all bars as Parquet, CSV and JSON, then scan each for three years of the universe's bars."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_folder(spark, "bar-folders")
    bars, universe_tickers = run_concurrently(
        spark,
        lambda: materialize(clean_bars(inputs.read("price_bars"))),
        lambda: materialize(listed_tickers(read_universe(inputs)).select("ticker")),
    )

    def write_and_scan(file_format: str) -> DataFrame:
        bar_folder = BarFolder(f"{work_dir}/{file_format}", file_format)
        bar_folder.write(bars)
        recent_bars = bar_folder.read(spark, as_of, RETURN_JOB.lookback)
        format_col = lit(file_format).alias("file_format")
        return restrict_to_universe(recent_bars, universe_tickers).select(
            format_col, "*"
        )

    scans = run_concurrently(
        spark, *(partial(write_and_scan, fmt) for fmt in FORMAT_OPTIONS)
    )
    return reduce(DataFrame.union, scans)


def recent_bars_sql(years: int) -> str:
    date_range = f"{AS_OF_SQL} - INTERVAL {years} YEAR AND {AS_OF_SQL}"
    return f"SELECT * FROM ({BARS_SQL}) WHERE bar_date BETWEEN {date_range}"


def listed_bars_sql(years: int) -> str:
    return f"{recent_bars_sql(years)} AND ticker IN (SELECT ticker FROM ({UNIVERSE_LOAD_SQL}))"


UNIVERSE_BARS_SCAN_SQL = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, ticker, bar_date,
    replace(ticker, '.KS', '') AS symbol, open_px, close_px, volume
FROM ({listed_bars_sql(3)})
"""


def route_sources(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the direction job's bars: 400 days from the Korean source or one year from the price feed."""
    return Dataset(DIRECTION_JOB, RunData(Inputs(spark, data_dir), as_of)).bars()


def routed_bars_sql(dates_sql: str) -> str:
    """Build SQL that selects each ticker's bars from its source for every ``as_of`` in ``dates_sql``."""
    return f"""
    WITH listed AS (
        SELECT DISTINCT ticker, symbol, regexp_full_match(symbol, '[0-9]+') AS is_korean
        FROM ({DIRECTION_UNIVERSE_SQL})
    )
    SELECT as_of, ticker, bar_date, symbol, 'korean' AS bar_source, open_px, close_px, volume
    FROM listed JOIN ({KOREAN_BARS_LOAD_SQL}) USING (symbol)
    JOIN ({dates_sql}) ON bar_date BETWEEN as_of - 400 AND as_of
    WHERE is_korean
    UNION ALL
    SELECT as_of, ticker, bar_date, symbol, 'world', open_px, close_px, volume
    FROM listed JOIN ({BARS_SQL}) USING (ticker)
    JOIN ({dates_sql}) ON bar_date BETWEEN as_of - INTERVAL 1 YEAR AND as_of
    WHERE NOT is_korean
    """


ROUTE_SOURCES_SQL = f"""
SELECT * EXCLUDE (as_of) FROM ({routed_bars_sql(f"SELECT {AS_OF_SQL} AS as_of")})
"""


def stored_lookback_bars(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Load the feeds into catalog tables and read each job's bars, pruning months outside its lookback."""
    run_data = load_run_data(
        Inputs(spark, data_dir, store=new_work_folder(spark, "store")), as_of, JOBS
    )
    dfs = (
        Dataset(job, run_data, traced=True)
        .bars()
        .withColumn("job_version", lit(job.version))
        for job in JOBS
    )
    return reduce(
        DataFrame.union, (df.select("job_version", *BAR_KEY, *BAR_VALUES) for df in dfs)
    )


STORED_LOOKBACK_BARS_SQL = " UNION ALL ".join(
    f"SELECT '{version}' AS job_version, ticker, bar_date, open_px, close_px, volume FROM ({bars_sql})"
    for version, bars_sql in (
        ("v1", listed_bars_sql(3)),
        ("v2", ROUTE_SOURCES_SQL),
        ("v3", listed_bars_sql(2)),
    )
)


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_table(
        Inputs(spark, data_dir), table, new_work_folder(spark, table)
    ).clean

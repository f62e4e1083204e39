"""Jobs over landed vendor files and the download log.

Every job takes ``(spark, tables_dir)`` and reads ``vendor_lines`` (one
row per landed text line), ``downloads`` and ``tickers`` from that folder.
Jobs that write (quarantine, store) put their output in a new folder below
the checkpoint root unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import valid_price
from ..operators import vendor as VO
from ..operators.bars import current_bars
from ..operators.calendar import materialize, trading_calendar
from ..session import scratch_path
from ..sources import tables as T
from ..sources.panel_store import read_or_empty
from ..sources.symbol_store import read_prices, read_store_rows, write_store
from ..sources.vendor_files import read_vendor_files


QUARANTINE = "download_id bigint, line_no int, line string, reason string"


def _lines(spark, tables_dir):
    return T.vendor_lines(spark, tables_dir)


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed lines with the first ingest rule each breaks (null when kept)."""
    return VO.classify_lines(_lines(spark, tables_dir), T.downloads(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines as enriched rows (the store's line format)."""
    return VO.enrich(classified(spark, tables_dir))


def keep_well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with exactly nine fields as the vendor reader counts them."""
    return VO.keep_well_formed(VO.distinct_lines(_lines(spark, tables_dir))).select("download_id", "line_no", "line")


def drop_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines without header lines, wherever the headers occur."""
    return VO.drop_headers(VO.distinct_lines(_lines(spark, tables_dir))).select("download_id", "line_no", "line")


def tracked_vendor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landed files of tracked tickers, tagged with the symbol."""
    return VO.tracked_lines(_lines(spark, tables_dir), T.tickers(spark, tables_dir))


def ingest_vendor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed data lines inside their request's range, enriched."""
    return enriched(spark, tables_dir).select(*VO.ENRICHED_COLUMNS)


def ingest_vendor_folder(spark: SparkSession, path: str, start, end, symbols=None) -> DataFrame:
    """Enriched rows of landed ``<SYMBOL>.csv`` files dated between ``start`` and ``end``, both exclusive.

    Needs no download log: each file is a download of its own that was
    requested when it landed.  ``symbols`` restricts the files that are read.
    """
    lines = read_vendor_files(spark, path, symbols)
    log = lines.select("download_id", F.lit(start).cast("date").alias("range_start"), F.lit(end).cast("date").alias("range_end"),
                       F.col("landed_at").alias("requested_at"), F.lit("ok").alias("status")).distinct()
    return VO.enrich(VO.classify_lines(lines, log)).select(*VO.ENRICHED_COLUMNS)


def ingest_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trading dates of its requested range each download's kept lines cover, to spot truncated files."""
    calendar = materialize(trading_calendar(T.daily_bars(spark, tables_dir)))
    return VO.window_coverage(T.downloads(spark, tables_dir), enriched(spark, tables_dir), calendar)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every rejected line with its reason to a quarantine table."""
    path = output_path or scratch_path(spark, "quarantine")
    (VO.quarantine(classified(spark, tables_dir)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("reason").parquet(path))
    return read_or_empty(spark, path, QUARANTINE).select("download_id", "line_no", "reason", "line")


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download: lines kept and lines rejected for each reason."""
    return VO.quality_report(classified(spark, tables_dir))


def parse_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every parseable data line, with no date-range filter."""
    return VO.parse_bars(_lines(spark, tables_dir), T.downloads(spark, tables_dir))


def parse_vendor_bars_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails, naming an offending line, when any data line is malformed."""
    return VO.parse_bars_strict(_lines(spark, tables_dir))


def adjustment_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose adjusted close differs between downloads, with the latest value."""
    return VO.adjustment_restatements(parse_vendor_bars(spark, tables_dir))


def latest_download_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested symbol: request counts and its latest successful download."""
    return VO.latest_download_per_symbol(T.downloads(spark, tables_dir))


def download_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracked ticker with its request counts and last successful request."""
    return VO.download_coverage(T.downloads(spark, tables_dir), T.tickers(spark, tables_dir))


def build_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> str:
    """Ingest every landed file and write the per-symbol store; returns its path.

    The downloads to store are chosen first (one row per symbol), so that only
    their lines are moved and turned into rows.
    """
    path = store_path or scratch_path(spark, "symbol_store")
    chosen = F.broadcast(materialize(VO.choose_store_downloads(enriched(spark, tables_dir))))
    lines = _lines(spark, tables_dir).join(chosen, "download_id", "left_semi")
    write_store(VO.store_rows(VO.enrich(VO.classify_lines(lines, T.downloads(spark, tables_dir))), chosen), path)
    return path


def stored_prices(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Build the store and read its bars for jobs that use them many times.

    The store is text in one folder per symbol; its bars are parsed once and
    kept as a typed table in a new folder below the checkpoint root.
    """
    bars = read_prices(spark, build_store(spark, tables_dir, store_path))
    path = scratch_path(spark, "stored_prices")
    bars.write.parquet(path)
    return spark.read.schema(bars.schema).parquet(path)


def refresh_symbol_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Replace each symbol's stored file with its latest download's rows."""
    return read_store_rows(spark, build_store(spark, tables_dir, store_path))


def read_symbol_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Build the store from the landed files, then read it back as bars."""
    return read_prices(spark, build_store(spark, tables_dir, store_path))


def store_vs_panel_agreement(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Adjusted closes of the symbol store beside those of the curated panel, where both have the bar."""
    stored = (read_symbol_store(spark, tables_dir, store_path).groupBy("symbol", "trade_date")
              .agg(F.max("adj_close").alias("store_adj_close")))
    panel = (current_bars(T.vendor_symbol_bars(spark, tables_dir))
             .select("symbol", "trade_date", F.when(valid_price("adj_close"), F.col("adj_close")).alias("panel_adj_close")))
    return (stored.join(panel, ["symbol", "trade_date"])
            .withColumn("difference", F.col("store_adj_close") - F.col("panel_adj_close")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_LINES = r"""lines AS (
  SELECT download_id, any_value(file_name) AS file_name, line_no,
         regexp_replace(any_value(line), '\r$', '') AS line
  FROM vendor_lines GROUP BY download_id, line_no
),
parsed AS (
  SELECT l.*, f, f[1] AS f0,
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') THEN try_strptime(f[1], '%Y-%m-%d')::DATE END AS d,
         CASE WHEN regexp_full_match(trim(f[2], ' 	'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(f[2], ' 	') AS DOUBLE) END AS o,
         CASE WHEN regexp_full_match(trim(f[6], ' 	'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(f[6], ' 	') AS DOUBLE) END AS a
  FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lines) l
),
classified AS (
  SELECT p.*, dl.range_start, dl.range_end, dl.requested_at, dl.status,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN len(f) <> 9 THEN 'field_count'
              WHEN f0 = 'timestamp' THEN 'header'
              WHEN d IS NULL THEN 'bad_date'
              WHEN o IS NULL OR a IS NULL THEN 'bad_number'
              WHEN NOT coalesce(d > dl.range_start AND d < dl.range_end, false) THEN 'out_of_range' END AS reason
  FROM parsed p LEFT JOIN downloads dl USING (download_id)
)"""

KEEP_WELL_FORMED_SQL = "WITH " + _LINES + """
SELECT download_id, line_no, line FROM parsed WHERE len(f) = 9
"""

DROP_HEADERS_SQL = "WITH " + _LINES + """
SELECT download_id, line_no, line FROM lines WHERE NOT contains(line, 'timestamp')
"""

TRACKED_VENDOR_LINES_SQL = "WITH " + _LINES + r"""
SELECT download_id, line_no, upper(trim(regexp_replace(file_name, '\.csv$', ''))) AS symbol, line
FROM lines
WHERE upper(trim(regexp_replace(file_name, '\.csv$', ''))) IN
      (SELECT upper(trim(symbol)) FROM tickers WHERE tracked)
"""

INGEST_VENDOR_LINES_SQL = "WITH " + _LINES + r"""
SELECT download_id, line_no, d AS trade_date, f[1] AS "timestamp", f[2] AS open, f[3] AS high, f[4] AS low,
       f[5] AS close, f[6] AS adjusted_close, f[7] AS volume, f[8] AS dividend_amount,
       f[9] AS split_coefficient, upper(regexp_replace(file_name, '\.csv$', '')) AS stock,
       CAST(TRY_CAST(trim(f[6], ' 	') AS FLOAT) - TRY_CAST(trim(f[2], ' 	') AS FLOAT) AS FLOAT) AS change
FROM classified WHERE reason IS NULL
"""

QUARANTINE_BAD_LINES_SQL = "WITH " + _LINES + """
SELECT download_id, line_no, reason, line FROM classified WHERE reason IS NOT NULL
"""

INGEST_QUALITY_REPORT_SQL = "WITH " + _LINES + r"""
SELECT download_id, max(upper(regexp_replace(file_name, '\.csv$', ''))) AS symbol, max(status) AS status,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'header') AS header,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range
FROM classified GROUP BY download_id
"""

PARSE_VENDOR_BARS_SQL = "WITH " + _LINES + r"""
SELECT download_id, line_no, upper(regexp_replace(file_name, '\.csv$', '')) AS symbol, requested_at,
       d AS trade_date, o AS open, TRY_CAST(trim(f[3], ' 	') AS DOUBLE) AS high,
       TRY_CAST(trim(f[4], ' 	') AS DOUBLE) AS low, TRY_CAST(trim(f[5], ' 	') AS DOUBLE) AS close,
       a AS adj_close, TRY_CAST(trim(f[7], ' 	') AS BIGINT) AS volume,
       TRY_CAST(trim(f[8], ' 	') AS DOUBLE) AS dividend_amount,
       TRY_CAST(trim(f[9], ' 	') AS DOUBLE) AS split_coefficient
FROM classified WHERE reason IS NULL OR reason = 'out_of_range'
"""

ADJUSTMENT_RESTATEMENTS_SQL = "WITH " + _LINES + r""",
bars AS (
  SELECT download_id, upper(regexp_replace(file_name, '\.csv$', '')) AS symbol, requested_at,
         d AS trade_date, a AS adj_close
  FROM classified WHERE reason IS NULL OR reason = 'out_of_range'
)
SELECT symbol, trade_date, count(DISTINCT adj_close) AS versions, count(DISTINCT download_id) AS downloads,
       min(adj_close) AS min_adj_close, max(adj_close) AS max_adj_close,
       arg_max(adj_close, (requested_at, download_id, adj_close)) AS latest_adj_close
FROM bars GROUP BY symbol, trade_date HAVING count(DISTINCT adj_close) >= 2
"""

LATEST_DOWNLOAD_PER_SYMBOL_SQL = """
SELECT upper(trim(symbol)) AS symbol, count(*) AS downloads, count(*) FILTER (WHERE status = 'ok') AS ok_downloads,
       arg_max(download_id, (requested_at, download_id)) FILTER (WHERE status = 'ok') AS download_id,
       arg_max(requested_at, (requested_at, download_id)) FILTER (WHERE status = 'ok') AS requested_at,
       arg_max(landed_at, (requested_at, download_id)) FILTER (WHERE status = 'ok') AS landed_at,
       arg_max(output_size, (requested_at, download_id)) FILTER (WHERE status = 'ok') AS output_size
FROM downloads GROUP BY 1
"""

DOWNLOAD_COVERAGE_SQL = """
SELECT t.symbol, coalesce(s.downloads, 0) AS downloads, coalesce(s.ok_downloads, 0) AS ok_downloads,
       coalesce(s.failed_downloads, 0) AS failed_downloads, s.last_ok_at
FROM (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM tickers WHERE tracked) t
LEFT JOIN (SELECT upper(trim(symbol)) AS symbol, count(*) AS downloads,
                  count(*) FILTER (WHERE status = 'ok') AS ok_downloads,
                  count(*) FILTER (WHERE status IN ('error', 'throttled')) AS failed_downloads,
                  max(requested_at) FILTER (WHERE status = 'ok') AS last_ok_at
           FROM downloads GROUP BY 1) s USING (symbol)
"""

REFRESH_SYMBOL_STORE_SQL = "WITH " + _LINES + r""",
enriched AS (
  SELECT download_id, line_no, d AS trade_date, f[1] AS "timestamp", f[2] AS open, f[3] AS high, f[4] AS low,
         f[5] AS close, f[6] AS adjusted_close, f[7] AS volume, f[8] AS dividend_amount,
         f[9] AS split_coefficient, upper(regexp_replace(file_name, '\.csv$', '')) AS stock,
         CAST(TRY_CAST(trim(f[6], ' 	') AS FLOAT) - TRY_CAST(trim(f[2], ' 	') AS FLOAT) AS FLOAT) AS change,
         requested_at
  FROM classified WHERE reason IS NULL
),
chosen AS (SELECT stock, arg_max(download_id, (requested_at, download_id)) AS download_id FROM enriched GROUP BY stock)
SELECT download_id, line_no, trade_date, "timestamp", open, high, low, close, adjusted_close, volume,
       dividend_amount, split_coefficient, stock, change
FROM enriched WHERE (stock, download_id) IN (SELECT (stock, download_id) FROM chosen)
"""


_STORE_ROWS = "WITH " + _LINES + r""",
enriched AS (
  SELECT download_id, line_no, d AS trade_date, f[1] AS "timestamp", f[2] AS open, f[3] AS high, f[4] AS low,
         f[5] AS close, f[6] AS adjusted_close, f[7] AS volume, f[8] AS dividend_amount,
         f[9] AS split_coefficient, upper(regexp_replace(file_name, '\.csv$', '')) AS stock,
         CAST(TRY_CAST(trim(f[6], ' 	') AS FLOAT) - TRY_CAST(trim(f[2], ' 	') AS FLOAT) AS FLOAT) AS change,
         requested_at
  FROM classified WHERE reason IS NULL
),
chosen AS (SELECT stock, arg_max(download_id, (requested_at, download_id)) AS download_id FROM enriched GROUP BY stock),
store AS (SELECT * FROM enriched WHERE (stock, download_id) IN (SELECT (stock, download_id) FROM chosen)),
cur AS (
  SELECT trade_date, stock AS symbol, TRY_CAST(trim(open, ' 	') AS DOUBLE) AS open,
         TRY_CAST(trim(adjusted_close, ' 	') AS DOUBLE) AS adj_close
  FROM store
)"""

INGEST_WINDOW_COVERAGE_SQL = "WITH " + _LINES + r""",
days AS (SELECT DISTINCT trade_date AS day FROM daily_bars WHERE trade_date IS NOT NULL),
kept AS (SELECT DISTINCT download_id, d AS day FROM classified WHERE reason IS NULL)
SELECT l.download_id, upper(trim(l.symbol)) AS symbol, l.output_size, l.calendar_dates, l.covered_dates,
       CASE WHEN l.calendar_dates > 0 THEN l.covered_dates / l.calendar_dates::DOUBLE END AS coverage, l.first_kept
FROM (SELECT o.*,
             (SELECT count(*) FROM days WHERE day > o.range_start AND day < o.range_end) AS calendar_dates,
             (SELECT count(*) FROM days JOIN kept USING (day) WHERE kept.download_id = o.download_id
                AND day > o.range_start AND day < o.range_end) AS covered_dates,
             (SELECT min(day) FROM kept WHERE kept.download_id = o.download_id) AS first_kept
      FROM downloads o) l
"""

STORE_VS_PANEL_AGREEMENT_SQL = _STORE_ROWS + """,
panel AS (
  SELECT symbol, trade_date, CASE WHEN NOT isnan(adj_close) THEN adj_close END AS panel_adj_close
  FROM vendor_symbol_bars QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) = 1
)
SELECT symbol, trade_date, max(adj_close) AS store_adj_close, any_value(panel_adj_close) AS panel_adj_close,
       max(adj_close) - any_value(panel_adj_close) AS difference
FROM cur JOIN panel USING (symbol, trade_date) GROUP BY symbol, trade_date
"""

READ_SYMBOL_STORE_SQL = _STORE_ROWS + "\nSELECT trade_date, symbol, open, adj_close FROM cur"

# ---------------------------------------------------------------------------
# Jobs on prices read back from the store.
# ---------------------------------------------------------------------------

def store_momentum_backtest(spark: SparkSession, tables_dir: str, daily_budget: float = 35.0,
                            trading_window: int = 1000, store_path: str | None = None) -> DataFrame:
    """The momentum backtest on prices ingested from the raw vendor files.

    Stored rows are used as they are: a (symbol, date) stored twice is two
    gainers and meets both rows when valued.
    """
    from .backtests import backtest_for
    prices = stored_prices(spark, tables_dir, store_path)
    return backtest_for(prices, materialize(trading_calendar(prices)), daily_budget, trading_window)


def vendor_scenario_reports(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                            overwrite: bool = False, store_path: str | None = None) -> DataFrame:
    """Ingest into the store, then backtest, benchmark and report every valid
    scenario on the stored prices; returns the written reports read back."""
    from ..operators.report import render_report
    from ..operators.scenarios import valid_scenarios
    from ..sources.report_files import check_target, read_reports, write_reports
    from .scenarios import scenario_summaries
    path = output_path or scratch_path(spark, "vendor_reports")
    check_target(spark, path, overwrite)
    prices = stored_prices(spark, tables_dir, store_path)
    valid = valid_scenarios(T.scenarios(spark, tables_dir))
    report = render_report(scenario_summaries(prices, materialize(trading_calendar(prices)), valid))
    write_reports(report, path, "overwrite" if overwrite else "error")
    return read_reports(spark, path)


def _store_backtest_sql() -> str:
    from .backtests import BUDGET, WINDOW, _summary_sql
    from .sql import CALENDAR, VALUED_BARS, momentum_positions
    return (_STORE_ROWS + ",\n" + VALUED_BARS + ",\n" + CALENDAR.replace("FROM daily_bars", "FROM cur") + ",\n"
            + momentum_positions(BUDGET, WINDOW) + _summary_sql(BUDGET, WINDOW))


STORE_MOMENTUM_BACKTEST_SQL = _store_backtest_sql()

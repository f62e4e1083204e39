"""Operators on landed vendor files: line rules, enrichment, typed bars.

Input lines are ``(download_id, file_name, line_no, line, landed_at)``, one
row per text line of a landed ``<SYMBOL>.csv`` file; a file landed twice
repeats its rows, so a line is identified by ``(download_id, line_no)``.

Every rule is a built-in column expression evaluated in one narrow pass.
The lines are shuffled once, hash-partitioned by ``download_id`` (one
file's lines per key, so no key is hot); that partitioning serves both the
de-duplication of repeated lines and the join to the download log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vendor as V

ENRICHED_COLUMNS = ("download_id", "line_no", "trade_date", *V.VENDOR_FIELDS, "stock", "change")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (download_id, line_no); the line without a trailing CR.

    Lines are hash-partitioned once by ``download_id`` (one file's lines per
    key, never a hot key): that partitioning serves both the de-duplication
    and a later join to the download log, so the largest table is shuffled
    only once.
    """
    return (lines.repartition("download_id").dropDuplicates(["download_id", "line_no"])
            .withColumn("line", V.strip_cr("line")))


def keep_well_formed(lines: DataFrame, n_fields: int = V.N_VENDOR_FIELDS) -> DataFrame:
    """Lines with exactly ``n_fields`` comma fields, trailing empties ignored."""
    return lines.where(V.field_count("line") == n_fields)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines: any line containing ``timestamp`` (case-sensitive)."""
    return lines.where(~F.col("line").contains("timestamp"))


def tag_symbols(lines: DataFrame) -> DataFrame:
    """Add ``symbol``: the file name without ``.csv``, trimmed, upper-cased."""
    return lines.withColumn("symbol", V.normalize_symbol(F.regexp_replace("file_name", r"\.csv$", "")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed pieces every rule needs: fields, date, open, adj_close.

    As plain columns, Spark would put these expressions into each rule that
    uses them and so split and parse a line many times over.  What a generator
    returns (here one row for each line) is computed once.
    """
    f = F.col("_f")
    pieces = F.struct(V.parse_date(V.field(f, 0)).alias("_date"), V.parse_doubles(f, 1, 5).alias("_prices"))
    return (lines.select("*", F.explode(F.array(V.fields("line"))).alias("_f"))
            .select("*", F.inline(F.array(pieces)))
            .withColumns({"_open": F.col("_prices")[0], "_adj": F.col("_prices")[1]}).drop("_prices"))


def reject_reason(check_range: bool = True) -> Column:
    """The first rule a parsed line breaks, or null for a kept line.

    Order: blank, field_count, header, bad_date, bad_number, out_of_range
    (dates must lie strictly between the download's range bounds).
    """
    f = F.col("_f")
    reason = (F.when(V.is_blank("line"), "blank")
              .when(F.size(f) != V.N_VENDOR_FIELDS, "field_count")
              .when(V.field(f, 0) == "timestamp", "header")
              .when(F.col("_date").isNull(), "bad_date")
              .when(F.col("_open").isNull() | F.col("_adj").isNull(), "bad_number"))
    if check_range:
        in_range = F.coalesce((F.col("_date") > F.col("range_start")) & (F.col("_date") < F.col("range_end")),
                              F.lit(False))
        reason = reason.when(~in_range, "out_of_range")
    return reason


def classify_lines(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Distinct lines with their download's range and request time and a
    ``reason`` column (null when ingest keeps the line)."""
    d = downloads.select("download_id", "range_start", "range_end", "requested_at",
                         F.col("status").alias("download_status"))
    parsed = with_fields(distinct_lines(lines)).join(d, "download_id", "left")
    return parsed.withColumn("reason", reject_reason(True))


def enrich(classified: DataFrame) -> DataFrame:
    """Kept lines as enriched rows: the nine fields as text, stock, change.

    ``change`` is adjusted_close minus open, both read as 32-bit floats, as
    the store keeps it.
    """
    f = F.col("_f")
    change = V.parse_float(V.field(f, 5)) - V.parse_float(V.field(f, 1))
    return (classified.where(F.col("reason").isNull())
            .select("download_id", "line_no", F.col("_date").alias("trade_date"),
                    *[V.field(f, i).alias(name) for i, name in enumerate(V.VENDOR_FIELDS)],
                    V.symbol_from_file("file_name").alias("stock"),
                    change.cast("float").alias("change"),
                    "requested_at"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines ingest rejects, with the first broken rule."""
    return (classified.where(F.col("reason").isNotNull())
            .select("download_id", "line_no", "reason", "line"))


def quality_report(classified: DataFrame) -> DataFrame:
    """Per download: line counts kept and rejected by each reason."""
    r = F.col("reason")
    counts = [F.count(F.when(r == name, 1)).alias(name) for name in V.REJECT_REASONS]
    return (classified.groupBy("download_id")
            .agg(F.max(V.symbol_from_file("file_name")).alias("symbol"),
                 F.max("download_status").alias("status"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(r.isNull(), 1)).alias("kept"),
                 *counts))


def parse_bars(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Typed bars of every well-formed data line, no date-range filter.

    Secondary fields (high, low, close, volume, dividend, split) are null
    when their text is not a number.
    """
    d = downloads.select("download_id", "requested_at")
    parsed = with_fields(distinct_lines(lines)).withColumn("reason", reject_reason(False))
    f = F.col("_f")
    return (parsed.where(F.col("reason").isNull()).join(d, "download_id", "left")
            .withColumn("_more", V.parse_doubles(f, 2, 3, 4, 7, 8))
            .select("download_id", "line_no", V.symbol_from_file("file_name").alias("symbol"), "requested_at",
                    F.col("_date").alias("trade_date"), F.col("_open").alias("open"),
                    F.col("_more")[0].alias("high"), F.col("_more")[1].alias("low"),
                    F.col("_more")[2].alias("close"), F.col("_adj").alias("adj_close"),
                    V.parse_long(V.field(f, 6)).alias("volume"),
                    F.col("_more")[3].alias("dividend_amount"), F.col("_more")[4].alias("split_coefficient")))


def parse_bars_strict(lines: DataFrame) -> DataFrame:
    """Typed bars, or an error if any data line is malformed.

    Headers are skipped.  The first other line that is short, long or
    unparseable (by download and line number) is looked up before any row is
    returned, and the error names it; so not even a few rows can be taken from
    input that holds such a line.
    """
    parsed = with_fields(distinct_lines(lines)).withColumn("reason", reject_reason(False))
    data = parsed.where(F.coalesce(F.col("reason"), F.lit("")) != "header")
    message = F.concat(F.lit("malformed vendor line: download_id="), F.col("download_id").cast("string"),
                       F.lit(" line_no="), F.col("line_no").cast("string"), F.lit(" reason="), F.col("reason"))
    first_bad = (data.where(F.col("reason").isNotNull())
                 .agg(F.min(F.struct("download_id", "line_no", message.alias("message")))["message"].alias("message")).scalar())
    return (data.where(F.when(first_bad.isNotNull(), F.raise_error(first_bad).cast("boolean")).otherwise(F.lit(True)))
            .select("download_id", "line_no", V.symbol_from_file("file_name").alias("symbol"),
                    F.col("_date").alias("trade_date"), F.col("_open").alias("open"),
                    F.col("_adj").alias("adj_close")))


def adjustment_restatements(bars: DataFrame) -> DataFrame:
    """(symbol, date) bars whose adjusted close differs between downloads.

    ``latest_adj_close`` comes from the latest request (ties to the larger
    download id; the larger value if that download holds the date twice):
    the max of a (requested_at, download_id, adj_close) struct.
    """
    latest = F.max(F.struct("requested_at", "download_id", "adj_close"))
    return (bars.groupBy("symbol", "trade_date")
            .agg(F.count_distinct("adj_close").alias("versions"),
                 F.count_distinct("download_id").alias("downloads"),
                 F.min("adj_close").alias("min_adj_close"),
                 F.max("adj_close").alias("max_adj_close"),
                 latest.alias("_latest"))
            .where(F.col("versions") >= 2)
            .select("symbol", "trade_date", "versions", "downloads", "min_adj_close", "max_adj_close",
                    F.col("_latest.adj_close").alias("latest_adj_close")))


def window_coverage(downloads: DataFrame, enriched: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per row of the log, the trading dates in its range and those its kept lines cover.

    The calendar's size is bounded by the time span, so every row may
    see it whole.  Its dates in a range are those before
    ``range_end`` less those up to ``range_start``.
    """
    days = calendar.agg(F.array_sort(F.collect_list("trade_date"))).scalar()
    upto = lambda keep: F.size(F.filter("days", keep))
    inside = F.greatest(F.lit(0), upto(lambda d: d < F.col("range_end")) - upto(lambda d: d <= F.col("range_start")))
    ranges = (downloads.select("download_id", V.normalize_symbol("symbol").alias("symbol"), "output_size", "range_start", "range_end")
              .withColumn("days", days).withColumn("calendar_dates", F.coalesce(F.when(
                  F.col("range_start").isNotNull() & F.col("range_end").isNotNull(), inside), F.lit(0)).cast("bigint")).drop("days"))
    kept = enriched.select("download_id", "trade_date").distinct()
    known = F.broadcast(calendar.select("trade_date", F.lit(True).alias("known")))
    covered = (kept.join(known, "trade_date", "left").groupBy("download_id")
               .agg(F.count("known").alias("covered"), F.min("trade_date").alias("first_kept")))
    return (ranges.join(covered, "download_id", "left").withColumn("covered_dates", F.coalesce("covered", F.lit(0)))
            .select("download_id", "symbol", "output_size", "calendar_dates", "covered_dates",
                    F.when(F.col("calendar_dates") > 0, F.col("covered_dates") / F.col("calendar_dates")).alias("coverage"), "first_kept"))


def choose_store_downloads(enriched: DataFrame) -> DataFrame:
    """Per stock, the download whose rows the store keeps: the latest
    request (ties to the larger id) among downloads with enriched rows."""
    best = F.max(F.struct("requested_at", "download_id"))
    # collapse lines to one row per download with a hash aggregate first, so
    # the struct comparison (a sort-based aggregate) sees downloads, not lines
    per_download = enriched.select("stock", "download_id", "requested_at").distinct()
    return (per_download.groupBy("stock").agg(best.alias("_b"))
            .select("stock", F.col("_b.download_id").alias("download_id"),
                    F.col("_b.requested_at").alias("requested_at")))


def store_rows(enriched: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Enriched rows of each stock's chosen download (see above).

    ``chosen`` passes the choice on where it has been made before.
    """
    if chosen is None:
        chosen = choose_store_downloads(enriched)
    chosen = chosen.select("stock", "download_id")
    return enriched.join(chosen, ["stock", "download_id"], "left_semi")


def download_stats(downloads: DataFrame) -> DataFrame:
    """Per normalised symbol: request counts and the latest ok download."""
    ok = F.col("status") == "ok"
    latest_ok = F.max(F.when(ok, F.struct("requested_at", "download_id", "landed_at", "output_size")))
    return (downloads.withColumn("symbol", V.normalize_symbol("symbol"))
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("downloads"),
                 F.count(F.when(ok, 1)).alias("ok_downloads"),
                 F.count(F.when(F.col("status").isin("error", "throttled"), 1)).alias("failed_downloads"),
                 latest_ok.alias("_l")))


def latest_download_per_symbol(downloads: DataFrame) -> DataFrame:
    return download_stats(downloads).select(
        "symbol", "downloads", "ok_downloads",
        F.col("_l.download_id").alias("download_id"), F.col("_l.requested_at").alias("requested_at"),
        F.col("_l.landed_at").alias("landed_at"), F.col("_l.output_size").alias("output_size"))


def download_coverage(downloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every tracked ticker with its request counts and last ok request."""
    t = tickers.where(F.col("tracked")).select(V.normalize_symbol("symbol").alias("symbol")).distinct()
    s = download_stats(downloads)
    return (t.join(s, "symbol", "left")
            .select("symbol",
                    F.coalesce("downloads", F.lit(0)).cast("bigint").alias("downloads"),
                    F.coalesce("ok_downloads", F.lit(0)).cast("bigint").alias("ok_downloads"),
                    F.coalesce("failed_downloads", F.lit(0)).cast("bigint").alias("failed_downloads"),
                    F.col("_l.requested_at").alias("last_ok_at")))


def tracked_lines(lines: DataFrame, tickers: DataFrame) -> DataFrame:
    """Lines of files whose symbol is a tracked ticker, tagged with it."""
    t = tickers.where(F.col("tracked")).select(V.normalize_symbol("symbol").alias("symbol")).distinct()
    return (tag_symbols(distinct_lines(lines)).join(t, "symbol", "left_semi")
            .select("download_id", "line_no", "symbol", "line"))

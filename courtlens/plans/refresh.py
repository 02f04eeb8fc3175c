"""Growing the stored responses and cases day by day, with a log of what each day added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlens.plans import store
from courtlens.plans import tables as tb
from courtlens.plans.numbering import prefix_offsets
from courtlens.sources import responses as rs

_MICROSECONDS_A_DAY = 86_400_000_000
LOG_COLUMNS = ["fetch_day", "n_landed", "n_new_urls", "n_quarantined", "n_new_cases", "n_linked", "n_stored_cases"]


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(_MICROSECONDS_A_DAY)).cast("int"))


def refresh(
    spark: SparkSession,
    landed: DataFrame,
    courts: DataFrame,
    root: str,
    jurisdiction: str = rs.DEFAULT_JURISDICTION,
    date_min: str = rs.DEFAULT_DATE_MIN,
) -> DataFrame:
    """Load all days of ``landed`` that the log at ``root`` lacks, and return the log.

    The result is that of loading one day after the other: a url belongs to the
    first day it landed on, and to the lowest fetch_seq of that day. All days are
    decided in one pass, so a long backlog costs no more jobs than one day.
    Responses, cases, quarantine and log become visible together. A run that
    stops earlier leaves nothing behind that a reader sees, and the next one
    starts over; days that are logged are not loaded again.
    """
    log = store.read_appended(spark, root, "refresh_log")
    rows = landed.select(*rs.LANDING_COLUMNS, utc_day(F.col("fetched_at")).alias("fetch_day"))
    n_stored = 0
    fresh = rows
    if log is not None:
        # The log has one row per day.
        rows = rows.join(F.broadcast(log.select("fetch_day")), "fetch_day", "left_anti")
        known = store.read_appended(spark, root, "responses").select(F.col("url").alias("_known"))
        fresh = rows.join(known, F.col("url").eqNullSafe(F.col("_known")), "left_anti")
        n_stored = log.agg(F.max("n_stored_cases")).first()[0]
    if rows.isEmpty():
        return log if log is not None else spark.createDataFrame([], _log_schema())
    fresh = store.cut_lineage(rs.first_per_url(fresh, [F.col("fetch_day").asc()]))

    # Each page is decoded once; cases and quarantine are both taken from the result.
    columns = [*rs.LANDING_META, "fetch_day", "reason", "page"]
    pages = store.cut_lineage(rs.decode(fresh).select(*(c for c in columns if c != "page"), F.col("page.results").alias("results")))
    bad = pages.where("reason is not null").select(*rs.LANDING_META, "reason", "fetch_day")
    good = pages.where((F.col("reason").isNull()) & (F.col("jurisdiction") == jurisdiction))
    windowed = rs.window_results(good, F.col("results"), date_min, "fetch_day")
    offsets = prefix_offsets(
        windowed.select("fetch_day", "fetch_seq", "n_cases"), "fetch_seq", "n_cases", order_prefix=["fetch_day"]
    )
    numbered = tb.case_rows(windowed, keep=["fetch_day"]).join(offsets.select("fetch_seq", "offset"), "fetch_seq")
    case_id = (F.col("offset") + F.col("rank") + F.lit(n_stored + 1)).cast("long")
    cases = store.cut_lineage(
        tb.link_courts(numbered.withColumn("case_id", case_id), courts).select(*tb.CASES_COLUMNS, "fetch_day")
    )

    def per_day(counted: DataFrame, **counts: Column) -> DataFrame:
        return counted.groupBy("fetch_day").agg(*(c.cast("long").alias(name) for name, c in counts.items()))

    days = per_day(rows, n_landed=F.countDistinct("fetch_seq"))
    added = per_day(pages, n_new_urls=F.count(F.lit(1)), n_quarantined=F.count("reason"))
    grown = per_day(cases, n_new_cases=F.count(F.lit(1)), n_linked=F.count("court_id"))
    so_far = Window.orderBy("fetch_day").rowsBetween(Window.unboundedPreceding, 0)
    # One row per day, so a single ordered window is small.
    new_log = (
        days.join(added, "fetch_day", "left")
        .join(grown, "fetch_day", "left")
        .na.fill(0)
        .withColumn("n_stored_cases", F.sum("n_new_cases").over(so_far) + F.lit(n_stored))
        .select(*LOG_COLUMNS)
    )
    written = {"responses": fresh, "quarantine": bad, "cases": cases, "refresh_log": new_log}
    store.write_version(spark, root, written)
    return store.read_appended(spark, root, "refresh_log")


def _log_schema() -> str:
    return ", ".join(["fetch_day date", *(f"{c} long" for c in LOG_COLUMNS[1:])])

"""The stored tables (states, courts, cases) and how they are built.

``states`` comes from the states sheet, ``courts`` from the court listing page
with each court linked to a state, ``cases`` from the landed API pages with
each case numbered in load order and linked to a court. Cases that link to a
court whose state exists are *located*; they are the population of every
per-state answer.

Dimension sizes: the listing is one page and the sheet one file, so courts and
states are bounded by construction and are broadcast without a check. Tables
computed from the case corpus go through :func:`join_small`, which broadcasts
them only under a known row bound (taken from a written table) and otherwise
leaves the choice to adaptive execution's measured sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.functions.text import (
    ascii_fold,
    circuit_number,
    has_like_wildcard,
    like_matches,
    parse_int,
)
from courtlens.plans import store
from courtlens.plans.numbering import join_small, prefix_offsets
from courtlens.sources import responses as rs
from courtlens.sources.court_listing import LISTING_URL, extract_courts
from courtlens.sources.states import load_states

COURTS_COLUMNS = [
    "court_id", "state_id", "court_name", "citation", "circuit", "established",
    "num_judges", "established_raw", "num_judges_raw",
]
CASES_COLUMNS = ["case_id", "case_name", "case_name_abbr", "decision_date", "court_id", "case_body"]


@dataclass(frozen=True)
class Tables:
    """The three stored tables as DataFrames (lazy or read from storage)."""

    states: DataFrame
    courts: DataFrame
    cases: DataFrame


def courts_from_raw(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Type the extracted court rows and link each to its state.

    The derived state name is a LIKE pattern matched against state names
    (ASCII case folding, '%' and '_' wildcards); the lowest matching state_id
    wins. A court named 'District of Columbia' (any ASCII case) takes the
    state whose abbreviation is 'DC' instead. Both rules are one join of the
    two bounded dimensions.
    """
    is_dc = ascii_fold(F.col("court_name")) == F.lit("district of columbia")
    dims = states.select("state_id", "state_name", "state_abbr").where(F.col("state_id").isNotNull())
    keys = raw.select("row_pos", "court_name", "derived_state")
    cond = F.when(is_dc, F.col("state_abbr") == F.lit("DC")).otherwise(
        like_matches(F.col("state_name"), F.col("derived_state"))
    )
    links = (
        keys.join(F.broadcast(dims), F.coalesce(cond, F.lit(False)), "inner")
        .groupBy("row_pos")
        .agg(F.min("state_id").alias("state_id"))
    )
    return raw.join(links, "row_pos", "left").select(
        F.col("row_pos").cast("long").alias("court_id"),
        F.col("state_id"),
        "court_name",
        "citation",
        circuit_number(F.col("appeals")).alias("circuit"),
        parse_int(F.col("established_raw")).alias("established"),
        parse_int(F.col("num_judges_raw")).alias("num_judges"),
        "established_raw",
        "num_judges_raw",
    )


def load_courts(court_pages: DataFrame, states: DataFrame, url: str = LISTING_URL) -> DataFrame:
    """The stored courts table built from the court listing page."""
    return courts_from_raw(extract_courts(court_pages, url), states)


def window_cases(responses: DataFrame, jurisdiction: str, date_min: str, with_body: bool = True) -> DataFrame:
    """In-window case rows of the kept pages, not numbered yet.

    ``rank`` is a case's index among its page's in-window results, taken from
    the filtered results array, so numbering needs no sort of the rows. Without
    ``with_body`` the opinion texts are not assembled.
    """
    return case_rows(rs.windowed_pages(responses, jurisdiction, date_min), with_body)


def case_rows(pages: DataFrame, with_body: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One row per in-window case of ``pages``, with the page's ``keep`` columns."""
    keep = keep or []
    return pages.select("fetch_seq", *keep, F.posexplode("cases").alias("rank", "_c")).select(
        "fetch_seq",
        *keep,
        F.col("rank").cast("long").alias("rank"),
        F.col("_c.result_pos").cast("int").alias("result_pos"),
        F.col("_c.case.id").alias("source_id"),
        F.col("_c.case.name").alias("case_name"),
        F.col("_c.case.name_abbreviation").alias("case_name_abbr"),
        F.col("_c.case.decision_date").alias("decision_date"),
        F.col("_c.case.court.name_abbreviation").alias("court_abbr"),
        *([rs.opinion_text(F.col("_c.case.casebody.data.opinions")).alias("case_body")] if with_body else []),
    )


def court_keys(courts: DataFrame) -> DataFrame:
    """Lowest court_id per ASCII-folded citation: the equi-join side of the lookup."""
    return (
        courts.where(F.col("citation").isNotNull())
        .groupBy(ascii_fold(F.col("citation")).alias("_cite_key"))
        .agg(F.min("court_id").alias("_plain_court_id"))
    )


def wildcard_court_map(abbrs: DataFrame, courts: DataFrame) -> DataFrame:
    """Lowest court_id whose citation fits each wildcard abbreviation (a LIKE pattern)."""
    return (
        abbrs.join(
            F.broadcast(courts.select("court_id", "citation")),
            F.coalesce(like_matches(F.col("citation"), F.col("court_abbr")), F.lit(False)),
            "inner",
        )
        .groupBy("court_abbr")
        .agg(F.min("court_id").alias("_wild_court_id"))
    )


def link_courts(rows: DataFrame, courts: DataFrame) -> DataFrame:
    """Attach ``court_id`` to rows carrying ``court_abbr``; never drops or repeats rows.

    Plain abbreviations use an equi-join on the folded text against the
    broadcast court keys. The few that hold '%' or '_' are compared with the
    list of all courts, which only those rows receive.
    """
    is_wild = has_like_wildcard(F.col("court_abbr"))
    keyed = rows.withColumn("_cite_key", F.when(~is_wild, ascii_fold(F.col("court_abbr")))).withColumn("_wild", is_wild)
    listed = courts.agg(F.collect_list(F.struct("citation", "court_id")).alias("_courts")).withColumn("_wild", F.lit(True))
    fitting = F.filter("_courts", lambda c: F.coalesce(like_matches(c["citation"], F.col("court_abbr")), F.lit(False)))
    return (
        keyed.join(F.broadcast(court_keys(courts)), "_cite_key", "left")
        .join(F.broadcast(listed), "_wild", "left")
        .withColumn("court_id", F.coalesce("_plain_court_id", F.array_min(F.transform(fitting, lambda c: c["court_id"]))))
        .drop("_cite_key", "_plain_court_id", "_wild", "_courts")
    )


def load_cases(
    responses: DataFrame,
    courts: DataFrame,
    jurisdiction: str = rs.DEFAULT_JURISDICTION,
    date_min: str = rs.DEFAULT_DATE_MIN,
    first_id: int = 1,
    with_body: bool = True,
) -> DataFrame:
    """The stored cases table: windowed cases numbered in load order, linked to courts.

    case_id counts from ``first_id`` without gaps in (fetch_seq, result_pos)
    order: a page's offset is a prefix sum over per-page counts, plus the
    case's rank inside its page. The rows are written once before they are
    numbered, so bodies are decoded once and never sorted or gathered.
    """
    staged = store.cut_lineage(window_cases(responses, jurisdiction, date_min, with_body))
    n_pages = staged.select("fetch_seq").distinct().count()
    per_page = staged.groupBy("fetch_seq").agg(F.count(F.lit(1)).alias("n_cases"))
    offsets = prefix_offsets(per_page, "fetch_seq", "n_cases").select("fetch_seq", "offset")
    numbered = join_small(staged, offsets, "fetch_seq", known_rows=n_pages)
    rows = numbered.withColumn("case_id", (F.col("offset") + F.col("rank") + F.lit(first_id)).cast("long"))
    columns = CASES_COLUMNS if with_body else [c for c in CASES_COLUMNS if c != "case_body"]
    return link_courts(rows, courts).select(*columns)


def build_tables(
    sheet: DataFrame,
    court_pages: DataFrame,
    responses: DataFrame,
    jurisdiction: str = rs.DEFAULT_JURISDICTION,
    date_min: str = rs.DEFAULT_DATE_MIN,
    with_body: bool = True,
    numbered: bool = True,
) -> Tables:
    """All three stored tables from the raw inputs, in dependency order.

    ``with_body=False`` leaves ``case_body`` out of the cases table.
    ``numbered=False`` leaves out ``case_id``: the cases are then a lazy plan
    that an answer reads in one pass, without a written copy of the corpus.
    """
    # The states table is a projection of one small sheet and is cheaper to
    # recompute than to store; the courts table needs the HTML parse, so it is
    # written once and every later use reads the written rows.
    states = load_states(sheet)
    courts = store.cut_lineage(load_courts(court_pages, states))
    if numbered:
        cases = load_cases(responses, courts, jurisdiction, date_min, with_body=with_body)
    else:
        cases = link_courts(window_cases(responses, jurisdiction, date_min, with_body), courts)
    return Tables(states, courts, cases)


def court_dimension(tables: Tables) -> DataFrame:
    """One row per court that has an existing state, with that state's attributes.

    ``state_name`` is the name of the lowest state_id sharing the abbreviation,
    so every grouping by abbreviation has a single name. Both inputs are
    bounded dimensions, so the result is broadcast wherever it is used.
    """
    states = tables.states.where(F.col("state_id").isNotNull())
    first_of_abbr = states.groupBy("state_abbr").agg(
        F.min_by("state_name", "state_id").alias("abbr_state_name")
    )
    one_per_id = states.groupBy("state_id").agg(
        F.min_by(
            F.struct("state_abbr", "census_region", "census_division"), "state_abbr"
        ).alias("_s")
    )
    st = one_per_id.select("state_id", "_s.*").join(first_of_abbr, "state_abbr")
    return tables.courts.select(
        "court_id", "state_id", "court_name", "citation", F.col("circuit").alias("court_circuit")
    ).join(st, "state_id").select(
        "court_id",
        "state_id",
        "court_name",
        "citation",
        "court_circuit",
        "state_abbr",
        F.col("abbr_state_name").alias("state_name"),
        "census_region",
        "census_division",
    )


def located_cases(tables: Tables, case_columns: list[str] | None = None) -> DataFrame:
    """Cases linked to a court whose state exists, with court and state attributes."""
    cases = tables.cases.where(F.col("court_id").isNotNull()).select(*dict.fromkeys(["court_id", *(case_columns or [])]))
    return cases.join(F.broadcast(court_dimension(tables)), "court_id")


def resolved_cases(cases: DataFrame) -> DataFrame:
    """Stored cases that link to a court, whether or not the court has a state."""
    return cases.where(F.col("court_id").isNotNull())


def write_tables(spark: SparkSession, tables: Tables, rejected: DataFrame, root: str) -> dict[str, int]:
    """Write states, courts, cases and the quarantine of rejected pages, and publish them together.

    Readers keep the last published tables until all four are written, so a
    failed run never shows a mix.
    """
    written = {"states": tables.states, "courts": tables.courts, "cases": tables.cases, "quarantine": rejected}
    return store.write_version(spark, root, written)


def read_tables(spark: SparkSession, root: str) -> Tables:
    """The last published stored tables under ``root``."""
    return Tables(*(store.read_latest(spark, root, name) for name in ("states", "courts", "cases")))


def append_cases(
    stored_cases: DataFrame,
    stored_urls: DataFrame,
    landed: DataFrame,
    courts: DataFrame,
    jurisdiction: str = rs.DEFAULT_JURISDICTION,
    date_min: str = rs.DEFAULT_DATE_MIN,
) -> tuple[DataFrame, DataFrame]:
    """Case rows to append for newly landed pages, and the urls they come from.

    Landings whose url is already stored are skipped, so appending the same
    batch twice adds nothing. New cases are numbered from the stored maximum
    case_id + 1 in (fetch_seq, result_pos) order; stored rows are not touched
    and stored pages are not read.
    """
    known = stored_urls.select(F.col("url").alias("_known")).distinct()
    fresh = landed.select(*rs.LANDING_COLUMNS).join(known, F.col("url").eqNullSafe(F.col("_known")), "left_anti")
    top = stored_cases.agg(F.max("case_id").alias("m")).first()
    first_id = (top["m"] or 0) + 1
    rows = load_cases(fresh, courts, jurisdiction, date_min, first_id=first_id)
    return rows, fresh.select("url").distinct()

"""Streaming answers: landed pages and prompt lines processed as they arrive.

Each job runs its stream to completion over what is available
(``availableNow``), keeping its checkpoint and store under ``root``; running
it again with the same ``root`` resumes where it stopped. The returned
DataFrame reads the current answer from the store.

Per-page outputs are small partial aggregates (per page and state, or per
page and date), so the store grows with pages rather than with text, and the
final sums run over those partials only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlens.functions.text import count_token, like_contains, n_tokens, ratio
from courtlens.plans.tables import Tables, court_dimension, link_courts
from courtlens.sources import responses as rs
from courtlens.streaming.landing import current_output, run_landing_stream

MERGED_SCHEMA = (
    "url string, body string, fetch_seq bigint, page_no int, jurisdiction string, fetched_at timestamp"
)
CASES_SCHEMA = (
    "fetch_seq bigint, result_pos int, jurisdiction string, source_id bigint, case_name string, "
    "case_name_abbr string, decision_date string, court_abbr string, case_body string"
)
QUARANTINE_SCHEMA = (
    "url string, fetch_seq bigint, page_no int, jurisdiction string, fetched_at timestamp, reason string"
)


def _decoded(pages: DataFrame) -> DataFrame:
    return rs.decode(pages.select(*rs.LANDING_COLUMNS))


def merged_output(pages: DataFrame) -> DataFrame:
    """Per-page output: the winning landing row itself."""
    return pages.select(*rs.LANDING_COLUMNS)


def cases_output(pages: DataFrame) -> DataFrame:
    """Per-page output: one row per case result of a decodable page."""
    return rs.flatten_pages(_decoded(pages).where(F.col("reason").isNull())).select(*rs.FLAT_COLUMNS)


def quarantine_output(pages: DataFrame) -> DataFrame:
    """Per-page output: the landing and its reason when the body is not a page."""
    return _decoded(pages).where(F.col("reason").isNotNull()).select(*rs.LANDING_META, "reason")


def _windowed(pages: DataFrame) -> DataFrame:
    return rs.corpus_window(cases_output(pages))


def _located(pages: DataFrame, tables: Tables) -> DataFrame:
    linked = link_courts(_windowed(pages), tables.courts)
    return linked.join(F.broadcast(court_dimension(tables)), "court_id")


def stream_merge_responses(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """The earliest landing per url over everything streamed so far."""
    run_landing_stream(stream, root, {"merged": merged_output})
    return current_output(spark, root, "merged", MERGED_SCHEMA).select(*rs.LANDING_COLUMNS)


def stream_ingest_cases(spark: SparkSession, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """(case rows, quarantined landings) of the current winning pages."""
    run_landing_stream(stream, root, {"cases": cases_output, "quarantine": quarantine_output})
    return (
        current_output(spark, root, "cases", CASES_SCHEMA).select(*rs.FLAT_COLUMNS),
        current_output(spark, root, "quarantine", QUARANTINE_SCHEMA).select(*rs.LANDING_META, "reason"),
    )


def stream_cases_by_state(spark: SparkSession, stream: DataFrame, root: str, tables: Tables) -> DataFrame:
    """Located cases per state and their share, kept current as pages land."""

    def per_page(pages: DataFrame) -> DataFrame:
        return _located(pages, tables).groupBy("fetch_seq", "state_abbr", "state_name").agg(
            F.count(F.lit(1)).alias("n")
        )

    run_landing_stream(stream, root, {"state_counts": per_page})
    parts = current_output(spark, root, "state_counts", "fetch_seq bigint, state_abbr string, state_name string, n long")
    counts = parts.groupBy("state_abbr").agg(F.first("state_name").alias("state_name"), F.sum("n").alias("n_cases"))
    total = F.sum("n_cases").over(Window.partitionBy())
    return counts.select("state_abbr", "state_name", F.col("n_cases").cast("long").alias("n_cases"),
                         ratio(F.col("n_cases"), total).alias("share"))


def stream_match_rate_by_state(
    spark: SparkSession, stream: DataFrame, root: str, tables: Tables, word: str
) -> DataFrame:
    """One word's per-state match rate, kept current as pages land."""

    def per_page(pages: DataFrame) -> DataFrame:
        return _located(pages, tables).groupBy("fetch_seq", "state_abbr").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(like_contains(F.col("case_body"), word)).alias("m")
        )

    run_landing_stream(stream, root, {"state_matches": per_page})
    parts = current_output(spark, root, "state_matches", "fetch_seq bigint, state_abbr string, n long, m long")
    return parts.groupBy("state_abbr").agg(ratio(F.sum("m"), F.sum("n")).alias("rate"))


def stream_word_frequency(
    spark: SparkSession, stream: DataFrame, root: str, words: list[str]
) -> DataFrame:
    """Listed words' frequency per decision date, kept current as pages land."""
    distinct = list(dict.fromkeys(words))

    def per_page(pages: DataFrame) -> DataFrame:
        body = F.col("case_body")
        return _windowed(pages).groupBy("fetch_seq", "decision_date").agg(
            F.sum(n_tokens(body)).alias("n_tokens"),
            *[F.sum(count_token(body, w)).alias(f"c{i}") for i, w in enumerate(distinct)],
        )

    run_landing_stream(stream, root, {"date_words": per_page})
    schema = "fetch_seq bigint, decision_date string, n_tokens long" + "".join(
        f", c{i} long" for i in range(len(distinct))
    )
    parts = current_output(spark, root, "date_words", schema)
    if not words:
        return spark.createDataFrame([], "word_pos int, word string, decision_date string, frequency double")
    per_date = parts.groupBy("decision_date").agg(
        F.sum("n_tokens").alias("n_tokens"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(distinct))]
    )
    slot = {w: i for i, w in enumerate(distinct)}
    series = F.array(
        *[F.struct(F.lit(p).alias("word_pos"), F.lit(w).alias("word"), F.col(f"c{slot[w]}").alias("n"))
          for p, w in enumerate(words)]
    )
    return per_date.select("decision_date", "n_tokens", F.explode(series).alias("_s")).select(
        F.col("_s.word_pos").cast("int").alias("word_pos"),
        F.col("_s.word").alias("word"),
        "decision_date",
        ratio(F.col("_s.n"), F.col("n_tokens")).alias("frequency"),
    )

"""One job per question, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw inputs as Parquet: ``state_sheet``, ``court_pages``,
``responses`` and ``prompt_lines``. Each job reads what it needs, builds the
stored tables lazily (so Catalyst sees the whole plan and prunes columns end to
end) and returns a DataFrame without collecting it. Parameters have the
defaults a user of the prompt would type; pass others by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.operators import (
    approx,
    citations,
    counts,
    diagnostics,
    distinctive,
    matching,
    passages,
    prompts,
    search,
    trends,
)
from courtlens.plans import refresh, store
from courtlens.plans import tables as tb
from courtlens.sources import responses as rs
from courtlens.sources.court_listing import extract_courts as _extract_courts
from courtlens.sources.states import load_states as _load_states
from courtlens.streaming import queries as sq
from courtlens.streaming.landing import landing_stream

# Probe words: a common word, a verb, a word that also matches inside others.
DEFAULT_WORD = "the"
DEFAULT_WORDS = ["the", "women", "has"]
DEFAULT_QUERY = "rights of women before the court"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_tables(
    spark: SparkSession,
    data_dir: str,
    jurisdiction: str = rs.DEFAULT_JURISDICTION,
    date_min: str = rs.DEFAULT_DATE_MIN,
    with_body: bool = True,
    numbered: bool = True,
) -> tb.Tables:
    """The three stored tables built from the raw inputs in ``data_dir``."""
    return tb.build_tables(
        read(spark, data_dir, "state_sheet"),
        read(spark, data_dir, "court_pages"),
        read(spark, data_dir, "responses"),
        jurisdiction,
        date_min,
        with_body,
        numbered,
    )


def count_tables(spark: SparkSession, data_dir: str) -> tb.Tables:
    """Tables without opinion texts and case numbers, for answers that only count cases."""
    return raw_tables(spark, data_dir, with_body=False, numbered=False)


def text_tables(spark: SparkSession, data_dir: str) -> tb.Tables:
    """Tables without case numbers, for answers that read every text once."""
    return raw_tables(spark, data_dir, numbered=False)


# Loading -----------------------------------------------------------------


def _courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The courts built from the raw inputs, not written."""
    return tb.load_courts(read(spark, data_dir, "court_pages"), _load_states(read(spark, data_dir, "state_sheet")))


def load_states(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored states table: numeric id and the six kept sheet fields, copied exactly."""
    root = root or store.store_root(spark)
    store.write_version(spark, root, {"states": _load_states(read(spark, data_dir, "state_sheet"))})
    return store.read_latest(spark, root, "states")


def extract_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per court listed on the earliest listing page, with the derived state name."""
    return _extract_courts(read(spark, data_dir, "court_pages"))


def load_courts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored courts table: typed fields, circuit number and the state each court belongs to."""
    root = root or store.store_root(spark)
    states = load_states(spark, data_dir, root)
    store.write_version(spark, root, {"courts": tb.load_courts(read(spark, data_dir, "court_pages"), states)})
    return store.read_latest(spark, root, "courts")


def merge_responses(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = rs.DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Append landings from ``cutoff`` on to the stored responses, new urls only.

    A ``root`` without stored responses starts with the landings before
    ``cutoff``; stored ones are never replaced.
    """
    root = root or f"{store.store_root(spark)}/responses-{store.new_version()}"
    landed = read(spark, data_dir, "responses")
    if store.read_appended(spark, root, "responses") is None:
        before = landed.where(F.col("fetched_at") < rs.cutoff_literal(cutoff))
        store.write_version(spark, root, {"responses": rs.first_per_url(before.select(*rs.LANDING_COLUMNS))})
    after = landed.where(F.col("fetched_at") >= rs.cutoff_literal(cutoff))
    stored = store.read_appended(spark, root, "responses")
    store.write_version(spark, root, {"responses": rs.append_new_urls(stored, after)})
    return store.read_appended(spark, root, "responses")


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing whose body is not a page of case results, with the reason."""
    return rs.rejected_responses(read(spark, data_dir, "responses"))


def flatten_cases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per case result of the kept, decodable pages; the other pages go to the quarantine table."""
    store.write_version(spark, root or store.store_root(spark), {"quarantine": rejected_responses(spark, data_dir)})
    return rs.flatten_cases(read(spark, data_dir, "responses"))


def corpus_window(
    spark: SparkSession,
    data_dir: str,
    jurisdiction: str = rs.DEFAULT_JURISDICTION,
    date_min: str = rs.DEFAULT_DATE_MIN,
) -> DataFrame:
    """Flattened cases of one jurisdiction decided on or after ``date_min`` (text order)."""
    return rs.corpus_window(rs.flatten_cases(read(spark, data_dir, "responses")), jurisdiction, date_min)


def first_pages(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Kept landings whose position in their crawl is below ``n``."""
    return rs.first_pages(read(spark, data_dir, "responses"), n)


def load_cases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored tables; the cases are numbered in load order and linked to courts."""
    root = root or store.store_root(spark)
    tb.write_tables(spark, raw_tables(spark, data_dir), rejected_responses(spark, data_dir), root)
    return store.read_latest(spark, root, "cases")


def resolved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cases linked to a court, whether or not the court has a state."""
    return tb.resolved_cases(raw_tables(spark, data_dir).cases)


# Counts ------------------------------------------------------------------


def total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of located cases: linked to a court whose state exists."""
    return counts.total_cases(count_tables(spark, data_dir))


def cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cases and their share per state abbreviation."""
    return counts.cases_by_state(count_tables(spark, data_dir))


def cases_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cases and their share per district court."""
    return counts.cases_by_court(count_tables(spark, data_dir))


def cases_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cases and their share per appeals circuit."""
    return counts.cases_by_circuit(count_tables(spark, data_dir))


def cases_by_census_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cases and their share per census region."""
    return counts.cases_by_census_region(count_tables(spark, data_dir))


def cases_by_census_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cases and their share per census region and division."""
    return counts.cases_by_census_division(count_tables(spark, data_dir))


def cases_by_state_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cases per state and exact decision-date text."""
    return counts.cases_by_state_by_date(count_tables(spark, data_dir))


def state_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map dataset: located cases per state abbreviation."""
    return counts.state_count_map(count_tables(spark, data_dir))


def states_without_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with no located case, with their number of courts."""
    return counts.states_without_cases(count_tables(spark, data_dir))


# Matching ----------------------------------------------------------------


def match_rate_by_state(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Share of each state's located cases whose text contains ``word``."""
    return matching.match_rate_by_state(text_tables(spark, data_dir), word)


def match_rate_by_court(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Cases, matches and match rate of ``word`` per court."""
    return matching.match_rate_by_court(text_tables(spark, data_dir), word)


def match_rate_by_circuit(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Cases, matches and match rate of ``word`` per appeals circuit."""
    return matching.match_rate_by_circuit(text_tables(spark, data_dir), word)


def match_rate_by_census_region(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Cases, matches and match rate of ``word`` per census region."""
    return matching.match_rate_by_census_region(text_tables(spark, data_dir), word)


def match_rate_by_census_division(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Cases, matches and match rate of ``word`` per census region and division."""
    return matching.match_rate_by_census_division(text_tables(spark, data_dir), word)


def match_count_by_date(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Cases, matches and match rate of ``word`` per decision date, over all stored cases."""
    return matching.match_count_by_date(text_tables(spark, data_dir), word)


def match_rate_by_year(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Cases, matches and match rate of ``word`` per decision year, over all stored cases."""
    return matching.match_rate_by_year(text_tables(spark, data_dir), word)


def match_rates_for_words(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """match_rate_by_state for every distinct word of ``words`` from one scan."""
    return matching.match_rates_for_words(text_tables(spark, data_dir), list(DEFAULT_WORDS if words is None else words))


def cases_matching(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Located cases containing ``word``, numbered by state then case."""
    return matching.cases_matching(raw_tables(spark, data_dir), word)


def cases_matching_all(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Located cases containing every one of ``words``, numbered by state then case."""
    return matching.cases_matching_all(raw_tables(spark, data_dir), list(words or ["the", "court"]))


def cases_matching_any(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Located cases containing at least one of ``words``, numbered by state then case."""
    return matching.cases_matching_any(raw_tables(spark, data_dir), list(words or ["women", "éan"]))


def case_table(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Display rows of the matching-cases table for ``word``."""
    return matching.case_table(raw_tables(spark, data_dir), word)


def state_rate_map(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Map dataset: match rate of ``word`` per state, rounded to two places as Python rounds."""
    return matching.state_rate_map(text_tables(spark, data_dir), word)


def case_passages(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_WORD, context: int = 100) -> DataFrame:
    """Every occurrence of ``phrase`` in the located cases with the ``context`` characters around it."""
    return passages.case_passages(raw_tables(spark, data_dir), phrase, context)


# Search and citations ------------------------------------------------------


def search_cases(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, root: str | None = None) -> DataFrame:
    """Stored cases ranked by relevance to ``query`` (BM25).

    A ``root`` that holds stored tables and an index is searched as it is;
    otherwise both are built there first.
    """
    root = root or f"{store.store_root(spark)}/search-{store.new_version()}"
    if not store.is_published(spark, root, "index_size"):
        tb.write_tables(spark, raw_tables(spark, data_dir), rejected_responses(spark, data_dir), root)
        search.build_index(store.read_latest(spark, root, "cases"), root)
    return search.search(spark, root, tb.read_tables(spark, root), query)


def case_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every citation of every opinion, with the case of the corpus that it leads to."""
    return citations.case_citations(read(spark, data_dir, "responses"))


# Trends ------------------------------------------------------------------


def word_frequency(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Share of each date's tokens equal to each listed word (dense over words and dates)."""
    return trends.word_frequency(text_tables(spark, data_dir), list(DEFAULT_WORDS if words is None else words))


def tokens_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and whitespace tokens per exact decision-date text."""
    return trends.tokens_by_date(text_tables(spark, data_dir))


def date_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision dates in the order their first case was loaded."""
    return trends.date_axis(raw_tables(spark, data_dir, with_body=False))


def frequency_series(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """One row per axis date with the listed words' frequencies as an array."""
    return trends.frequency_series(raw_tables(spark, data_dir), list(DEFAULT_WORDS if words is None else words))


def case_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and characters of each stored case."""
    return trends.case_token_counts(raw_tables(spark, data_dir))


def word_frequency_by_state(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Share of each state's tokens equal to each listed word."""
    return trends.word_frequency_by_state(text_tables(spark, data_dir), list(DEFAULT_WORDS if words is None else words))


def token_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (date, token) pair with its count and share of the date's tokens."""
    return trends.token_counts_by_date(raw_tables(spark, data_dir))


def top_words_by_date(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of each date."""
    return trends.top_words_by_date(raw_tables(spark, data_dir), k)


def vocabulary_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct token texts and all tokens per date."""
    return trends.vocabulary_by_date(raw_tables(spark, data_dir))


def distinctive_words_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each state's cases most apart from those of all other states."""
    return distinctive.distinctive_words_by_state(text_tables(spark, data_dir), k)


# Data quality -------------------------------------------------------------


def courts_without_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courts whose derived state name found no state."""
    return diagnostics.courts_without_state(_courts(spark, data_dir))


def unresolved_case_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Court abbreviations of windowed cases that link to no court, with counts."""
    return diagnostics.unresolved_case_courts(corpus_window(spark, data_dir), _courts(spark, data_dir))


def shared_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations (ASCII case ignored) carried by several courts."""
    return diagnostics.shared_citations(_courts(spark, data_dir))


def duplicate_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream cases seen at more than one result position, and whether copies agree."""
    return diagnostics.duplicate_case_records(rs.flatten_cases(read(spark, data_dir, "responses")))


def refetched_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls landed more than once, and whether any body differs from the kept one."""
    return diagnostics.refetched_urls(read(spark, data_dir, "responses"))


def nonstandard_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded cases whose decision date is not a real calendar day."""
    return diagnostics.nonstandard_dates(rs.flatten_cases(read(spark, data_dir, "responses")))


def integer_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Court fields whose text is not a plain integer, kept raw."""
    return diagnostics.integer_field_errors(_courts(spark, data_dir))


def fetch_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-page urls named by kept pages but never landed."""
    return diagnostics.fetch_frontier(read(spark, data_dir, "responses"))


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept page's head and position in its crawl, from next links."""
    return diagnostics.page_chain_order(read(spark, data_dir, "responses"))


def court_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For case courts that link to none, the court that the page's full court name means."""
    case = F.explode("cases.case")
    courts = rs.windowed_pages(read(spark, data_dir, "responses")).select(case.alias("c")).select("c.court.*")
    windowed = courts.select(F.col("name_abbreviation").alias("court_abbr"), F.col("name").alias("upstream_name"))
    return diagnostics.court_suggestions(windowed, store.cut_lineage(_courts(spark, data_dir)))


def empty_case_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed cases with a missing or empty opinion text."""
    return diagnostics.empty_case_bodies(corpus_window(spark, data_dir))


def cases_per_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded results, distinct cases, pages and date range per jurisdiction."""
    return diagnostics.cases_per_jurisdiction(rs.flatten_cases(read(spark, data_dir, "responses")))


# Prompt log ----------------------------------------------------------------


def prompt_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged prompt lines parsed into command, action and used words."""
    return prompts.parse_commands(read(spark, data_dir, "prompt_lines"))


def prompt_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and used words per session and action."""
    return prompts.prompt_action_counts(prompt_commands(spark, data_dir))


def prompt_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of any map request, the match rate of every state."""
    return prompts.prompt_match_rates(raw_tables(spark, data_dir), prompt_commands(spark, data_dir))


def prompt_case_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of any case-list request, its matching cases numbered by state."""
    return prompts.prompt_case_lists(raw_tables(spark, data_dir), prompt_commands(spark, data_dir))


def prompt_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of any trend request, its frequency on every date."""
    return prompts.prompt_word_frequency(raw_tables(spark, data_dir), prompt_commands(spark, data_dir))


def answer_prompt_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer every logged request from stored tables; one row per line with the size of its answer.

    A ``root`` without stored tables gets them first. The answer rows of each
    distinct request are written there as ``answer_<action>``.
    """
    root = root or f"{store.store_root(spark)}/answers-{store.new_version()}"
    if not store.is_published(spark, root, "cases"):
        tb.write_tables(spark, raw_tables(spark, data_dir), rejected_responses(spark, data_dir), root)
    commands = prompt_commands(spark, data_dir)
    answers = prompts.answer_requests(tb.read_tables(spark, root), commands)
    store.write_version(spark, root, {f"answer_{action}": rows for action, rows in answers.items()})
    written = {action: store.read_latest(spark, root, f"answer_{action}") for action in answers}
    return prompts.answered_lines(commands, written)


# Approximate answers -------------------------------------------------------


def approx_distinct_tokens_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per date (HyperLogLog; exact for small vocabularies)."""
    return approx.approx_distinct_tokens_by_date(raw_tables(spark, data_dir))


def approx_top_words_by_date(spark: SparkSession, data_dir: str, s: float = 0.01) -> DataFrame:
    """Tokens holding at least share ``s`` of their date's tokens (Misra-Gries)."""
    return approx.approx_top_words_by_date(raw_tables(spark, data_dir), s)


def approx_word_frequency(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Count-min estimates of the listed words' frequency per date."""
    return approx.approx_word_frequency(raw_tables(spark, data_dir), list(DEFAULT_WORDS if words is None else words))


def approx_match_rate_by_state(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Per-state match rate of ``word`` from a Hoeffding-sized case sample."""
    return approx.approx_match_rate_by_state(raw_tables(spark, data_dir), word)


# Stored tables -------------------------------------------------------------


def rebuild_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write states, courts, cases and the quarantine as new versions; one row per stored table."""
    root = root or store.store_root(spark)
    written = tb.write_tables(spark, raw_tables(spark, data_dir), rejected_responses(spark, data_dir), root)
    rows = [(name, written[name]) for name in ("states", "courts", "cases")]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def append_cases(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = rs.DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Append the cases of pages landed from ``cutoff`` on to the store at ``root``.

    A ``root`` without cases starts with those landed before ``cutoff``; later
    calls leave stored pages unread. Cases and the urls they come from become
    visible together, so a failed call can be repeated.
    """
    root = root or f"{store.store_root(spark)}/cases-{store.new_version()}"
    landed = read(spark, data_dir, "responses")
    courts = store.cut_lineage(_courts(spark, data_dir))
    if store.read_appended(spark, root, "cases") is None:
        before = landed.where(F.col("fetched_at") < rs.cutoff_literal(cutoff))
        store.write_version(spark, root, {"cases": tb.load_cases(before, courts), "urls": before.select("url").distinct()})
    after = landed.where(F.col("fetched_at") >= rs.cutoff_literal(cutoff))
    stored, urls = (store.read_appended(spark, root, name) for name in ("cases", "urls"))
    new_rows, new_urls = tb.append_cases(stored, urls, after, courts)
    store.write_version(spark, root, {"cases": new_rows, "urls": new_urls})
    return store.read_appended(spark, root, "cases")


def daily_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the days that the store at ``root`` lacks; one row per loaded day with what it added."""
    root = root or f"{store.store_root(spark)}/daily-{store.new_version()}"
    courts = store.cut_lineage(_courts(spark, data_dir))
    return refresh.refresh(spark, read(spark, data_dir, "responses"), courts, root)


# Streaming -----------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str) -> str:
    """A new store for one stream; pass the same ``root`` again to resume it."""
    return f"{store.shared_dir(spark).rstrip('/')}/courtlens-streams/{name}-{store.new_version()}"


def stream_merge_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The earliest landing per url, maintained by a stream over the landing table."""
    root = root or _stream_root(spark, "merge")
    return sq.stream_merge_responses(spark, landing_stream(spark, data_dir), root)


def stream_ingest_cases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Case rows of the winning pages, ingested exactly once by a stream."""
    root = root or _stream_root(spark, "ingest")
    cases, _quarantine = sq.stream_ingest_cases(spark, landing_stream(spark, data_dir), root)
    return cases


def stream_cases_by_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """cases_by_state kept current by a stream over the landing table."""
    tables = count_tables(spark, data_dir)
    root = root or _stream_root(spark, "cases-by-state")
    return sq.stream_cases_by_state(spark, landing_stream(spark, data_dir), root, tables)


def stream_match_rate_by_state(
    spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD, root: str | None = None
) -> DataFrame:
    """match_rate_by_state of ``word`` kept current by a stream."""
    tables = count_tables(spark, data_dir)
    root = root or _stream_root(spark, "match-rate")
    return sq.stream_match_rate_by_state(spark, landing_stream(spark, data_dir), root, tables, word)


def stream_word_frequency(
    spark: SparkSession, data_dir: str, words: list[str] | None = None, root: str | None = None
) -> DataFrame:
    """word_frequency of the listed words kept current by a stream."""
    root = root or _stream_root(spark, "word-frequency")
    return sq.stream_word_frequency(spark, landing_stream(spark, data_dir), root, list(DEFAULT_WORDS if words is None else words))


def stream_prompt_answers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """prompt_commands appended exactly once by a stream over the prompt log."""
    root = root or _stream_root(spark, "prompts")
    return sq.stream_prompt_answers(spark, landing_stream(spark, data_dir, "prompt_lines"), root)

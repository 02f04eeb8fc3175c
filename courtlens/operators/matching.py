"""Which cases contain a word or phrase, and at what rate per group.

Containment is SQL ``LIKE '%W%'`` with ASCII-only case folding (see
:func:`courtlens.functions.text.like_contains`). Rates count matches and cases
in the same aggregate (``count_if`` next to ``count``), so the case bodies are
scanned once and groups with no match come out as 0.0 rather than missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.functions.text import label, like_contains, ratio, round_ratio
from courtlens.plans.numbering import number_rows
from courtlens.plans.tables import Tables, located_cases

CASE_LIST_COLUMNS = [
    "row_pos", "case_id", "state_abbr", "state_name", "case_name", "case_name_abbr",
    "court_name", "citation",
]


def _rates(rows: DataFrame, keys: list[str], match: Column) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cases"), F.count_if(match).alias("n_matching")
    )
    return agg.withColumn("rate", ratio(F.col("n_matching"), F.col("n_cases")))


def match_counts_by(tables: Tables, keys: list[str], word: str) -> DataFrame:
    """n_cases, n_matching and rate of located cases per ``keys``."""
    rows = located_cases(tables, ["case_body"])
    return _rates(rows, keys, like_contains(F.col("case_body"), word))


def match_rate_by_state(tables: Tables, word: str) -> DataFrame:
    """Fraction of each state's located cases whose body contains ``word``."""
    return match_counts_by(tables, ["state_abbr"], word).select("state_abbr", "rate")


def match_rate_by_court(tables: Tables, word: str) -> DataFrame:
    """Cases, matches and match rate of ``word`` per court with located cases."""
    return match_counts_by(tables, ["court_id"], word).select("court_id", "n_cases", "n_matching", "rate")


def match_rate_by_circuit(tables: Tables, word: str) -> DataFrame:
    """Cases, matches and match rate of ``word`` per appeals circuit (null its own group)."""
    return (
        match_counts_by(tables, ["court_circuit"], word)
        .withColumnRenamed("court_circuit", "circuit")
        .select("circuit", "n_cases", "n_matching", "rate")
    )


def match_rate_by_census_region(tables: Tables, word: str) -> DataFrame:
    """Cases, matches and match rate of ``word`` per census region ('' its own group)."""
    return match_counts_by(tables, ["census_region"], word).select(
        "census_region", "n_cases", "n_matching", "rate"
    )


def match_rate_by_census_division(tables: Tables, word: str) -> DataFrame:
    """Cases, matches and match rate of ``word`` per census region and division."""
    return match_counts_by(tables, ["census_region", "census_division"], word).select(
        "census_region", "census_division", "n_cases", "n_matching", "rate"
    )


def match_count_by_date(tables: Tables, word: str) -> DataFrame:
    """Per decision date over all stored cases: how many contain ``word``."""
    return _rates(
        tables.cases.select("decision_date", "case_body"),
        ["decision_date"],
        like_contains(F.col("case_body"), word),
    ).select("decision_date", "n_cases", "n_matching", "rate")


def match_rate_by_year(tables: Tables, word: str) -> DataFrame:
    """Per decision year (the date's first four characters) over all stored cases: how many contain ``word``."""
    rows = tables.cases.select(F.substring("decision_date", 1, 4).alias("decision_year"), "case_body")
    match = like_contains(F.col("case_body"), word)
    return _rates(rows, ["decision_year"], match).select("decision_year", "n_cases", "n_matching", "rate")


def match_rates_for_words(tables: Tables, words: list[str]) -> DataFrame:
    """match_rate_by_state for each distinct word, from one scan of the bodies.

    Each word adds one ``count_if`` column to a single aggregate; the wide
    per-state row is then unpivoted to one row per (word, state).
    """
    distinct = list(dict.fromkeys(words))
    if not distinct:
        return tables.states.sparkSession.createDataFrame([], "word string, state_abbr string, rate double")
    rows = located_cases(tables, ["case_body"])
    aggs = [F.count_if(like_contains(F.col("case_body"), w)).alias(f"_m{i}") for i, w in enumerate(distinct)]
    wide = rows.groupBy("state_abbr").agg(F.count(F.lit(1)).alias("n_cases"), *aggs)
    pairs = F.array(
        *[F.struct(F.lit(w).alias("word"), F.col(f"_m{i}").alias("n")) for i, w in enumerate(distinct)]
    )
    return wide.select("state_abbr", "n_cases", F.explode(pairs).alias("_p")).select(
        F.col("_p.word").alias("word"), "state_abbr", ratio(F.col("_p.n"), F.col("n_cases")).alias("rate")
    )


def state_rate_map(tables: Tables, word: str) -> DataFrame:
    """Map dataset: each state's match rate rounded to two places as Python rounds."""
    counts = match_counts_by(tables, ["state_abbr"], word)
    return counts.select("state_abbr", round_ratio(F.col("n_matching"), F.col("n_cases")).alias("rate"))


def _case_list(rows: DataFrame) -> DataFrame:
    """Number matching located cases by (state_abbr, case_id) and order them so."""
    numbered = number_rows(rows, "case_id", "row_pos", order_prefix=["state_abbr"])
    return numbered.select(*CASE_LIST_COLUMNS).orderBy("row_pos")


def cases_matching_all(tables: Tables, words: list[str]) -> DataFrame:
    """Located cases whose body contains every one of ``words``, ordered by state."""
    if not words:
        raise ValueError("cases_matching_all needs at least one word")
    cond = reduce(lambda a, b: a & b, [like_contains(F.col("case_body"), w) for w in words])
    rows = located_cases(tables, ["case_id", "case_name", "case_name_abbr", "case_body"]).where(cond)
    return _case_list(rows)


def cases_matching_any(tables: Tables, words: list[str]) -> DataFrame:
    """Located cases whose body contains at least one of ``words``, ordered by state."""
    if not words:
        raise ValueError("cases_matching_any needs at least one word")
    cond = reduce(lambda a, b: a | b, [like_contains(F.col("case_body"), w) for w in words])
    rows = located_cases(tables, ["case_id", "case_name", "case_name_abbr", "case_body"]).where(cond)
    return _case_list(rows)


def cases_matching(tables: Tables, word: str) -> DataFrame:
    """Located cases whose body contains ``word``, numbered in (state, case) order."""
    return cases_matching_all(tables, [word])


def case_table(tables: Tables, word: str) -> DataFrame:
    """Display rows for the matching-cases table."""
    return cases_matching(tables, word).select(
        "row_pos",
        "case_id",
        "case_name",
        "case_name_abbr",
        label(F.col("court_name"), F.col("citation")).alias("court_label"),
        label(F.col("state_name"), F.col("state_abbr")).alias("state_label"),
    )

"""Approximate trend and rate answers with stated error bounds.

* Distinct tokens per date: HyperLogLog++ (``approx_count_distinct``) keeps one
  small sketch per date and task instead of shuffling every (date, token) pair;
  dates whose estimate is small are recounted exactly.
* Heavy tokens per date: Misra-Gries summaries. Each task counts its own
  tokens and keeps its ``k`` largest counters minus the (k+1)-th; summaries are
  summed per date and pruned again. Counts never overshoot and undercount by
  at most N/(k+1).
* Word frequency: a count-min sketch built with Spark aggregates, ``depth``
  hash rows of ``width`` cells per date. Estimates never undershoot and exceed
  by at most e/width of the date's tokens with probability 1 - exp(-depth).
* Match rate per state: a per-state Bernoulli sample of cases, exact below
  ``EXACT_BELOW`` cases and sized by Hoeffding's bound above it.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.functions.text import WHITESPACE_CHARS, like_contains, ratio, tokens
from courtlens.operators.trends import n_dates, tokens_by_date
from courtlens.plans.numbering import join_small
from courtlens.plans.tables import Tables, located_cases

EXACT_DISTINCT_BELOW = 100
EXACT_BELOW = 2000


def _date_key(col: str = "decision_date"):
    return [F.col(col).isNull().alias("_dn"), F.coalesce(F.col(col), F.lit("")).alias("_dt")]


def approx_distinct_tokens_by_date(tables: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per date; exact where the vocabulary is small."""
    toks = tables.cases.select("decision_date", F.explode(tokens(F.col("case_body"))).alias("token"))
    est = toks.groupBy(*_date_key()).agg(F.approx_count_distinct("token", rsd).alias("_est"))
    # A true count below the exact threshold can be estimated up to a few
    # percent high; twice the threshold leaves a wide margin for the recount.
    small = est.where(F.col("_est") < 2 * EXACT_DISTINCT_BELOW).select("_dn", "_dt")
    exact = (
        join_small(toks.select("token", *_date_key()), small, ["_dn", "_dt"], "left_semi", known_rows=n_dates(tables))
        .distinct()
        .groupBy("_dn", "_dt")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    dates = tokens_by_date(tables).select("decision_date", "n_tokens", *_date_key())
    out = dates.join(est, ["_dn", "_dt"], "left").join(exact, ["_dn", "_dt"], "left")
    return out.select(
        "decision_date",
        F.coalesce(F.col("_exact"), F.col("_est"), F.lit(0)).cast("long").alias("est_distinct"),
        "n_tokens",
    )


def _split_tokens(text: str | None) -> list[str]:
    return [] if text is None else text.split()


def _misra_gries_tasks(k: int):
    """Per task: exact token counts per date, pruned to a k-counter summary."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        per_date: dict[tuple, Counter] = {}
        for pdf in batches:
            for dn, dt, body in zip(pdf["_dn"], pdf["_dt"], pdf["case_body"]):
                per_date.setdefault((bool(dn), dt), Counter()).update(_split_tokens(body))
        out_dn, out_dt, out_tok, out_n = [], [], [], []
        for (dn, dt), counts in per_date.items():
            top = counts.most_common(k + 1)
            cut = top[k][1] if len(top) > k else 0
            for tok, n in top[:k]:
                if n - cut > 0:
                    out_dn.append(dn)
                    out_dt.append(dt)
                    out_tok.append(tok)
                    out_n.append(n - cut)
        yield pd.DataFrame(
            {
                "_dn": pd.Series(out_dn, dtype="bool"),
                "_dt": pd.Series(out_dt, dtype="object"),
                "token": pd.Series(out_tok, dtype="object"),
                "n": pd.Series(out_n, dtype="int64"),
            }
        )

    return run


def approx_top_words_by_date(tables: Tables, s: float = 0.01) -> DataFrame:
    """Tokens holding at least share ``s`` of their date's tokens, found with Misra-Gries."""
    k = math.ceil(2 / s)
    rows = tables.cases.select(*_date_key(), "case_body")
    partial = rows.mapInPandas(_misra_gries_tasks(k), "_dn boolean, _dt string, token string, n long")
    summed = partial.groupBy("_dn", "_dt", "token").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("_dn", "_dt").orderBy(F.col("n").desc(), F.col("token"))
    ranked = summed.withColumn("_r", F.row_number().over(w))
    cut = ranked.where(F.col("_r") == k + 1).select("_dn", "_dt", F.col("n").alias("_cut"))
    pruned = (
        ranked.where(F.col("_r") <= k)
        .join(cut, ["_dn", "_dt"], "left")
        .withColumn("est_n", F.col("n") - F.coalesce(F.col("_cut"), F.lit(0)))
    )
    dates = tokens_by_date(tables).select("decision_date", "n_tokens", *_date_key())
    joined = join_small(pruned, dates, ["_dn", "_dt"])
    return joined.where(F.col("est_n") >= F.lit(s / 2) * F.col("n_tokens")).select(
        "decision_date", "token", F.col("est_n").cast("long").alias("est_n")
    )


def approx_word_frequency(
    tables: Tables, words: list[str], epsilon: float = 0.001, delta: float = 0.01
) -> DataFrame:
    """Count-min estimate of each listed word's share of its date's tokens."""
    spark = tables.cases.sparkSession
    if not words:
        return spark.createDataFrame([], "word_pos int, word string, decision_date string, est_frequency double")
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1 / delta))

    def cell(col, j):
        return F.pmod(F.xxhash64(col, F.lit(j)), F.lit(width))

    toks = tables.cases.select(*_date_key(), F.explode(tokens(F.col("case_body"))).alias("token"))
    cells = (
        toks.select("_dn", "_dt", F.explode(F.array(*[F.struct(F.lit(j).alias("j"), cell(F.col("token"), j).alias("b"))
                                                      for j in range(depth)])).alias("_c"))
        .groupBy("_dn", "_dt", F.col("_c.j").alias("j"), F.col("_c.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # The listed words and their cell in every hash row are literals, so each
    # date row carries all (word, row, cell) probes as one literal array.
    probes = F.array(
        *[
            F.struct(
                F.lit(pos).alias("word_pos"),
                F.lit(w).alias("word"),
                F.lit(not (w == "" or any(ch in WHITESPACE_CHARS for ch in w))).alias("tokenable"),
                F.lit(j).alias("j"),
                cell(F.lit(w), j).alias("b"),
            )
            for pos, w in enumerate(words)
            for j in range(depth)
        ]
    )
    dates = tokens_by_date(tables).select("decision_date", "n_tokens", *_date_key())
    grid = dates.select("*", F.explode(probes).alias("_p")).select(
        "decision_date", "n_tokens", "_dn", "_dt", "_p.*"
    )
    looked = grid.join(cells, ["_dn", "_dt", "j", "b"], "left").groupBy(
        "word_pos", "word", "tokenable", "decision_date", "_dn", "_dt", "n_tokens"
    ).agg(F.min(F.coalesce(F.col("cnt"), F.lit(0))).alias("_est"))
    est = F.when(F.col("tokenable"), F.col("_est")).otherwise(F.lit(0))
    return looked.select(
        "word_pos", "word", "decision_date", ratio(est, F.col("n_tokens")).alias("est_frequency")
    )


def approx_match_rate_by_state(
    tables: Tables, word: str, epsilon: float = 0.02, delta: float = 0.01, seed: int = 17
) -> DataFrame:
    """Per-state match rate from a case sample: within ``epsilon`` w.p. 1 - ``delta``.

    Hoeffding: m >= ln(2/delta) / (2 epsilon^2) sampled cases suffice. The
    sample is Bernoulli with probability 1.25 m / n per state (so its size
    falls below m only with negligible probability), decided by a hash of
    case_id; states with fewer than ``EXACT_BELOW`` cases keep every case.
    """
    m = math.ceil(math.log(2 / delta) / (2 * epsilon * epsilon))
    target = max(int(1.25 * m), EXACT_BELOW)
    ids = located_cases(tables)
    per_state = ids.groupBy("state_abbr").agg(F.count(F.lit(1)).alias("n_cases"))
    keep_p = per_state.select(
        "state_abbr",
        F.when(F.col("n_cases") < EXACT_BELOW, F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.lit(float(target)) / F.col("n_cases"))).alias("_p"),
    )
    rows = located_cases(tables, ["case_id", "case_body"]).join(F.broadcast(keep_p), "state_abbr")
    u = (F.pmod(F.xxhash64("case_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    sample = rows.where(u < F.col("_p"))
    rates = sample.groupBy("state_abbr").agg(
        ratio(F.count_if(like_contains(F.col("case_body"), word)), F.count(F.lit(1))).alias("est_rate")
    )
    return per_state.select("state_abbr").join(rates, "state_abbr", "left").select(
        "state_abbr", F.coalesce(F.col("est_rate"), F.lit(0.0)).alias("est_rate")
    )


ship_with_tasks(__name__)

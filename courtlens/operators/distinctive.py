"""Words that set the cases of one state apart from those of all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.text import tokens
from courtlens.plans.tables import Tables, located_cases


def log_likelihood(a: Column, b: Column, c: Column, d: Column) -> Column:
    """How surprising it is that ``a`` of ``c`` and ``b`` of ``d`` tokens are the same word.

    Twice the log-likelihood ratio against one shared rate; no occurrence adds nothing.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))

    def part(seen: Column, tokens_there: Column) -> Column:
        return F.when(seen == 0, 0.0).otherwise(seen * F.ln(seen / (tokens_there * (a + b) / (c + d))))

    return 2 * (part(a, c) + part(b, d))


def distinctive_words_by_state(tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` words of each state with the highest score: (state_abbr, rank, token, n, score).

    Only words that are more frequent in the state than elsewhere qualify.
    Equal scores rank by token. Tokens are counted inside each task first, and a
    state keeps its ``k`` best of each task before they meet.
    """
    rows = located_cases(tables, ["case_body"]).select("state_abbr", F.explode(tokens(F.col("case_body"))).alias("token"))
    counts = rows.groupBy("state_abbr", "token").agg(F.count(F.lit(1)).alias("n"))
    everywhere = counts.groupBy("token").agg(F.sum("n").alias("n_everywhere"))
    by_state = counts.groupBy("state_abbr").agg(F.sum("n").alias("c"))
    # One row per state, bounded by the states sheet.
    sizes = by_state.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c"))
    compared = (
        counts.join(everywhere, "token")
        .join(F.broadcast(sizes), "state_abbr")
        .withColumn("b", F.col("n_everywhere") - F.col("n"))
        .where("d > 0 and cast(n as decimal(19,0)) * d > cast(b as decimal(19,0)) * c")
        .withColumn("score", log_likelihood(F.col("n"), F.col("b"), F.col("c"), F.col("d")))
    )
    best = Window.partitionBy("state_abbr").orderBy(F.col("score").desc(), "token")
    return compared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "state_abbr", "rank", "token", "n", "score"
    )

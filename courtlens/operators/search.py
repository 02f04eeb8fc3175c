"""Full-text search: an inverted index of the cases and BM25 ranking.

The index has one posting per case and term, sorted by term. Parquet keeps the
range of terms of every file and row group, so a search reads the postings of
its own terms only, and never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.functions.text import ascii_fold
from courtlens.plans import store
from courtlens.plans.numbering import number_in_order
from courtlens.plans.tables import Tables

TERM = r"[\p{L}\p{Nd}]+"
# BM25's weights: how soon repeats stop counting, and how much long cases are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def terms(text: Column) -> Column:
    """Maximal runs of letters and decimal digits with ASCII letters folded; null text gives []."""
    found = F.regexp_extract_all(ascii_fold(text), F.lit(TERM), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def postings(cases: DataFrame) -> DataFrame:
    """(term, case_id, n_occurrences, n_terms) for every term of every case."""
    held = cases.select("case_id", terms(F.col("case_body")).alias("terms"))
    each = held.select("case_id", F.size("terms").cast("long").alias("n_terms"), F.explode("terms").alias("term"))
    counted = each.groupBy("term", "case_id", "n_terms").agg(F.count(F.lit(1)).alias("n_occurrences"))
    return counted.select("term", "case_id", "n_occurrences", "n_terms")


def build_index(cases: DataFrame, root: str) -> None:
    """Write the index of ``cases`` to the store at ``root``; it can be searched once this returns.

    Build a changed index under a new ``root``, so that no search mixes two of them.
    """
    # A frequent term has a posting for nearly every case: the case number lets it spread over tasks.
    order = ["term", "case_id"]
    sorted_postings = postings(cases).repartitionByRange(*order).sortWithinPartitions(*order)
    spark = cases.sparkSession
    store.write_version(spark, root, {"postings": sorted_postings})
    written = store.read_latest(spark, root, "postings").agg(F.coalesce(F.sum("n_occurrences"), F.lit(0)).alias("n_terms"))
    n_cases = cases.count()
    store.write_version(spark, root, {"index_size": written.withColumn("n_cases", F.lit(n_cases).cast("long"))})


def search(spark: SparkSession, root: str, tables: Tables, query: str) -> DataFrame:
    """The cases that hold a term of ``query``, the most relevant first.

    The score is BM25: rare terms count more, repeats less and less, and long
    cases need more of them. Scores that agree to six decimals rank by case_id.
    """
    index = store.read_latest(spark, root, "postings")
    n_terms, n_cases = store.read_latest(spark, root, "index_size").select("n_terms", "n_cases").first()
    wanted = spark.range(1).select(F.array_distinct(terms(F.lit(query))).alias("t")).first()["t"]
    hits = index.where(F.col("term").isin(wanted) if wanted else F.lit(False))
    frequency = {r["term"]: r["count"] for r in hits.groupBy("term").count().collect()}
    n = F.create_map(*[F.lit(x) for pair in frequency.items() for x in pair])[F.col("term")] if frequency else F.lit(0)
    rarity = F.log1p((F.lit(n_cases) - n + 0.5) / (n + 0.5))
    f, length = F.col("n_occurrences"), F.col("n_terms") / F.lit(max(n_terms, 1) / max(n_cases, 1))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length)
    scored = hits.select("case_id", (rarity * (SATURATION + 1) * f / (f + held_back)).alias("part"))
    # Parts are added in a fixed order, so a case's score never depends on the plan.
    ranked = scored.groupBy("case_id").agg(
        F.aggregate(F.array_sort(F.collect_list("part")), F.lit(0.0), lambda total, part: total + part).alias("score")
    )
    placed = number_in_order(ranked.withColumn("falling", -F.round("score", 6)), ["falling", "case_id"], "row_pos")
    courts = tables.courts.select("court_id", "court_name")
    return (
        placed.join(tables.cases.select("case_id", "case_name", "decision_date", "court_id"), "case_id")
        .join(F.broadcast(courts), "court_id", "left")
        .select("row_pos", "case_id", "case_name", "decision_date", "court_name", "score")
        .orderBy("row_pos")
    )

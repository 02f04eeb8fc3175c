"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens.plans.store import cut_lineage


def labelled_sample(rows: DataFrame, label_col: str, per_label: int) -> tuple[list, dict]:
    """At most ``per_label`` different rows of each label, and how many rows each label has.

    The rows with the lowest hashes are drawn, so the sample does not depend on
    partitioning, and a row that is repeated often is drawn once at most. Labels
    are expected to be few.
    """
    counts = {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return [], {}
    draw = F.xxhash64(*rows.columns)
    drawn = _lowest_draws(rows.select(label_col, draw.alias("draw")), label_col, per_label)
    last = drawn.groupBy(label_col).agg(F.max("draw").alias("last"))
    wanted: Column = F.lit(False)
    for label, limit in last.collect():
        wanted |= (F.col(label_col) == F.lit(label)) & (draw <= limit)
    return rows.where(wanted).distinct().collect(), counts


def sample_by_key(
    texts: DataFrame, labels: DataFrame, key: str, text_col: str, label_col: str, values: Sequence[int], per_label: int
) -> tuple[list, dict]:
    """:func:`labelled_sample` of (text, label) where the labels are in a table of their own.

    ``key`` links the tables, ``values`` are the labels that count. Texts stay
    where they are: only their hashes meet the labels.
    """
    draws = {value: F.xxhash64(text_col, F.lit(value)) for value in values}
    hashed = texts.select(key, *(draw.alias(f"draw_{i}") for i, draw in enumerate(draws.values())))
    own = F.coalesce(*(F.when(F.col(label_col) == value, F.col(f"draw_{i}")) for i, value in enumerate(values)))
    linked = hashed.join(labels.select(key, label_col).where(F.col(label_col).isin(*values)), key)
    linked = linked.select(label_col, own.alias("draw"))
    counts = {r[label_col]: r["count"] for r in linked.groupBy(label_col).count().collect()}
    if not counts:
        return [], {}
    drawn = F.broadcast(cut_lineage(_lowest_draws(linked, label_col, per_label)))
    parts = [
        texts.select(text_col, F.lit(value).alias(label_col), draw.alias("draw")).join(drawn, [label_col, "draw"], "left_semi")
        for value, draw in draws.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(text_col, label_col).distinct().collect(), counts


def _lowest_draws(draws: DataFrame, label_col: str, per_label: int) -> DataFrame:
    """The ``per_label`` lowest different values of ``draw`` for each label."""
    lowest = Window.partitionBy(label_col).orderBy("draw")
    ranked = draws.distinct().withColumn("rank", F.row_number().over(lowest))
    return ranked.where(F.col("rank") <= per_label).drop("rank")

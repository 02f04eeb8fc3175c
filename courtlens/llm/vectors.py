"""Embedding vectors as whole numbers, shared by the operators on vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Larger components count as this, so that squared distances stay exact.
LARGEST = 1 << 26


def whole_vectors(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str | None = None
) -> tuple[DataFrame, int]:
    """(id, label, x) with x = floor(1024 * component) for every usable vector, and their length.

    Null and empty vectors and those with a null, infinite or NaN component are
    left out. So are vectors that differ in length from the one with the
    smallest id. Without any usable vector the length is 0.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(F.size(vector_col) > 0).where(F.coalesce(finite, F.lit(False)))
    by_id = F.struct(F.col(id_col).isNull(), F.col(id_col), F.size(vector_col))
    length = usable.agg(F.min_by(F.size(vector_col), by_id)).first()[0] or 0
    label = F.lit(None).cast("int") if label_col is None else F.col(label_col)

    def whole(component: Column) -> Column:
        return F.greatest(F.least(F.floor(component.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST))

    return usable.where(F.size(vector_col) == length).select(
        F.col(id_col).alias("id"), label.alias("label"), F.transform(vector_col, whole).alias("x")
    ), length

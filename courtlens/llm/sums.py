"""Adding up arrays over all rows of a table, for models fitted to sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.tasks import ship_with_tasks
from courtlens.llm.memory import freeing

ship_with_tasks(__name__)


def sum_over_tasks(
    rows: DataFrame, partial: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, ...], whole: bool = False
) -> np.ndarray:
    """The sum of ``partial(batch)``, an array of ``shape``, over all batches of ``rows``.

    Every task adds up its own batches, then Spark adds the tasks' arrays place
    by place: what reaches the driver has the size of one array. ``whole`` sums
    64-bit integers exactly. A table without rows gives zeros.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = partial(batch).reshape(-1)
                total = part if total is None else total + part
        if total is not None:
            places = np.flatnonzero(total)
            yield pd.DataFrame({"place": places.astype(np.int32), "value": total[places]})

    kind = "long" if whole else "double"
    sums = rows.mapInPandas(freeing(add), f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)), np.int64 if whole else np.float64)
    for place, value in sums.collect():
        out[place] = value
    return out.reshape(shape)

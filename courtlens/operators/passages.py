"""Every place where a word or phrase occurs in the located cases, with the text around it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from courtlens.functions.tasks import ship_with_tasks
from courtlens.plans.tables import Tables, located_cases

ship_with_tasks(__name__)

PASSAGE_SCHEMA = (
    "case_id long, occurrence int, start_pos long, text_before string, passage string, text_after string"
)
# Passages that leave a task at once.
ROWS_AT_ONCE = 10_000
_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def case_passages(tables: Tables, phrase: str, context: int = 100) -> DataFrame:
    """One row per occurrence of ``phrase``, numbered from 1 within its case.

    The phrase is literal: ASCII letters fold, all else compares exactly.
    Occurrences do not overlap. ``start_pos`` counts the characters (code points)
    before the passage; up to ``context`` of them stand in ``text_before``, and
    as many that follow in ``text_after``.
    """
    if not phrase:
        raise ValueError("case_passages needs a phrase")
    wanted = re.compile(re.escape(phrase.translate(_FOLD)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = [c.split()[0] for c in PASSAGE_SCHEMA.split(", ")], []
        for batch in batches:
            for case_id, body in zip(batch["case_id"], batch["case_body"], strict=True):
                for number, found in enumerate(wanted.finditer((body or "").translate(_FOLD)), 1):
                    start, end = found.span()
                    before, after = body[max(0, start - context) : start], body[end : end + context]
                    rows.append((case_id, number, start, before, body[start:end], after))
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)

    return located_cases(tables, ["case_id", "case_body"]).select("case_id", "case_body").mapInPandas(find, PASSAGE_SCHEMA)

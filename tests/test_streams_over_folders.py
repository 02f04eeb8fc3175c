"""Streams read a landing table that is a folder of part files like one that is a single file."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from courtlens.plans import jobs
from courtlens.sources import responses as rs


@pytest.fixture(scope="module")
def folders(spark, data_root) -> str:
    """The smallest tables, each written as a folder of several files."""
    target = tempfile.mkdtemp(prefix="courtlens-folders-")
    for name in ("responses", "prompt_lines", "court_pages", "state_sheet"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def _rows(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.collect())


def test_stream_cases_by_state(spark, folders):
    found = _rows(jobs.stream_cases_by_state(spark, folders))
    assert found and found == _rows(jobs.cases_by_state(spark, folders))


def test_stream_ingest_cases(spark, folders):
    found = _rows(jobs.stream_ingest_cases(spark, folders))
    assert found and found == _rows(jobs.flatten_cases(spark, folders))


def test_stream_match_rate_by_state(spark, folders):
    found = _rows(jobs.stream_match_rate_by_state(spark, folders))
    assert found and found == _rows(jobs.match_rate_by_state(spark, folders))


def test_stream_merge_responses(spark, folders):
    found = _rows(jobs.stream_merge_responses(spark, folders))
    kept = jobs.merge_responses(spark, folders, cutoff=dt.datetime(2100, 1, 1))
    assert found and found == _rows(kept.select(*rs.LANDING_COLUMNS))


def test_stream_prompt_answers(spark, folders):
    found = _rows(jobs.stream_prompt_answers(spark, folders))
    assert found and found == _rows(jobs.prompt_commands(spark, folders))


def test_stream_word_frequency(spark, folders):
    found = _rows(jobs.stream_word_frequency(spark, folders))
    assert found and found == _rows(jobs.word_frequency(spark, folders))

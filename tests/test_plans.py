"""Physical-plan checks: pruning, pushdown, broadcast joins, pre-shuffle limits."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout

import pytest

from courtlens.operators import matching
from courtlens.plans import jobs
from courtlens.plans import tables as tb
from courtlens.sources import responses as rs


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def stored(spark, data_root):
    root = tempfile.mkdtemp(prefix="courtlens-plan-")
    jobs.rebuild_tables(spark, str(data_root / "sf0.01"), root=root)
    return tb.read_tables(spark, root)


def _case_scans(text: str) -> list[str]:
    """ReadSchema lines of scans over the stored cases table."""
    blocks = text.split("\n\n")
    return [
        line
        for block in blocks
        if "Scan parquet" in block and "/cases]" in block
        for line in block.splitlines()
        if line.startswith("ReadSchema")
    ]


def test_match_rate_reads_bodies_once_and_broadcasts_dimensions(stored):
    text = plan(matching.match_rate_by_state(stored, "the"))
    assert len([s for s in _case_scans(text) if "case_body" in s]) == 1
    assert "SortMergeJoin" not in text


def test_landing_filter_reaches_the_scan(spark, data_root):
    text = plan(rs.windowed_pages(jobs.read(spark, str(data_root / "sf0.01"), "responses"), "us", "2016-01-01"))
    assert "EqualTo(jurisdiction,us)" in text


def test_first_landing_per_url_limits_before_shuffle(spark, data_root):
    text = plan(rs.merge_responses(jobs.read(spark, str(data_root / "sf0.01"), "responses")))
    assert text.count("WindowGroupLimit") >= 2


def test_kept_landings_filter_by_broadcast(spark, data_root):
    text = plan(rs.kept_responses(jobs.read(spark, str(data_root / "sf0.01"), "responses"), "us"))
    assert text.count("BroadcastHashJoin LeftAnti") >= 2
    assert "SortMergeJoin" not in text


def test_landed_bodies_are_scanned_once(spark, data_root):
    text = plan(rs.flatten_cases(jobs.read(spark, str(data_root / "sf0.01"), "responses")))
    assert len([line for line in text.splitlines() if line.startswith("ReadSchema") and "body" in line]) == 1


@pytest.mark.parametrize("job", [jobs.cases_by_state, jobs.match_rate_by_state, jobs.word_frequency])
def test_answers_from_raw_write_no_copy_of_the_cases(spark, data_root, monkeypatch, job):
    written = []
    keep = tb.store.cut_lineage
    monkeypatch.setattr(tb.store, "cut_lineage", lambda df: written.append(df.columns) or keep(df))
    job(spark, str(data_root / "sf0.001"))
    assert written == [tb.COURTS_COLUMNS]

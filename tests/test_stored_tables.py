"""Loads that write: what readers see after each one, after a repeat and after a failure."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from courtlens.plans import jobs, store
from courtlens.plans import tables as tb


@pytest.fixture
def sf(data_root) -> str:
    return str(data_root / "sf0.001")


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_loads_publish_their_tables(spark, sf, tmp_path):
    root = str(tmp_path)
    cases = rows(jobs.load_cases(spark, sf, root=root))
    assert rows(store.read_latest(spark, root, "quarantine")) == rows(jobs.rejected_responses(spark, sf))
    states, courts = jobs.load_states(spark, sf, root=root), jobs.load_courts(spark, sf, root=root)
    stored = tb.read_tables(spark, root)
    assert (rows(stored.states), rows(stored.courts), rows(stored.cases)) == (rows(states), rows(courts), cases)


def test_merging_again_appends_nothing(spark, sf, tmp_path):
    from courtlens.sources import responses as rs

    root = str(tmp_path)
    first = rows(jobs.merge_responses(spark, sf, root=root))
    assert first == rows(rs.merge_responses(jobs.read(spark, sf, "responses")))
    assert rows(jobs.merge_responses(spark, sf, root=root)) == first


def test_append_survives_a_failure_between_its_tables(spark, sf, tmp_path, monkeypatch):
    # Half of the landings are stored first, so that both parts hold cases.
    landed = jobs.read(spark, sf, "responses").where("jurisdiction = 'us'")
    times = sorted(r.at for r in landed.selectExpr("unix_timestamp(fetched_at) as at").collect())
    cutoff = dt.datetime.fromtimestamp(times[len(times) // 2], dt.timezone.utc)
    whole = rows(jobs.append_cases(spark, sf, cutoff, str(tmp_path / "whole")))
    root, path, calls = str(tmp_path / "broken"), store.table_path, []

    def fail_on_new_urls(root, version, name):
        calls.append(name)
        if calls.count("urls") == 3 and name == "urls":
            raise OSError("made-up storage fault")
        return path(root, version, name)

    # The first two uses write and read the stored urls; the third writes the new ones.
    monkeypatch.setattr(store, "table_path", fail_on_new_urls)
    with pytest.raises(OSError):
        jobs.append_cases(spark, sf, cutoff, root)
    monkeypatch.undo()
    assert sum(rows(store.read_appended(spark, root, "cases")).values()) < sum(whole.values())
    assert rows(jobs.append_cases(spark, sf, cutoff, root)) == whole
    assert rows(jobs.append_cases(spark, sf, cutoff, root)) == whole

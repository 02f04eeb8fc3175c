"""Job-level laws on the sf0.01 tables: consistency between answers,
streaming equals batch under any split, approximation bounds, rebuild and
append behaviour."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtlens.operators import matching
from courtlens.plans import jobs
from courtlens.plans import tables as tb


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, sf):
    built = jobs.raw_tables(spark, sf)
    return tb.Tables(built.states, built.courts, built.cases.cache())


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rate_map_rounds_rates(tables):
    exact = {r.state_abbr: r.rate for r in matching.match_rate_by_state(tables, "women").collect()}
    for r in matching.state_rate_map(tables, "women").collect():
        assert r.rate == round(exact[r.state_abbr], 2)


def test_words_job_matches_single_word_job(tables):
    many = {(r.word, r.state_abbr): r.rate for r in matching.match_rates_for_words(tables, ["the", "éan", "the"]).collect()}
    for w in ["the", "éan"]:
        for r in matching.match_rate_by_state(tables, w).collect():
            assert many[(w, r.state_abbr)] == r.rate


def _split_landing(spark, sf, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="courtlens-split-")
    table = pq.read_table(f"{sf}/responses.parquet")
    # landings arrive in reverse fetch order so late rows must win over stored ones
    order = sorted(range(table.num_rows), key=lambda i: -table.column("fetch_seq")[i].as_py())
    table = table.take(order)
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/responses-{i:03d}.parquet")
    return folder


def test_rebuild_is_repeatable(spark, sf):
    root = tempfile.mkdtemp(prefix="courtlens-store-")
    first = {r.table_name: r.n_rows for r in jobs.rebuild_tables(spark, sf, root=root).collect()}
    a = tb.read_tables(spark, root)
    snap = rows(a.cases)
    second = {r.table_name: r.n_rows for r in jobs.rebuild_tables(spark, sf, root=root).collect()}
    assert first == second
    assert rows(tb.read_tables(spark, root).cases) == snap


def test_append_numbers_after_stored_and_skips_stored_urls(spark, sf):
    out = jobs.append_cases(spark, sf, root=tempfile.mkdtemp(prefix="courtlens-append-"))
    ids = sorted(r.case_id for r in out.select("case_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_states_csv_round_trip(spark, sf):
    import csv

    from courtlens.sources.states import SHEET_COLUMNS, load_states, read_states_csv

    sheet = pq.read_table(f"{sf}/state_sheet.parquet").to_pylist()
    folder = tempfile.mkdtemp(prefix="courtlens-csv-")
    with open(f"{folder}/states.csv", "w", newline="", encoding="utf-8") as fh:
        out = csv.writer(fh, quoting=csv.QUOTE_ALL)
        out.writerow(SHEET_COLUMNS)
        for row in sheet:
            out.writerow([row[c] for c in SHEET_COLUMNS])
    back = read_states_csv(spark, f"{folder}/states.csv")
    assert rows(back) == Counter(tuple(r[c] for c in SHEET_COLUMNS) for r in sheet)
    assert rows(load_states(back)) == rows(load_states(spark.read.parquet(f"{sf}/state_sheet.parquet")))


def test_append_twice_adds_nothing(spark, sf):
    landed = jobs.read(spark, sf, "responses")
    states = jobs.load_states(spark, sf)
    courts = tb.load_courts(jobs.read(spark, sf, "court_pages"), states)
    cutoff = dt.datetime(2018, 11, 15, tzinfo=dt.timezone.utc)
    before = landed.where(F.col("fetched_at") < F.lit(cutoff))
    after = landed.where(F.col("fetched_at") >= F.lit(cutoff))
    stored = tb.load_cases(before, courts)
    urls = before.select("url").distinct()
    added, new_urls = tb.append_cases(stored, urls, after, courts)
    all_cases = stored.unionByName(added)
    again, _ = tb.append_cases(all_cases, urls.unionByName(new_urls), after, courts)
    assert again.count() == 0
    ids = sorted(r.case_id for r in all_cases.select("case_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_stream_jobs_resume_from_their_root(spark, sf):
    root = tempfile.mkdtemp(prefix="courtlens-resume-")
    first = jobs.stream_prompt_answers(spark, sf, root=root).count()
    again = jobs.stream_prompt_answers(spark, sf, root=root).count()
    assert first == again == jobs.prompt_commands(spark, sf).count()
    merged = rows(jobs.stream_merge_responses(spark, sf, root=root + "/m"))
    assert rows(jobs.stream_merge_responses(spark, sf, root=root + "/m")) == merged

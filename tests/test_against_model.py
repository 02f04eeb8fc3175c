"""Spark jobs against the brute-force model on the odd and sf0.01 tables."""

from __future__ import annotations

import math

import pytest

from courtlens.plans import jobs
from tests.model import Model, body_reason, extract_courts, flatten, load_states, rows, window

WORDS = ["the", "of the", "éan", "w_th%that", "zzqq", "WOMEN", ""]


@pytest.fixture(scope="module")
def model(data_dir):
    return Model.build(data_dir)


def same(a, b, tol=1e-12):
    """Multiset equality of row tuples, floats compared with a tolerance."""
    def norm(r):
        return tuple(round(x, 9) if isinstance(x, float) else x for x in r)

    ca, cb = sorted(map(norm, a), key=repr), sorted(map(norm, b), key=repr)
    assert len(ca) == len(cb), (len(ca), len(cb))
    for x, y in zip(ca, cb):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None and v is None) or math.isclose(u, v, rel_tol=tol, abs_tol=tol), (x, y)
            else:
                assert u == v, (x, y)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_load_states(spark, data_dir):
    got = tuples(jobs.load_states(spark, data_dir))
    want = [tuple(s.values()) for s in load_states(data_dir)]
    same(got, want)


def test_extract_courts(spark, data_dir):
    got = tuples(jobs.extract_courts(spark, data_dir))
    want = [tuple(c.values()) for c in extract_courts(data_dir)]
    same(got, want)


def test_load_courts(spark, data_dir, model):
    same(tuples(jobs.load_courts(spark, data_dir)), [tuple(c.values()) for c in model.courts])


def test_rejected_responses(spark, data_dir):
    want = [
        (r["url"], r["fetch_seq"], r["page_no"], r["jurisdiction"], r["fetched_at"].replace(tzinfo=None), body_reason(r["body"]))
        for r in rows(data_dir, "responses")
        if body_reason(r["body"]) is not None
    ]
    got = [tuple(r) for r in jobs.rejected_responses(spark, data_dir).collect()]
    same(got, want)


def test_flatten_cases(spark, data_dir):
    want = [tuple(r.values()) for r in flatten(rows(data_dir, "responses"))]
    same(tuples(jobs.flatten_cases(spark, data_dir)), want)


def test_corpus_window(spark, data_dir):
    want = [tuple(r.values()) for r in window(flatten(rows(data_dir, "responses")))]
    same(tuples(jobs.corpus_window(spark, data_dir)), want)


def test_load_cases(spark, data_dir, model):
    same(tuples(jobs.load_cases(spark, data_dir)), [tuple(c.values()) for c in model.cases])


def test_cases_by_state(spark, data_dir, model):
    same(tuples(jobs.cases_by_state(spark, data_dir)), model.cases_by_state())


def test_total_cases(spark, data_dir, model):
    assert tuples(jobs.total_cases(spark, data_dir)) == [(len(model.located()),)]


@pytest.mark.parametrize("word", WORDS)
def test_match_rate_by_state(spark, data_dir, model, word):
    same(tuples(jobs.match_rate_by_state(spark, data_dir, word=word)), model.match_rate_by_state(word))


@pytest.mark.parametrize("word", ["the", "of the", "éan", "w_th%that", "zzqq"])
def test_cases_matching_in_order(spark, data_dir, model, word):
    got = tuples(jobs.cases_matching(spark, data_dir, word=word))
    assert got == model.cases_matching(word)


def test_tokens_by_date(spark, data_dir, model):
    same(tuples(jobs.tokens_by_date(spark, data_dir)), model.tokens_by_date())


def test_word_frequency(spark, data_dir, model):
    words = ["the", "The", "the,", "of the", "women", "the", "zzqq", "§"]
    same(tuples(jobs.word_frequency(spark, data_dir, words=words)), model.word_frequency(words))


def test_date_axis(spark, data_dir, model):
    same(tuples(jobs.date_axis(spark, data_dir)), model.date_axis())

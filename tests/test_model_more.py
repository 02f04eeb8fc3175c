"""The remaining answers against the brute-force model."""

from __future__ import annotations

import pytest

from courtlens.plans import jobs
from tests import model as M
from tests.test_against_model import same, tuples


@pytest.fixture(scope="module")
def m(data_dir):
    return M.Model.build(data_dir)


@pytest.fixture(scope="module")
def commands(data_dir):
    return M.parse_commands(M.rows(data_dir, "prompt_lines"))


def check(spark, data_dir, name, want, **params):
    same(tuples(getattr(jobs, name)(spark, data_dir, **params)), want)


def test_counts_by_dimension(spark, data_dir, m):
    check(spark, data_dir, "cases_by_court", M.cases_by_court(m))
    check(spark, data_dir, "cases_by_circuit", M.cases_by(m, lambda c, ct, s: ct["circuit"]))
    check(spark, data_dir, "cases_by_census_region", M.cases_by(m, lambda c, ct, s: s["census_region"]))
    check(spark, data_dir, "cases_by_census_division",
          M.cases_by(m, lambda c, ct, s: (s["census_region"], s["census_division"])))
    check(spark, data_dir, "cases_by_state_by_date",
          [(k[0], k[1], n) for k, n, _ in [((a, d), n, sh) for a, d, n, sh in
                                           M.cases_by(m, lambda c, ct, s: (s["state_abbr"], c["decision_date"]))]])
    check(spark, data_dir, "state_count_map", [(a, n) for a, _, n, _ in m.cases_by_state()])
    check(spark, data_dir, "states_without_cases", M.states_without_cases(m))
    check(spark, data_dir, "resolved_cases", [tuple(c.values()) for c in m.cases if c["court_id"] is not None])


@pytest.mark.parametrize("word", ["the", "éan", "w_th%that"])
def test_match_rates_by_group(spark, data_dir, m, word):
    check(spark, data_dir, "match_rate_by_court", M.match_by(m, lambda c, ct, s: ct["court_id"], word), word=word)
    check(spark, data_dir, "match_rate_by_circuit", M.match_by(m, lambda c, ct, s: ct["circuit"], word), word=word)
    check(spark, data_dir, "match_rate_by_census_region",
          M.match_by(m, lambda c, ct, s: s["census_region"], word), word=word)
    check(spark, data_dir, "match_count_by_date", M.match_count_by_date(m, word), word=word)
    check(spark, data_dir, "state_rate_map", M.state_rate_map(m, word), word=word)
    assert tuples(jobs.case_table(spark, data_dir, word=word)) == M.case_table(m, word)


def test_words_in_one_job(spark, data_dir, m):
    words = ["the", "of the", "the", "zzqq"]
    check(spark, data_dir, "match_rates_for_words", M.match_rates_for_words(m, words), words=words)
    assert tuples(jobs.cases_matching_all(spark, data_dir, words=["the", "of"])) == M.cases_matching_all(m, ["the", "of"])


def test_token_tables(spark, data_dir, m):
    check(spark, data_dir, "token_counts_by_date", M.token_counts_by_date(m))
    check(spark, data_dir, "top_words_by_date", M.top_words_by_date(m))
    check(spark, data_dir, "vocabulary_by_date", M.vocabulary_by_date(m))
    check(spark, data_dir, "case_token_counts", M.case_token_counts(m))
    words = ["the", "of", "the", "zzqq"]
    check(spark, data_dir, "word_frequency_by_state", M.word_frequency_by_state(m, words), words=words)


def test_diagnostics(spark, data_dir, m):
    check(spark, data_dir, "courts_without_state", M.courts_without_state(m))
    check(spark, data_dir, "unresolved_case_courts", M.unresolved_case_courts(m))
    got = [(c, tuple(ids), k) for c, ids, k in tuples(jobs.shared_citations(spark, data_dir))]
    same(got, [(c, tuple(ids), k) for c, ids, k in M.shared_citations(m)])
    check(spark, data_dir, "duplicate_case_records", M.duplicate_case_records(m))
    check(spark, data_dir, "nonstandard_dates", M.nonstandard_dates(m))
    check(spark, data_dir, "integer_field_errors", M.integer_field_errors(m))
    check(spark, data_dir, "fetch_frontier", M.fetch_frontier(m))
    check(spark, data_dir, "page_chain_order", M.page_chain_order(m))
    check(spark, data_dir, "empty_case_bodies", M.empty_case_bodies(m))
    check(spark, data_dir, "cases_per_jurisdiction", M.cases_per_jurisdiction(m))


def _naive(rows):
    return [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in rows]


def test_merge_responses(spark, data_dir, m):
    same(tuples(jobs.merge_responses(spark, data_dir)), _naive(M.merge_responses(m)))


def test_prompt_answers(spark, data_dir, m, commands):
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in tuples(jobs.prompt_commands(spark, data_dir))]
    same(got, [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in _naive(commands)])
    check(spark, data_dir, "prompt_match_rates", M.prompt_match_rates(m, commands))
    check(spark, data_dir, "prompt_case_lists", M.prompt_case_lists(m, commands))
    check(spark, data_dir, "prompt_word_frequency", M.prompt_word_frequency(m, commands))


def test_append_cases(spark, data_dir, m):
    check(spark, data_dir, "append_cases", M.append_cases(m))


def test_added_answers(spark, data_dir, m):
    check(spark, data_dir, "match_rate_by_census_division",
          [(g[0], g[1], n, k, r) for g, n, k, r in
           M.match_by(m, lambda c, ct, s: (s["census_region"], s["census_division"]), "women")], word="women")
    words = ["women", "éan", "zzqq"]
    assert tuples(jobs.cases_matching_any(spark, data_dir, words=words)) == M.cases_matching_any(m, words)

"""Search, citations, passages, log answers and the daily refresh against brute force."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from courtlens.operators.citations import REPORTERS, citations_in
from courtlens.plans import jobs, refresh, store
from tests import model as M
from tests.test_against_model import same, tuples


@pytest.fixture(scope="module")
def m(data_dir):
    return M.Model.build(data_dir)


def terms(text):
    found, run = [], ""
    for c in (text or "") + " ":
        if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd":
            run += c.lower() if c.isascii() else c
        elif run:
            found.append(run)
            run = ""
    return found


def test_search_equals_a_brute_force_ranking(spark, data_dir, m, tmp_path):
    counts = {c["case_id"]: Counter(terms(c["case_body"])) for c in m.cases}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    names = {c["court_id"]: c["court_name"] for c in m.courts}
    root = str(tmp_path / "index")
    for query in ("rights of WOMEN, women; before the court", "zzqq", " - ", "éan"):
        scores = defaultdict(float)
        for term in set(terms(query)):
            n = sum(term in c for c in counts.values())
            for case, c in counts.items():
                if f := c[term]:
                    rare = math.log(1 + (len(counts) - n + 0.5) / (n + 0.5))
                    scores[case] += rare * 2.2 * f / (f + 0.3 + 0.9 * sum(c.values()) / mean)
        got = tuples(jobs.search_cases(spark, data_dir, query=query, root=root))
        assert [r[0] for r in got] == list(range(1, len(scores) + 1))
        assert [r[1] for r in got] == sorted(scores, key=lambda c: (-round(scores[c], 6), c))
        cases = {c["case_id"]: c for c in m.cases}
        want = [(cases[i]["case_name"], cases[i]["decision_date"], names.get(cases[i]["court_id"]), scores[i]) for i in scores]
        same([r[2:] for r in got], want, tol=1e-9)


def test_a_search_reads_the_postings_of_its_terms_only(spark, data_dir, tmp_path):
    from courtlens.operators import search

    root = str(tmp_path / "index")
    jobs.search_cases(spark, data_dir, root=root)
    hits = store.read_latest(spark, root, "postings").where("term in ('women')")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,women)" in plan or "In(term, [women])" in plan
    assert "case_body" not in search.postings(store.read_latest(spark, root, "cases")).columns


def cited(text):
    """Citations found word by word, without the pattern that the library uses."""
    found = []
    pieces = [(p.group(), p.start(), p.end()) for p in re.finditer(r"\S+", text or "")]
    at = 0
    while at < len(pieces):
        first = re.search(r"(?:^|[^A-Za-z0-9])([0-9]+)$", pieces[at][0])
        best = None
        for reporter in REPORTERS if first else []:
            parts = reporter.split(" ")
            inner = [p[0] for p in pieces[at + 1 : at + 1 + len(parts)]]
            last = pieces[at + 1 + len(parts)][0] if at + 1 + len(parts) < len(pieces) else ""
            number = re.match(r"[0-9]+(?![A-Za-z0-9])", last)
            if inner == parts and number:
                best = (f"{first[1]} {reporter} {number[0]}", at + 1 + len(parts), number[0] == last)
        if best:
            found.append(best[0])
            # The last number may begin nothing else, since what follows it is no white space or is left over.
            at = best[1] + 1 if best[2] or not re.search(r"[^A-Za-z0-9][0-9]+$", pieces[best[1]][0]) else best[1]
        else:
            at += 1
    return found


# Made-up citations with odd white space, overlaps and near misses.
ODD_CITATIONS = [
    "see 12 U.S. 345, 350 and 1  F.\n Supp. \t2d 99.",
    "a12 U.S. 3 12 U.S. 3b 5 F.2d 6 F.3d 7 42 U.S.C. § 1983(a) 42 U.S.C. 7",
    "1 F. Supp. 2 F. 3 S.Ct. 4 S. Ct. 5 _6 F.3d 7_ é8 F. 9é",
    "",
    None,
]


def test_citations_in_odd_texts(spark):
    found = spark.createDataFrame(list(enumerate(ODD_CITATIONS)), "i int, t string").select("i", citations_in(jobs.F.col("t")).alias("c"))
    got = {r.i: r.c for r in found.collect()}
    assert got[0] == ["12 U.S. 345", "1 F. Supp. 2d 99"]
    assert got[1] == ["5 F.2d 6", "42 U.S.C. § 1983", "42 U.S.C. 7"]
    assert got[2] == ["1 F. Supp. 2", "4 S. Ct. 5", "6 F.3d 7", "8 F. 9"]
    assert got[3] == [] and got[4] is None


def test_citation_graph(spark, data_dir, m):
    bodies, known = {}, {}
    for page in M.kept_pages(m.responses):
        if M.body_reason(page["body"]) is None:
            for case in json.loads(page["body"])["results"]:
                if isinstance(case, dict) and case.get("id") is not None:
                    for cite in case.get("citations") or []:
                        known[cite["cite"]] = min(case["id"], known.get(cite["cite"], case["id"]))
    for row in sorted(M.flatten(m.responses), key=lambda r: (r["fetch_seq"], r["result_pos"])):
        if row["source_id"] is not None:
            bodies.setdefault(row["source_id"], row["case_body"])
    want = [(s, c, n, known.get(c)) for s, body in bodies.items() for c, n in Counter(cited(body)).items()]
    same(tuples(jobs.case_citations(spark, data_dir)), want)


def test_distinctive_words(spark, data_dir, m):
    by_state = defaultdict(Counter)
    for case, _, state in m.located():
        by_state[state["state_abbr"]].update((case["case_body"] or "").split())
    everywhere, want = sum(by_state.values(), Counter()), []
    for state, words in by_state.items():
        c, d, scored = words.total(), everywhere.total() - words.total(), []
        for word, a in words.items():
            b = everywhere[word] - a
            if d and a * d > b * c:
                e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
                scored.append((2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), word, a))
        scored.sort(key=lambda s: (-round(s[0], 9), s[1]))
        want += [(state, i, a, round(score, 6)) for i, (score, _, a) in enumerate(scored[:10], 1)]
    got = [(r.state_abbr, r.rank, r.n, round(r.score, 6)) for r in jobs.distinctive_words_by_state(spark, data_dir).collect()]
    same(got, want, tol=1e-5)


@pytest.mark.parametrize("phrase", ["The", "of the", "é", "_"])
def test_passages(spark, data_dir, m, phrase):
    want = []
    for case, *_ in m.located():
        body, at, number = case["case_body"] or "", 0, 0
        folded = "".join(c.lower() if c.isascii() else c for c in body)
        while (at := folded.find(phrase.lower(), at)) >= 0:
            number, end = number + 1, at + len(phrase)
            want.append((case["case_id"], number, at, body[max(0, at - 7) : at], body[at:end], body[end : end + 7]))
            at = end
    same(tuples(jobs.case_passages(spark, data_dir, phrase=phrase, context=7)), want)


def test_rates_by_year_and_court_suggestions(spark, data_dir, m):
    by_year = defaultdict(lambda: [0, 0])
    for date, n, matching, _ in M.match_count_by_date(m, "women"):
        by_year[date[:4]][0] += n
        by_year[date[:4]][1] += matching
    same(tuples(jobs.match_rate_by_year(spark, data_dir, word="women")), [(y, n, k, k / n) for y, (n, k) in by_year.items()])

    per_court = Counter()
    names = {" ".join(f"united states district court for the {c['court_name']}".lower().split()): c for c in reversed(m.courts)}
    for court, upstream, n, court_id, name in tuples(jobs.court_suggestions(spark, data_dir)):
        per_court[court] += n
        fitting = names.get(" ".join((upstream or "").lower().split()))
        assert (court_id, name) == ((fitting["court_id"], fitting["court_name"]) if fitting else (None, None))
    assert per_court == Counter(dict(M.unresolved_case_courts(m)))


def test_log_answers_have_the_size_of_the_single_answers(spark, data_dir, m):
    answered = {r.line_id: r for r in jobs.answer_prompt_log(spark, data_dir).collect()}
    assert len(answered) == len({r["line_id"] for r in M.rows(data_dir, "prompt_lines")})
    n_states, n_dates, lists = len(m.cases_by_state()), len(m.date_axis()), {}
    for line_id, _, _, _, action, words in M.parse_commands(M.rows(data_dir, "prompt_lines")):
        want = {"all_cases": n_states, "map_matching": n_states, "time_plot": n_dates}.get(action)
        if action == "cases_matching":
            if words[0] not in lists and len(lists) < 25:
                lists[words[0]] = len(m.cases_matching(words[0]))
            want = lists.get(words[0], answered[line_id].n_answer_rows)
        assert (answered[line_id].action, answered[line_id].n_answer_rows) == (action, want)


def test_daily_refresh_survives_a_stop_and_equals_day_by_day_loading(spark, data_dir, m, tmp_path, monkeypatch):
    def day(row):
        return row["fetched_at"].date()

    stored, want, total = set(), [], 0
    for date in sorted({day(r) for r in m.responses}):
        landed = [r for r in m.responses if day(r) == date]
        new = M.kept_pages([r for r in landed if r["url"] not in stored])
        stored |= {r["url"] for r in new}
        cases = M.load_cases(new, m.courts)
        total += len(cases)
        bad = sum(M.body_reason(r["body"]) is not None for r in new)
        linked = sum(c["court_id"] is not None for c in cases)
        want.append((date, len({r["fetch_seq"] for r in landed}), len(new), bad, len(cases), linked, total))

    root = str(tmp_path / "daily")
    write = store.write_version

    def stop_halfway(spark, root, tables):
        tables["responses"].write.parquet(store.table_path(root, store.new_version(), "responses"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh.store, "write_version", stop_halfway)
    with pytest.raises(RuntimeError):
        jobs.daily_refresh(spark, data_dir, root=root)
    monkeypatch.setattr(refresh.store, "write_version", write)

    # The first days alone, then the rest, then nothing new.
    landed = jobs.read(spark, data_dir, "responses")
    courts = jobs.load_courts(spark, data_dir)
    early = refresh.utc_day(jobs.F.col("fetched_at")) <= jobs.F.lit(want[len(want) // 2][0])
    refresh.refresh(spark, landed.where(early), courts, root)
    for _ in range(2):
        same(tuples(jobs.daily_refresh(spark, data_dir, root=root)), want)
    cases = store.read_appended(spark, root, "cases")
    assert sorted(r.case_id for r in cases.select("case_id").collect()) == list(range(1, total + 1))
    assert store.read_appended(spark, root, "responses").count() == len(stored)

"""Edge cases of the text, lookup and rounding rules on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtlens.functions import text as tx
from courtlens.plans.tables import Tables, court_keys, courts_from_raw, link_courts
from courtlens.sources import responses as rs


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "body, word, hit",
    [
        ("WOMEN", "men", True),
        ("École", "école", False),
        ("a\nb", "a_b", True),
        ("a\\b", "a\\b", True),
        ("with that", "w_th%that", True),
        ("that with", "w_th%that", False),
        ("x", "", True),
        (None, "", False),
        ("50% off", "50%", True),
        ("a.b", "a.b", True),
        ("axb", "a.b", False),
        ('say "hi"', '"hi"', True),
        ("(x)", "(x", True),
    ],
)
def test_like_contains(spark, body, word, hit):
    assert one(spark, lambda c: tx.like_contains(c, word), body) is hit


@pytest.mark.parametrize(
    "value, pattern, hit",
    [
        ("Linis", "linis", True),
        ("Linis", "Lin_s", True),
        ("Linis", "L%", True),
        ("Linis", "Lin", False),
        ("D. C1.", "d. c1.", True),
        ("a+b", "a+b", True),
        ("a\\b", "a\\b", True),
        ("École", "école", False),
    ],
)
def test_like_matches_whole_value(spark, value, pattern, hit):
    df = spark.createDataFrame([(value, pattern)], "v string, p string")
    assert df.select(tx.like_matches(F.col("v"), F.col("p"))).first()[0] is hit


def test_tokens_split_on_all_unicode_whitespace(spark):
    # made-up text with a no-break space, an ideographic space and a trailing space
    assert one(spark, tx.tokens, "a b　c ") == ["a", "b", "c"]
    assert one(spark, tx.tokens, None) == []
    assert one(spark, tx.n_tokens, "  ") == 0


def test_count_token_is_exact(spark):
    assert one(spark, lambda c: tx.count_token(c, "the"), "the The the, the") == 2
    assert one(spark, lambda c: tx.count_token(c, "of the"), "of the of the") == 0
    assert one(spark, lambda c: tx.count_token(c, "a.b"), "a.b axb a.b") == 2


@pytest.mark.parametrize(
    "name, state",
    [
        ("Southern District of New York", "New York"),
        ("District of Guam", "Guam"),
        ("District of the Virgin Islands", "Virgin Islands"),
        ("District of Columbia", "District of Columbia"),
        ("Columbia", "District of Columbia"),
        ("Guam", None),
        ("", None),
        (None, None),
    ],
)
def test_state_from_court(spark, name, state):
    assert one(spark, tx.state_from_court, name) == state


@pytest.mark.parametrize("raw, out", [("11th", "11"), ("D.C.", "D.C."), ("1st", "1"), (None, None)])
def test_circuit_number(spark, raw, out):
    assert one(spark, tx.circuit_number, raw) == out


@pytest.mark.parametrize(
    "raw, out", [("1824", 1824), ("1824[a]", None), ("+7", 7), ("-3", -3), ("99999999999", None), ("1.5", None)]
)
def test_parse_int(spark, raw, out):
    assert one(spark, tx.parse_int, raw) == out


def test_round_ratio_matches_python(spark):
    pairs = [(k, n) for n in range(1, 201) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = {(r.k, r.n): r.r for r in df.select("k", "n", tx.round_ratio(F.col("k"), F.col("n")).alias("r")).collect()}
    bad = [(k, n) for (k, n) in pairs if got[(k, n)] != round(k / n, 2)]
    assert not bad, bad[:10]
    assert got[(3, 200)] == 0.01 and got[(1, 40)] == 0.03 and got[(1, 8)] == 0.12 and got[(3, 8)] == 0.38


def test_opinion_text_joins_without_separator(spark):
    df = spark.createDataFrame([([("so ordered.",), ("I dissent",)],), ([],), (None,), ([("so ordered.",), (None,)],)],
                               "ops array<struct<text: string>>")
    out = [r[0] for r in df.select(rs.opinion_text(F.col("ops"))).collect()]
    assert out == ["so ordered.I dissent", "", None, None]


def _tables(spark, cases_rows):
    # made-up states, courts and cases for the tests below
    states = spark.createDataFrame(
        [(1, "Xland", "XL", "", "R1", "D1", "1"), (2, "Yland", "YL", "", "R2", "D2", "2")],
        "state_id bigint, state_name string, state_abbr string, assoc_press string, "
        "census_region string, census_division string, circuit string",
    )
    courts = spark.createDataFrame(
        [(1, 1, "District of Xland", "D. X.", "1", None, None, None, None),
         (2, 1, "Other District of Xland", "D. X.", "1", None, None, None, None),
         (3, 2, "District of Yland", "D. Y.", "2", None, None, None, None)],
        "court_id bigint, state_id bigint, court_name string, citation string, circuit string, "
        "established int, num_judges int, established_raw string, num_judges_raw string",
    )
    cases = spark.createDataFrame(
        cases_rows, "case_id bigint, case_name string, case_name_abbr string, decision_date string, "
        "court_id bigint, case_body string"
    )
    return Tables(states, courts, cases)


def test_court_lookup_keeps_rows_and_takes_lowest_id(spark):
    # made-up courts sharing a citation in two letter cases, and made-up case abbreviations
    courts = spark.createDataFrame(
        [(5, "D. Q."), (2, "d. q."), (7, "E.D. Q.")], "court_id bigint, citation string"
    )
    rows = spark.createDataFrame([("D. Q.",), ("E.D. _.",), ("zz",), (None,), ("D. Q.",)], "court_abbr string")
    got = sorted((r.court_abbr or "", r.court_id or 0) for r in link_courts(rows, courts).collect())
    assert got == [("", 0), ("D. Q.", 2), ("D. Q.", 2), ("E.D. _.", 7), ("zz", 0)]
    assert court_keys(courts).count() == 2


def test_dc_court_takes_dc_state(spark):
    # made-up states and one court row for the District of Columbia rule
    states = spark.createDataFrame(
        [(51, "Washington DC", "DC"), (3, "Columbia", "CO")], "state_id bigint, state_name string, state_abbr string"
    )
    raw = spark.createDataFrame(
        [(1, "DISTRICT OF COLUMBIA", "D.D.C.", "D.C.", "1801", "15", "District of Columbia")],
        "row_pos int, court_name string, citation string, appeals string, established_raw string, "
        "num_judges_raw string, derived_state string",
    )
    assert courts_from_raw(raw, states).first()["state_id"] == 51


def test_merge_keeps_stored_and_collapses_copies(spark, tmp_path):
    import datetime as dt

    early, late = dt.datetime(2018, 10, 1), dt.datetime(2018, 12, 1)
    # made-up landings: a re-fetch after the cutoff, an exact copy, two stored fetches
    df = spark.createDataFrame(
        [("u1", "old", 2, 0, "us", early), ("u1", "new", 1, 0, "us", late), ("u2", "b", 3, 0, "us", late),
         ("u2", "b", 3, 0, "us", late), ("u3", "c", 9, 0, "us", early), ("u3", "d", 8, 0, "us", early)],
        "url string, body string, fetch_seq bigint, page_no int, jurisdiction string, fetched_at timestamp",
    )
    got = {r.url: (r.body, r.fetch_seq) for r in rs.merge_responses(df, dt.datetime(2018, 11, 15)).collect()}
    assert got == {"u1": ("old", 2), "u2": ("b", 3), "u3": ("d", 8)}
    assert rs.merge_responses(df, dt.datetime(2018, 11, 15)).count() == 3
    kept = {r.url: r.fetch_seq for r in rs.kept_responses(df).collect()}
    assert kept == {"u1": 1, "u2": 3, "u3": 8}
    assert rs.kept_responses(df).count() == 3
    # the shuffle-join path taken when the loser and copy sets are too large
    fallback = sorted(tuple(r) for r in rs.kept_responses(df, max_ids=0).collect())
    assert fallback == sorted(tuple(r) for r in rs.kept_responses(df).collect())
    assert sorted(r.url for r in rs.kept_responses(df, "us").collect()) == ["u1", "u2", "u3"]
    # rows read from files are told apart by their place, also copies that lie in different files
    df.repartition(3, "fetched_at", "body").write.parquet(str(tmp_path / "landed"))
    df.limit(0).unionByName(df.where("url = 'u2'").limit(1)).write.mode("append").parquet(str(tmp_path / "landed"))
    stored = spark.read.parquet(str(tmp_path / "landed"))
    assert sorted(tuple(r) for r in rs.kept_responses(stored).collect()) == fallback


@pytest.mark.parametrize(
    "body, reason",
    [
        # made-up page bodies: padded, truncated, trailing text, error objects
        ('{"results": []}\n', None),
        ('  {"results": [{"name": "x"}]}  ', None),
        ('{"results": []} xyz', "not_json"),
        ('{"results": [1, 2', "not_json"),
        ("<html><body>502</body></html>", "not_json"),
        ("", "not_json"),
        ('{"detail": "x"}', "no_results"),
        ('{"results": null}', "no_results"),
        ('"text"', "no_results"),
        ("null", "no_results"),
        ("[1] x", "not_json"),
        (None, "null_body"),
    ],
)
def test_body_reasons(spark, body, reason):
    df = spark.createDataFrame([("u", body)], "url string, body string")
    assert rs.decode(df).first()["reason"] == reason


def crawl(spark, pages):
    """Made-up landed pages from (url, next as JSON text, fetch_seq, page_no)."""
    import datetime as dt

    when = dt.datetime(2018, 10, 1)
    return spark.createDataFrame(
        [(u, '{"next": %s, "results": []}' % n, s, p, "us", when) for u, n, s, p in pages],
        "url string, body string, fetch_seq bigint, page_no int, jurisdiction string, fetched_at timestamp",
    )


def test_listing_cells_keep_tables_inside_them():
    from courtlens.sources.court_listing import table_rows

    # made-up listing: a table inside a cell, an omitted end tag, a header cell after an open cell
    html = (
        '<table class="wikitable sortable"><tr><th>Court</th></tr>'
        "<tr><td>A<table><tr><td>x</td></tr></table>z</td><td>B</td></tr>"
        "<tr><td>C<th>no</th><td>D</table><table><tr><td>after</td></tr></table>"
    )
    assert table_rows(html) == [[], ["Axz", "x", "B"], ["x"], ["C", "D"]]


@pytest.mark.parametrize("width", [1, 3, 4, 1000])
def test_prefix_offsets_across_buckets(spark, width):
    import random

    from courtlens.plans.numbering import number_rows, prefix_offsets

    # made-up keys with gaps and weights
    rnd = random.Random(width)
    keys = sorted(rnd.sample(range(0, 500), 60))
    rows = [(k, rnd.randint(0, 5), rnd.choice(["b", "a", "c"])) for k in keys]
    df = spark.createDataFrame(rows, "k long, w long, g string").repartition(7)
    got = {r.k: r.offset for r in prefix_offsets(df, "k", "w", bucket_width=width).collect()}
    running, want = 0, {}
    for k, w, _ in rows:
        want[k] = running
        running += w
    assert got == want
    numbered = {(r.g, r.k): r.n for r in number_rows(df, "k", "n", order_prefix=["g"], start=1).collect()}
    ordered = sorted(rows, key=lambda t: (t[2], t[0]))
    assert numbered == {(g, k): i + 1 for i, (k, _, g) in enumerate(ordered)}


def test_answers_do_not_depend_on_partitioning(spark, data_root):
    from courtlens.plans import jobs

    sf = str(data_root / "sf0.001")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append((
                sorted(tuple(r) for r in jobs.cases_by_state(spark, sf).collect()),
                [tuple(r) for r in jobs.cases_matching(spark, sf, word="of").collect()],
                sorted(tuple(r) for r in jobs.load_cases(spark, sf).collect()),
            ))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]

"""Odd landed pages, empty word lists and hostile search words. All bodies are made up for the tests."""

from __future__ import annotations

import time

import pytest
from courtlens.sources import responses

SCHEMA = "url string, body string, fetch_seq long, page_no int, jurisdiction string, fetched_at timestamp"


def landed(spark, bodies):
    return spark.createDataFrame([(f"u{i}", b, i, 0, "us", None) for i, b in enumerate(bodies)], SCHEMA)


def test_one_odd_result_does_not_cost_its_page(spark):
    page = '{"results": [1, {"id": 2, "name": "A"}, {"id": "x", "name": "B"}]}'
    rows = responses.flatten_cases(landed(spark, [page])).orderBy("result_pos").collect()
    assert [(r.result_pos, r.source_id, r.case_name) for r in rows] == [(0, None, None), (1, 2, "A"), (2, None, "B")]


@pytest.mark.parametrize(
    "body",
    ['{"results": []}}', '{"results": []} x}', "{'results': []}", '{"results": [NaN]}', '{"results": []}{"results": []}',
     '{"results": [{"name": "a\nb"}]}', '{"results": [', "<html></html>"],
)
def test_bodies_that_are_not_one_json_value(spark, body):
    table = landed(spark, [body])
    assert [r.reason for r in responses.rejected_responses(table).collect()] == ["not_json"]
    assert responses.flatten_cases(table).isEmpty()


def test_every_kept_page_is_flattened_or_rejected(spark):
    table = landed(spark, ['{"results": [{"id": 1}]}', '{"detail": "x"}', None, "5", '{"results": {"id": 1}}'])
    reasons = {r.fetch_seq: r.reason for r in responses.rejected_responses(table).collect()}
    assert reasons == {1: "no_results", 2: "null_body", 3: "no_results", 4: "no_results"}


def test_landings_without_url_are_kept_alike_at_every_size(spark):
    table = spark.createDataFrame([(None, "{}", i, 0, "us", None) for i in range(2)], SCHEMA)
    assert responses.kept_responses(table).count() == responses.kept_responses(table, max_ids=-1).count() == 2

"""An empty word list asks for nothing and gets no rows."""

from __future__ import annotations

import os

import pytest

from courtlens.plans import jobs


@pytest.mark.parametrize("job", [jobs.word_frequency, jobs.frequency_series, jobs.match_rates_for_words])
def test_empty_word_list_gives_no_rows(spark, job):
    assert job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", words=[]).isEmpty()

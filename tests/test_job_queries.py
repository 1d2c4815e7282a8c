"""Whole-job queries return what the equivalent plain queries' SQL returns."""

from __future__ import annotations

import pytest

from linemill.plans import job_queries, record_queries, text_queries
from tests.oracle import assert_same_rows

PAIRS = [
    ("custom_map_reduce_word_count", text_queries.WORD_COUNT_SQL),
    ("rerun_overwrite_output", text_queries.WORD_COUNT_SQL),
    ("user_map_reduce_any", record_queries.TOP_SCORER_BY_BAND_SEX_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_query_matches_sql(spark, small_dir, odd_dir, name, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(job_queries, name)(spark, data_dir), data_dir, sql)

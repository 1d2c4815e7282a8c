"""Every query that has reference SQL must return exactly what DuckDB returns.

The SQL constants sit beside the queries (``<QUERY>_SQL``); this runs each
pair on the smallest tables and on the copy with odd rows (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from linemill.plans import cell_queries, job_queries, record_queries, text_queries
from tests.oracle import assert_same_rows

MODULES = (text_queries, record_queries, cell_queries, job_queries)

PAIRS = sorted(
    (mod.__name__.rsplit(".", 1)[-1], name)
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_")
    and callable(getattr(mod, name[:-4].lower(), None))
)


def test_every_sql_has_a_query():
    constants = {(m.__name__.rsplit(".", 1)[-1], n) for m in MODULES for n in dir(m)
                 if n.endswith("_SQL") and not n.startswith("_")}
    assert constants == set(PAIRS)


@pytest.mark.parametrize("module,constant", PAIRS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, module, constant, which):
    mod = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}[module]
    data_dir = small_dir if which == "small" else odd_dir
    query = getattr(mod, constant[:-4].lower())
    assert_same_rows(query(spark, data_dir), data_dir, getattr(mod, constant))

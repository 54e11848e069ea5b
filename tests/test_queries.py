"""Check each catalog query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from quoteloom.plans import catalog

CASES = [
    pytest.param(tables, query, id=f"{tables}-{name}")
    for tables in ("sample", "awkward", "empty")
    for name, query in catalog.get_queries().items()
    if tables == "empty" or catalog.get_reference_sql(query)
]


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query(query_checks, tables, query):
    query_checks[tables, query].result()

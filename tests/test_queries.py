"""Check each built-in query against its reference SQL, where one is defined."""

import pytest

from tests.helpers import assert_matches_sql
from trisketch.queries import (
    edges,
    frequencies,
    sketches,
    streams,
    structure,
    triangles,
)

SQL_REFERENCE_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (edges, triangles, structure, frequencies, sketches, streams)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize(("query", "statement"), SQL_REFERENCE_CASES)
def test_query_matches_reference_sql(spark, folders, query, statement, tables):
    input_dir = folders[tables]
    assert_matches_sql(query(spark, input_dir), statement, input_dir)

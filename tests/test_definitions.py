"""Test that every query expressible in plain SQL matches its SQL definition on typical and edge-case data."""

import pytest

from crossquote.plans.definitions import load_sql_definitions
from crossquote.plans.registry import get_named_queries
from tests.compare import assert_same_rows, connect

STATEMENTS = load_sql_definitions()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize(
    "data", ["odd_data", pytest.param("sample_data", marks=pytest.mark.thorough)]
)
def test_query_matches_sql_definition(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    expected = connect(data_dir).sql(STATEMENTS[name])
    expected_rows = expected.fetchall()
    assert expected_rows, "the data doesn't exercise this query"

    result_df = get_named_queries()[name](spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected_rows)

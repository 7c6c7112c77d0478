"""Test that queries return empty results instead of failing on empty input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crossquote.plans.registry import get_named_queries


@pytest.fixture(scope="module")
def empty_data(odd_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_market")
    for table_path in Path(odd_data).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", get_named_queries())
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert get_named_queries()[name](spark, empty_data).collect() == []

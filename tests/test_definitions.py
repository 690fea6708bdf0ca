"""Test that every query expressible in plain SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from tests.support import assert_results_equal, settings
from wickline.registry import QUERIES


@pytest.fixture(scope="module")
def results(request, spark, mixed_dir):
    """Run the selected queries concurrently in a non-UTC session and return futures by name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    ]

    def run_query(name):
        return QUERIES[name](spark, mixed_dir).toArrow()

    timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    with settings(spark, timezone_conf), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("wrong", [[1.2345, 2.0001], [1.2345, None], [1.2345], [1, 2]])
def test_assert_results_equal_detects_mismatch(wrong):
    with pytest.raises(AssertionError):
        assert_results_equal(
            pa.table({"value": wrong}), pa.table({"value": [1.2345, 2.0]})
        )

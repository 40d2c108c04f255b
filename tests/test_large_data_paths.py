"""Test that large-data code paths (split windows, salting, Bloom filters) preserve results."""

import pytest

from orderloom.catalog import QUERIES
from orderloom.models import recommendations
from orderloom.operators import joins, skew
from tests.support import assert_same_rows


@pytest.fixture
def treat_as_large(monkeypatch):
    """Return a function that lowers thresholds so small inputs take the large-data code paths."""

    def lower_thresholds() -> None:
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", 20)
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(joins, "BLOOM_WORDS", 16)
        monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 3)

    return lower_thresholds


@pytest.mark.parametrize("name", ["product_alias_groups", "product_recommendations"])
def test_queries_without_reference_sql_return_same_rows(
    spark, data_folders, treat_as_large, name
):
    expected = QUERIES[name](spark, data_folders["sample"]).toArrow()
    treat_as_large()
    assert_same_rows(QUERIES[name](spark, data_folders["sample"]), expected)

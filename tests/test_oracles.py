"""Every job with a DuckDB statement returns the statement's rows, on two inputs."""

import pytest

from snapledger.plans import catalog_queries
from snapledger.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows, data_dir

NAMES = sorted(n for n in ORACLE_SQL if hasattr(catalog_queries, n) and n != "history_daily_fold")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(catalog_queries, name)(spark, folder), folder, ORACLE_SQL[name])


def test_daily_fold_equals_rebuild(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(catalog_queries.history_daily_fold(spark, folder), folder,
                     ORACLE_SQL["history_daily_fold"])

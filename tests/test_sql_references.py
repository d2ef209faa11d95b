"""Each job with a SQL statement of its result returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest
from txnrisk.plans import evaluation as ev
from txnrisk.plans import features as ft

from .sql_compare import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_result_does_not_depend_on_partitioning(spark, small_dir, con):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert_same(ft.history_features(spark, small_dir), con, ft.HISTORY_FEATURES_SQL)
        assert_same(ev.roc_auc_by_product(spark, small_dir), con, ev.ROC_AUC_BY_PRODUCT_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")

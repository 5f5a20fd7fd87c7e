"""Check that plans match their reference SQL, where it exists, and execute efficiently."""

import pytest

from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    create_duckdb_connection,
)
from threatlens.plans.catalog import PLANS
from threatlens.plans.sql import load_sql, list_sql_plans


@pytest.fixture(scope="module")
def database(data_dir):
    with create_duckdb_connection(data_dir) as connection:
        yield connection


@pytest.mark.parametrize("name", sorted(list_sql_plans()))
def test_plan_matches_sql(spark, data_dir, database, name):
    result_df = PLANS[name](spark, data_dir)
    expected = database.sql(load_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(result_df.toArrow(), expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "severity_share",
        "stacked_timeline",
        "ioc_catalog",
        "label_report",
        "orphan_rows",
    ],
)
def test_unused_text_column_is_pruned(spark, tiny_data_dir, name):
    assert "text#" not in get_executed_plan(PLANS[name](spark, tiny_data_dir))


@pytest.mark.parametrize(
    "name", ["preprocess_reports", "extract_iocs", "extract_entities", "entity_summary"]
)
def test_extraction_has_no_python_udf_or_hash_shuffle(spark, tiny_data_dir, name):
    plan = get_executed_plan(PLANS[name](spark, tiny_data_dir))
    assert "Python" not in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["score_labels", "predict_labels", "explain_predictions", "analyze_texts"]
)
def test_scoring_has_one_arrow_udf_and_no_hash_shuffle(spark, tiny_data_dir, name):
    plan = get_executed_plan(PLANS[name](spark, tiny_data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan

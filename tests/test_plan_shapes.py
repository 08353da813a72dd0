"""Tests for physical plan properties that affect cost at scale but are not visible in results."""

import re

import pytest

from listinglake.ml.predictions import head_to_head
from listinglake.operators import ingest, silver
from listinglake.queries import markets, models
from listinglake.scale.joins import BROADCAST_BYTES_SETTING
from listinglake.sources.exports import read_table
from listinglake.warehouse.schemas import BRONZE, DOCUMENTS, SILVER
from tests.support import create_isolated_session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_filters_on_parsed_values_do_not_reparse_json(spark, tiny_dir, plan_of):
    plan = plan_of(markets.trends_from_bronze(spark, tiny_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert extract_plan_operators(plan).count("Exchange") == 1
    assert "ReadSchema: struct<raw_data:string>" in plan


def test_cleaning_pending_rows_does_not_shuffle_payloads(spark, tiny_dir, plan_of):
    bronze_df = read_table(spark, tiny_dir, BRONZE)
    pending_ids = silver.pending_ids(bronze_df, read_table(spark, tiny_dir, SILVER))
    operators = extract_plan_operators(
        plan_of(silver.clean_listings(silver.pending_bronze(bronze_df, pending_ids)))
    )
    assert "Exchange" not in operators
    assert operators.index("BroadcastHashJoin") < operators.index("Generate")


def test_quality_gate_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    plan = plan_of(markets.price_trend_changes(spark, tiny_dir))
    assert "GreaterThanOrEqual(data_quality_score,0.6), GreaterThan(price,0.0)" in plan
    assert "description" not in plan


@pytest.mark.parametrize("query", [models.underpriced_listings])
def test_top_n_limits_rows_before_shuffle_and_avoids_cross_joins(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(plan)
    )


@pytest.mark.parametrize("known", [0, 3])
def test_initial_load_does_not_shuffle_payloads_regardless_of_new_id_count(
    spark, tiny_dir, plan_of, known
):
    low_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = create_isolated_session(spark, low_broadcast_conf)
    bronze_df, documents_df = (
        read_table(session, tiny_dir, schema) for schema in (BRONZE, DOCUMENTS)
    )
    pending_ids = silver.pending_ids(bronze_df, bronze_df.limit(known))
    new_ids = ingest.skip_ingested(
        documents_df, documents_df.selectExpr("doc_id AS id").limit(known)
    )
    assert new_ids.pick(documents_df).count() == documents_df.count() - known
    for filtered_df in (
        silver.pending_bronze(bronze_df, pending_ids),
        new_ids.pick(documents_df),
    ):
        assert "Exchange" not in extract_plan_operators(plan_of(filtered_df))


def test_model_comparison_plan_is_independent_of_version_count(spark, plan_of):
    def compare_versions(num_versions: int):
        predictions_df = spark.range(400).selectExpr(
            f"string(id div {num_versions}) AS id",
            f"string(id % {num_versions}) AS model_version",
            "1D AS predicted_price",
            "2D AS actual_price",
        )
        return head_to_head(predictions_df)

    assert extract_plan_operators(
        plan_of(compare_versions(5))
    ) == extract_plan_operators(plan_of(compare_versions(200)))
    assert compare_versions(200).count() == 200 * 199 // 2

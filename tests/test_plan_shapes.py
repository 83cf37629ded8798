"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from startally.plans import queries


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"[- ]Exchange (\w+)", plan)


def test_top_rated_uses_partial_aggregation_with_one_shuffle_and_no_global_sort(
    spark, data_dir, capsys
):
    plan = get_query_plan(queries.top_rated(spark, data_dir), capsys)
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan


def test_top_rated_details_broadcasts_top_k_rows_regardless_of_threshold(
    strained_spark, data_dir, capsys
):
    plan = get_query_plan(queries.top_rated_details(strained_spark, data_dir), capsys)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_place_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    assert "StringContains(full_address,Palo Alto)" in get_query_plan(
        queries.unique_categories(spark, data_dir), capsys
    )


def test_location_reviewers_broadcasts_ids_or_falls_back_to_bloom_filtered_shuffle(
    spark, data_dir, capsys
):
    assert not find_shuffles(
        get_query_plan(queries.location_reviewers(spark, data_dir), capsys)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0"
    )
    plan = get_query_plan(queries.location_reviewers(session, data_dir), capsys)
    assert re.search(r"(?s)SortMergeJoin.*might_contain", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, capsys):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_query_plan(queries.top_rated_by_category(spark, data_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.categories_by_place,
        queries.business_dump_diff,
        queries.business_standing,
    ],
)
def test_plan_avoids_nested_loop_joins_python_udfs_and_single_partition(
    spark, data_dir, capsys, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas|SinglePartition",
        get_query_plan(query(spark, data_dir), capsys),
    )

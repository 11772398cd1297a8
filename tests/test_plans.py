"""Skew-resistant plans match their naive equivalents and produce balanced partitions."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartpath.plans import ordered, scratch, skew, successors
from cartpath.plans.components import find_connected_components
from cartpath.plans.literals import constant
from cartpath.queries.kpis import kpi_conversion_rate
from cartpath.queries.rfm import rfm_base
from cartpath.sources.folders import Location
from tests.support.rows import collect_sorted_tuples


@pytest.fixture
def without_shortcuts(spark):
    """Disable auto-broadcast joins and AQE partition coalescing to mimic plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where 80% of rows have key 0 and a few have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 5 > 0, 0).when(row_id % 25 > 0, row_id % 97)
    return spark.range(6000).select(
        key.alias("key"), "id", (row_id * 7919 % 1000).alias("time")
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, crowded, without_shortcuts, how):
    lookup_df = spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("label")
    )
    salted_df = skew.lookup_join(crowded, lookup_df, ["key"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        crowded.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, crowded, without_shortcuts
):
    lookup_df = spark.range(100).toDF("key")
    assert largest_partition_fraction(crowded.join(lookup_df, "key")) > 0.75
    assert (
        largest_partition_fraction(skew.lookup_join(crowded, lookup_df, ["key"])) < 0.5
    )


def test_many_to_many_join_keeps_all_pairs_when_both_sides_are_skewed(spark):
    left = spark.createDataFrame(
        [(1, 0)] * 30 + [(2, 5), (3, 6), (3, 7)], "key int, a int"
    )
    right = spark.createDataFrame(
        [(2, 0)] * 30 + [(1, 8)] * 9 + [(3, 9)], "key int, b int"
    )
    joined_df = skew.many_to_many_join(left, right, ["key"])
    assert collect_sorted_tuples(joined_df, "key", "a", "b") == collect_sorted_tuples(
        left.join(right, "key")
    )


def test_repeat_rows_splits_large_counts_across_tasks(spark, without_shortcuts):
    counts = (1, 10, 11, 20, 1005)
    df = spark.createDataFrame([(count,) for count in counts], "copies long")
    repeated_df = skew.repeat_rows(df, "copies", per_task=10)
    assert collect_sorted_tuples(repeated_df) == [
        (count, n) for count in counts for n in range(1, count + 1)
    ]
    assert largest_partition_fraction(repeated_df) < 0.35


def test_running_totals_match_window_sum(crowded, without_shortcuts):
    key_window = Window.partitionBy("key")
    running_total = F.sum("id").over(key_window.orderBy("time", "id"))
    expected_df = crowded.select(
        "*", running_total - F.col("id"), F.sum("id").over(key_window)
    )
    actual_df = ordered.with_running_totals(crowded, ["time", "id"], ["id"], by=["key"])
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert largest_partition_fraction(actual_df) < 0.35


def test_global_row_numbers_are_contiguous_across_partitions(
    crowded, without_shortcuts
):
    numbered_df = ordered.with_global_row_number(
        crowded, ["key", "time", "id"], "position", first=10
    )
    sorted_rows = collect_sorted_tuples(numbered_df, "key", "time", "id", "position")
    assert [position for *_, position in sorted_rows] == list(range(10, 6010))


@pytest.mark.parametrize("copies_of_one_row", [0, 6000])
def test_with_next_row_matches_window_lead(
    spark, crowded, without_shortcuts, copies_of_one_row
):
    duplicates_df = spark.range(copies_of_one_row).select(F.lit(0), F.lit(500))
    df = crowded.select("key", "time").union(duplicates_df)
    next_time = F.lead("time").over(Window.partitionBy("key").orderBy("time"))
    actual_df = successors.with_next_row(df, "key", ["time"])
    assert collect_sorted_tuples(
        actual_df, "key", "time", "next.time"
    ) == collect_sorted_tuples(df.select("*", next_time))
    assert largest_partition_fraction(actual_df.where("time <> next.time")) < 0.4


@pytest.mark.parametrize("every", [7, 1501])
def test_asof_join_finds_nearest_candidate_across_ranges(
    crowded, without_shortcuts, every
):
    candidates_df = crowded.where(F.col("id") % every == 0)
    candidate_rows = collect_sorted_tuples(candidates_df, "key", "time", "id")

    def find_nearest_id(key, min_time):
        return next(
            (
                row_id
                for row_key, time, row_id in candidate_rows
                if row_key == key and time >= min_time
            ),
            None,
        )

    matched_df = successors.forward_asof_join(
        crowded, F.col("time"), candidates_df, "time", ["key"]
    )
    expected = {
        row_id: find_nearest_id(key, time) for key, row_id, time in crowded.collect()
    }
    assert dict(collect_sorted_tuples(matched_df, "id", "match.id")) == expected


def test_connected_components_handle_long_chains_and_large_stars(spark):
    shuffled_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(300, 400)),
        *((900, n) for n in range(400, 900)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["node", "neighbour"]
    )
    component_ranges = [(0, 300), (300, 400), (400, 901)]
    expected = [
        (node, root) for root, end in component_ranges for node in range(root + 1, end)
    ]
    assert collect_sorted_tuples(find_connected_components(edges_df)) == expected


def test_constant_preserves_exact_value(spark):
    row = (
        '"😀\n',
        datetime(2024, 3, 10, 2, 30, 0, 1),
        Decimal("12345678901234567890.12"),
        None,
    )
    df = spark.createDataFrame(
        [row], "a string, b timestamp_ntz, c decimal(22,2), d int"
    )
    [[value]] = spark.range(1).select(constant(df, F.max(F.struct("*")))).collect()
    assert tuple(value) == row


def get_scan_metadata(df, capsys):
    df.explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    return dict(
        line.split(": ", 1)
        for line in lines
        if line.startswith(("Pushed", "ReadSchema"))
    )


def test_lookback_and_stage_filters_are_pushed_down(spark, sample_shop, capsys):
    pushed_filters = get_scan_metadata(rfm_base(spark, sample_shop), capsys)[
        "PushedFilters"
    ]
    assert "GreaterThanOrEqual(event_timestamp" in pushed_filters
    assert "event_type,Payment Completed" in pushed_filters


def test_single_kpi_prunes_unused_columns(spark, sample_shop, capsys):
    read_schema = get_scan_metadata(kpi_conversion_rate(spark, sample_shop), capsys)[
        "ReadSchema"
    ]
    assert read_schema == "struct<session_id:string,event_type:string>"


def test_materialize_writes_to_checkpoint_dir(spark):
    [file, *_] = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_file, *_] = scratch.materialize(spark.range(3)).inputFiles()
        assert Location(spark, scoped_file).exists()
    assert not Location(spark, scoped_file).exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 40 > 0, F.col("id") / 40 % 1500)
        .otherwise(-F.col("id") - 1)
        .cast("long")
        .alias("key")
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20_000)
    try:
        assert (skew.get_salt_count(spark), len(skew.find_hot_keys(df, ["key"]))) == (
            20_000,
            1500,
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

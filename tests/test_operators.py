"""Compare the operators with plain Python reference implementations, using many partitions and skewed keys."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linepulse.functions.times import DAY, parse_day_first
from linepulse.operators import (
    columns,
    components,
    copies,
    joins,
    marks,
    ordering,
    quantiles,
    sequences,
)
from linepulse.operators.intervals import merge_intervals
from tests.support import to_multiset, column, create_df

pytestmark = pytest.mark.usefixtures("fragmented")


def get_max_partition_size(df):
    return max(column(df.groupBy(F.spark_partition_id()).count(), "count"))


def test_column_operators_handle_dotted_names(spark):
    df = create_df(
        spark,
        "`log.line` string, n int, tags array<string>",
        [("N/A", 1, ["N/A"]), ("N/A ", 2, None)],
    )
    assert to_multiset(columns.sentinel_to_null(df)) == to_multiset(
        [(None, 1, ["N/A"]), ("N/A ", 2, None)]
    )
    assert columns.project_columns(df, ["n", "log.line"]).columns == ["n", "log.line"]
    assert columns.rename_columns(df, {"log.line": "line", "absent": "x"}).columns == [
        "line",
        "n",
        "tags",
    ]
    with pytest.raises(AnalysisException):
        columns.project_columns(df, ["absent"])


def test_filter_not_null_keeps_empty_strings(spark):
    df = create_df(spark, "route string", [(None,), ("",), ("N/A",)])
    assert to_multiset(columns.filter_not_null(df, ["route"])) == to_multiset(
        [("",), ("N/A",)]
    )


def test_high_water_mark_operators(spark, workspace):
    keys_df = create_df(spark, "uid bigint", [(4,), (5,), (6,), (None,)])
    assert column(marks.filter_above_mark(keys_df, "uid", 5), "uid") == [6]
    assert marks.filter_above_mark(keys_df, "uid", None).count() == 4
    assert marks.get_high_water_mark(keys_df, "uid") == 6
    assert marks.get_high_water_mark(keys_df.limit(0), "uid") is None
    for table in (
        workspace.table("missing"),
        workspace.store(keys_df.limit(0), "empty"),
    ):
        assert marks.max_id_or_zero(spark, table, "uid").first().max_id == 0
    with pytest.raises(AnalysisException):
        marks.max_id_or_zero(spark, workspace.table("empty"), "no_such_column")


def test_anti_join_matches_nulls_only_when_null_safe(spark):
    batch_df, existing_df = (
        create_df(spark, "k int", [(k,) for k in keys])
        for keys in ([1, 2, 2, None], [1, 1, None])
    )
    assert to_multiset(
        joins.anti_join_new_rows(batch_df, existing_df, ["k"])
    ) == to_multiset([(2,), (2,)])
    assert to_multiset(
        joins.anti_join_new_rows(batch_df, existing_df, ["k"], null_safe=False)
    ) == to_multiset([(2,), (2,), (None,)])


def test_broadcast_threshold_uses_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(create_df(spark, "t string", [("short",)] * 10))
    assert not joins.fits_broadcast(create_df(spark, "t string", [("long" * 300,)]))
    assert not joins.fits_broadcast(
        create_df(spark, "s struct<t: array<string>>", [({"t": ["long"] * 300},)])
    )


@pytest.mark.parametrize("small", [True, False])
def test_lookup_join_matches_left_join_without_skew_on_hot_or_null_keys(
    spark, monkeypatch, small
):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    keys = ["hot"] * 400 + [None] * 400 + [f"k{number % 50}" for number in range(200)]
    lookup = {"hot": 7} | {f"k{number}": number for number in range(40)}
    df = create_df(
        spark, "key string, n int", list(zip(keys, range(1000)))
    ).repartition(8, "n")
    lookup_df = create_df(
        spark,
        "key string, value int, uses int",
        [(k, v, keys.count(k)) for k, v in lookup.items()],
    )
    joined_df = joins.lookup_join(df, lookup_df, "key", "uses", small)
    assert to_multiset(joined_df) == to_multiset(
        (key, n, lookup.get(key)) for n, key in enumerate(keys)
    )
    assert get_max_partition_size(joined_df) < 400


@pytest.mark.parametrize("key", ["hot", None])
def test_lookup_join_redistributes_hot_or_null_keys_from_a_single_partition(
    spark, fragmented, key
):
    key_col = F.when(F.col("id") > 0, F.lit(key).cast("string")).otherwise("cold")
    df = spark.range(1000, numPartitions=1).withColumns(
        {"key": key_col, "unhashable": F.create_map("id", "id")}
    )
    joined_df = joins.lookup_join(
        df,
        create_df(spark, "key string, value int, uses int", [("hot", 7, 999)]),
        "key",
        "uses",
        False,
    )
    assert to_multiset(joined_df.select("id", "value")) == to_multiset(
        (n, 7 if n and key else None) for n in range(1000)
    )
    assert get_max_partition_size(joined_df) < 250


@pytest.mark.parametrize("limit", [0, 10**6])
def test_prefilter_never_drops_matching_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    existing_df, batch_df = (
        create_df(spark, "t string", [(t,) for t in values])
        for values in (["a", "b", None], ["a", None])
    )
    assert set(column(joins.prefilter_by_batch(existing_df, batch_df, "t"), "t")) == (
        {"a", None} if limit else {"a", "b", None}
    )


def test_duplicates_are_counted_anti_joined_and_expanded_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "PIECE_ROWS", 10)
    batch_df = create_df(
        spark, "t string", [("hot",)] * 995 + [(None,)] * 10 + [("old",)] * 2
    )
    counts_df = copies.anti_join_with_counts(
        batch_df, create_df(spark, "t string", [("old",), ("other",)])
    )
    assert to_multiset(counts_df) == to_multiset([("hot", 995), (None, 10)])
    assert to_multiset(
        copies.decrement_counts(counts_df, batch_df.filter("t is null"))
    ) == to_multiset([("hot", 995)])
    expanded_df, row_count = copies.expand_copies(counts_df)
    assert (to_multiset(expanded_df), row_count) == (
        to_multiset([("hot",)] * 995 + [(None,)] * 10),
        1005,
    )
    assert get_max_partition_size(expanded_df) < 300


@pytest.mark.parametrize("partitions", [1, 7])
def test_record_ids_are_contiguous_balanced_and_independent_of_partitioning(
    spark, partitions
):
    rows = [(number % 13, f"t{number % 5}") for number in range(400)] + [
        (None, "hot")
    ] * 600
    numbered_df = ordering.assign_record_ids(
        create_df(spark, "n int, t string", rows).repartition(partitions), ["n"], 2**33
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (2**33 + n, *row) for n, row in enumerate(sorted_rows, 1)
    ]
    assert partitions == 1 or get_max_partition_size(numbered_df) < 300


def test_sort_newest_first_is_chronological_not_lexicographic(spark):
    time_strings = ["01/02/2024 09:00", "31/01/2024 09:00", None]
    df = create_df(spark, "t string", [(value,) for value in reversed(time_strings)])
    assert (
        column(ordering.sort_newest_first(df, parse_day_first("t")), "t")
        == time_strings
    )
    assert to_multiset(ordering.preview_rows(df, 2, [F.desc("t")])) == to_multiset(
        [(1, time_strings[1]), (2, time_strings[0])]
    )


@pytest.fixture
def series():
    rng = random.Random(3)
    return sorted(
        (rng.choice("aaaabc"), n, rng.choice([0, 0, 0, 0, 5, 9])) for n in range(600)
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture(params=["ranges", "sparse"])
def blocks(spark, series, request):
    df = create_df(spark, "key string, n int, value int", series)
    if request.param == "sparse":
        return df.withColumn(sequences.BLOCK_COLUMN, F.floor(F.col("n") / 4))
    blocked_df = sequences.with_range_blocks(df, ["key"], ["n"])
    assert (
        max(column(blocked_df.groupBy(sequences.BLOCK_COLUMN).count(), "count"))
        == 2**sequences.BLOCK_BITS
    )
    return blocked_df


def test_lead_and_lag_cross_block_boundaries(blocks, series):
    lead_df = sequences.with_next(blocks, ["key"], ["n"], ["value"]).select(
        "n", "next.n", "next.value"
    )
    lag_df = sequences.with_previous(blocks, ["key"], ["n"]).select("n", "previous.n")
    null_row = (None, None, None)
    assert to_multiset(lead_df) == to_multiset(
        (a[1], *b[1:])
        for rows in group_by_key(series)
        for a, b in zip(rows, [*rows[1:], null_row])
    )
    assert to_multiset(lag_df) == to_multiset(
        (b[1], a[1])
        for rows in group_by_key(series)
        for a, b in zip([null_row, *rows], rows)
    )


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(sequences.with_running_total, int.__add__), (sequences.with_running_max, max)],
)
def test_running_aggregates_cross_block_boundaries(blocks, series, operator, combine):
    expected = []
    for rows in group_by_key(series):
        running_values = list(accumulate((row[2] for row in rows), combine))
        expected += [
            (*row, running_value, running_values[-1])
            for row, running_value in zip(rows, running_values)
        ]
    assert to_multiset(
        operator(blocks, ["key"], ["n"], "value").drop(sequences.BLOCK_COLUMN)
    ) == to_multiset(expected)


def test_runs_collapse_across_block_boundaries(blocks, series):
    lead_df = sequences.with_next(blocks, ["key"], ["n"], ["value"])
    aggregations = {"first": (F.min, "n"), "rows": (F.sum, F.lit(1))}
    runs_df = sequences.collapse_runs(
        lead_df, ["key"], ["n"], F.col("next.value") == F.col("value"), aggregations
    )
    expected = []
    for rows in group_by_key(series):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        expected += [
            (run[0][0], number, run[0][1], len(run))
            for number, run in enumerate(runs, 1)
        ]
    assert to_multiset(runs_df) == to_multiset(expected)


@pytest.mark.parametrize("few_values", [True, False])
def test_quantiles_are_exact(spark, few_values):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(-9, 9) * 40_000 for _ in range(size))
        for size in (1, 2, 20, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    histogram_df = (
        create_df(spark, "key int, value int", rows).groupBy("key", "value").count()
    )
    ranked_df = quantiles.with_ranks(
        histogram_df, ["key"], "value", "count", few_values
    )
    result_df = ranked_df.groupBy("key").agg(
        quantiles.median("value"), quantiles.quantile("value", 95)
    )
    expected = [
        (n, float(statistics.median(v)), v[-(-95 * n // 100) - 1])
        for n, v in groups.items()
    ]
    assert to_multiset(result_df) == to_multiset([*expected, (0, None, None)])


def test_multi_day_interval_merges_with_intervals_on_later_days(spark):
    rows = [
        (0, 3 * DAY),
        (DAY + 500, DAY + 600),
        (3 * DAY + 10, 3 * DAY + 10),
        (3 * DAY + 21, 3 * DAY + 30),
    ]
    df = create_df(spark, "start bigint, end bigint", rows).withColumns(
        {"key": F.lit("a"), "n": F.lit(1)}
    )
    merged_df = merge_intervals(df, ["key"], 10, {"n": F.sum})
    assert to_multiset(merged_df) == to_multiset(
        [("a", 0, 3 * DAY + 10, 3), ("a", 3 * DAY + 21, 3 * DAY + 30, 1)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_connected_components_of_long_chains_stars_and_cycles(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(components, "BROADCAST_BYTES", broadcast_bytes)
    nodes = [f"{number:03}" for number in range(400)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = components.connected_components(
        create_df(spark, "a string, b string", edges), "a", "b"
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


def test_selective_join_prunes_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 200)
    large_df = spark.range(100_000)
    small_df = spark.range(0, 100_000, 100).select(
        F.col("id").cast("int"), F.lit("x").alias("tag")
    )
    assert 1000 < joins.bloom_prefilter(large_df, small_df, ["id"]).count() < 3000
    assert to_multiset(joins.selective_join(large_df, small_df, ["id"])) == to_multiset(
        small_df
    )

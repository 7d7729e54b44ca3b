"""Tests for the generic operators against brute-force reference implementations in plain Python."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from policylake.operators import similarity
from policylake.operators.balancing import with_balanced_rate
from policylake.operators.components import connected_components
from policylake.operators.intervals import (
    merge_ranges,
    flag_range_overlap,
    split_by_month,
)
from policylake.operators.joins import broadcast_if_small, skew_safe_join, narrowed_for
from policylake.operators.merge import drop_superseded_rows, update_matched, upsert
from policylake.operators.numbering import generate_surrogate_keys, number_rows
from policylake.operators.ranking import (
    exact_percentiles,
    latest_per_key,
    with_descending_rank,
)
from policylake.operators.salting import compute_hot_key_salts, salted_lookup_join
from policylake.operators.sizing import rebalance_scan
from policylake.plans.star import join_dimensions
from policylake.sources.dataset import read_table
from tests.rows import values
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    edit_distance,
    get_executed_plan,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame(
        [("a", None), ("c", 4), (None, 5)], "k string, v int"
    )
    assert dict(upsert(target, source, ["k"]).collect()) == {
        "a": None,
        "b": 2,
        "c": 4,
        None: 5,
    }
    assert dict(update_matched(target, source, "k").collect()) == {
        "a": None,
        "b": 2,
        None: 3,
    }


def test_drop_superseded_rows_matches_sequential_upserts(spark):
    rng = random.Random(1)
    state = dict.fromkeys(range(10), 0)
    target = spark.createDataFrame(list(state.items()), "k int, v int")
    writes = [
        (k, rng.randrange(99), batch_no)
        for batch_no in range(1, 6)
        for k in rng.sample(range(20), 6)
    ]
    state.update((k, v) for k, v, _ in writes)
    sources = spark.createDataFrame(writes, "k int, v int, turn int")
    all_versions = target.withColumn("turn", lit(0)).union(sources)
    merged = drop_superseded_rows(all_versions, sources, ["k"], "turn").drop("turn")
    assert sorted(merged.collect()) == sorted(state.items())


def test_skew_safe_join_splits_hot_key_against_unmaterialized_aggregate(spark):
    df = spark.range(0, 90_000, 1, 8).withColumn("k", expr("if(id % 3 = 0, 0, id)"))
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined = skew_safe_join(df, df.groupBy("k").count(), ["k"])
        assert "skew=true" in get_executed_plan(
            joined.groupBy("k").agg(F.sum("id"), F.max("count"))
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_key_without_changing_results(spark, how, hot_key):
    df = spark.range(0, 30_000, 1, 1).withColumn(
        "k", expr(f"if(id % 3 = 0, {hot_key}, id)")
    )
    lookup_df = spark.range(1, 30_000, 2).selectExpr("id AS k", "-id AS v")
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        salted = salted_lookup_join(df, lookup_df, ["k"], how, salt_by=["id"])
        assert_same_rows(
            salted.toArrow(), skew_safe_join(df, lookup_df, ["k"], how).toArrow()
        )
        partition_sizes = values(salted.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("key", "most_copies"), [("id", 0), ("if(id % 3 = 0, 0, id)", 32)]
)
def test_salting_replicates_only_hot_keys_in_proportion_to_frequency(
    spark, key, most_copies
):
    df = spark.range(30_000).selectExpr("id", f"{key} AS k")
    lookup_df = spark.range(30_000).toDF("k")
    with settings(spark, NO_BROADCAST):
        shuffled_rows = count_shuffled_rows(
            salted_lookup_join(df, lookup_df, ["k"], "left_anti", salt_by=["id"])
        )
    assert most_copies / 3 <= shuffled_rows - 60_000 <= most_copies


def test_computes_hot_key_salts_per_join(spark):
    sample = spark.range(900).selectExpr(
        "if(id < 300, 0, id) a", "if(id < 450, 0, id) b", "id"
    )
    salts = compute_hot_key_salts(sample, [["a"], ["b"], ["id"]])
    assert [list(join_salts.values()) for join_salts in salts] == [[21], [31], []]


def test_facts_are_sampled_once_for_multiple_large_dimensions(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS a", "id % 2 AS b"
    )
    dimensions = [
        spark.range(30_000).selectExpr(f"id AS {k}", f"-id AS of_{k}") for k in "ab"
    ]
    with settings(spark, NO_BROADCAST):
        joined = join_dimensions(
            facts.mapInArrow(count_rows, facts.schema), "id", dimensions
        )
        assert rows_read.value == 30_000
        assert (
            joined.filter("of_a = -a AND of_b = -b").count() == joined.count() == 30_000
        )


def test_candidate_pairs_for_one_signature_are_unique_and_distributed(spark):
    signatures = spark.range(200).selectExpr(
        "string(id) AS t", "7 AS _signature", "20L AS _groups"
    )
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        pairs = similarity.generate_candidate_pairs(signatures, [], "t")
        pairs = pairs.select("t", "other", spark_partition_id()).collect()
    assert (
        len(pairs) == len({frozenset(pair[:2]) for pair in pairs}) == math.comb(200, 2)
    )
    assert max(Counter(pair[2] for pair in pairs).values()) < len(pairs) / 4


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_broadcasts_only_within_size_limit(spark, limit, is_broadcast):
    with settings(spark, NO_BROADCAST):
        joined = spark.range(100).join(broadcast_if_small(spark.range(50), limit), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast
        assert joined.count() == 50


@pytest.mark.parametrize(
    ("table_rows", "batch_rows", "rows_left"),
    [(5000, 10, 10), (50, 10, 50), (5000, 4000, 5000)],
)
def test_prefilters_only_when_table_is_large_and_batch_is_small(
    spark, table_rows, batch_rows, rows_left
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered = narrowed_for(spark.range(table_rows), spark.range(batch_rows), "id")
        assert "SortMergeJoin" not in get_executed_plan(filtered)
        assert filtered.count() == rows_left


@pytest.mark.parametrize("is_lopsided", [True, False])
def test_repartitions_only_skewed_scans(spark, is_lopsided):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("With so few cores no task can get twice its share.")
    df = spark.range(0, 400_000, 1, 1 if is_lopsided else 16).union(
        spark.range(0, 16, 1, 16)
    )
    assert (
        "RoundRobinPartitioning" in get_physical_plan(rebalance_scan(df))
    ) == is_lopsided


def test_repartitions_single_row_group_without_sorting(spark, data_root):
    scan = read_table(spark, f"{data_root}/sf0.1", "claims_raw")
    plan = get_physical_plan(rebalance_scan(scan))
    assert "Exchange hashpartitioning" in plan and "RoundRobinPartitioning" not in plan
    assert_same_rows(rebalance_scan(scan).toArrow(), scan.toArrow())


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    versions = [("a", 1, None), ("a", 1, "x"), ("a", None, "z")]
    df = spark.createDataFrame(versions, "k string, t int, v string")
    latest = latest_per_key(df, ["k"], ["t", "v"])
    assert values(latest, "v") == ["x"]
    assert ", Partial" in get_executed_plan(latest)


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_row_numbers_are_consecutive_and_ordered_for_any_partition_count(
    spark, partitions
):
    names = spark.range(0, 1000, 1, 3).select(col("id").cast("string").alias("name"))
    with settings(
        spark,
        NO_PARTITION_COALESCING | {"spark.sql.shuffle.partitions": str(partitions)},
    ):
        numbered = number_rows(names, "name", "number", start=2**40)
    sorted_names = sorted(map(str, range(1000)))
    assert sorted(numbered.collect()) == list(zip(sorted_names, itertools.count(2**40)))


def test_surrogate_keys_continue_after_max_existing_key(spark):
    existing = spark.createDataFrame([("b", 2), ("x", 9)], "id string, key long")
    incoming = spark.createDataFrame([("c",), ("b",), ("a",)], "id string")
    assert dict(generate_surrogate_keys(existing, incoming, "id", "key").collect()) == {
        "a": 10,
        "c": 11,
    }
    assert values(
        generate_surrogate_keys(existing.limit(0), incoming, "id", "key"), "key"
    ) == [1, 2, 3]


def test_percentiles_and_ranks_across_bands(spark):
    rng = random.Random(2)
    sizes = {"a": 200, None: 10, "c": 1}
    groups = {
        name: [rng.randint(-40, 40) for _ in range(n)] for name, n in sizes.items()
    }
    pairs = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(pairs, "g string, v int")
    percentiles = exact_percentiles(
        df, ["g"], "v", {"median": 50, "tail": 90}, band_width=7
    ).collect()
    assert {row.g: (row.median, row.tail) for row in percentiles} == {
        g: tuple(sorted(vs)[math.ceil(len(vs) * p / 100) - 1] for p in (50, 90))
        for g, vs in groups.items()
    }
    ranked = with_descending_rank(df, ["g"], "v", "rank", band_width=7).collect()
    assert len(ranked) == 211
    assert all(
        rank == 1 + sum(other > v for other in groups[g]) for g, v, rank in ranked
    )


@pytest.fixture(scope="module")
def ranges(spark):
    """Return short date ranges, some empty or reversed, as a DataFrame and as rows with covered days."""
    rng = random.Random(3)
    rows = []
    for _ in range(200):
        start, length = date(2024, 1, 20) + timedelta(rng.randrange(50)), rng.randint(
            -2, 12
        )
        days = [start + timedelta(n) for n in range(length)]
        rows.append(
            (
                rng.randrange(30),
                rng.choice("ab"),
                start,
                start + timedelta(length),
                days,
            )
        )
    schema = "g int, kind string, start date, end date"
    return spark.createDataFrame([row[:4] for row in rows], schema), rows


def test_merged_ranges_preserve_coverage_and_are_not_adjacent(ranges):
    df, rows = ranges
    covered = {(g, day) for g, *_, days in rows for day in days}
    merged = merge_ranges(df, ["g"], "start", "end").collect()
    merged_days = [
        (r.g, r.start + timedelta(n))
        for r in merged
        for n in range((r.end - r.start).days)
    ]
    assert sorted(merged_days) == sorted(covered)
    assert not any((r.g, r.end) in covered for r in merged)
    assert sum(r.ranges for r in merged) == sum(bool(row[-1]) for row in rows)


def test_flags_overlapping_ranges(ranges):
    df, rows = ranges
    covered = {(g, kind, day) for g, kind, _, _, days in rows for day in days}
    groups_with_overlap = {
        g for g, kind, day in covered if kind == "a" and (g, "b", day) in covered
    }
    kind_filters = [col("kind") == kind for kind in "ab"]
    flagged = flag_range_overlap(df, ["g"], "start", "end", kind_filters, "shared")
    assert dict(flagged.collect()) == {
        row[0]: row[0] in groups_with_overlap for row in rows
    }


def test_split_by_month_preserves_day_counts(ranges):
    df, rows = ranges
    months = split_by_month(df, "start", "end").groupBy("month_start").sum("days")
    assert dict(months.collect()) == Counter(
        day.replace(day=1) for row in rows for day in row[-1]
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(149)]
    star = [(1500, n) for n in range(1000, 1100)]
    edges = spark.createDataFrame([*chain, *star, *star, (7000, 7000)], "a int, b int")
    components = connected_components(edges).collect()
    expected_chain = [(n, 0, 150) for n in range(150)]
    expected_star = [(n, 1000, 101) for n in (*range(1000, 1100), 1500)]
    assert sorted(components) == [*expected_chain, *expected_star, (7000, 7000, 1)]


@pytest.mark.parametrize("length", [3, similarity.MAX_SHORT_TEXT_LENGTH, 90])
def test_finds_all_text_pairs_within_max_edit_distance(spark, length):
    rng = random.Random(length)
    base_text = "".join(rng.choices("abé😀", k=length))

    def mutate(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos] + rng.choice(["", "a", "😀"]) + text[pos + rng.randint(0, 1) :]
        )

    texts = {(rng.randrange(2), mutate(mutate(mutate(base_text)))) for _ in range(70)}
    all_pairs = itertools.permutations(texts, 2)
    pairs = ((g, a, b, edit_distance(a, b)) for (g, a), (h, b) in all_pairs if g == h)
    expected = sorted(pair for pair in pairs if pair[-1] <= 2)
    df = spark.createDataFrame(sorted(texts), "g int, t string")
    actual = similarity.find_similar_texts(df, ["g"], "t", texts_per_group=5)
    assert expected and sorted(actual.collect()) == expected


def test_balanced_rates_reproduce_marginal_totals(spark):
    cells = [
        ("a", "x", 10, 30.0),
        ("a", "y", 9, 80.0),
        ("b", "x", 11, 50.0),
        ("b", "y", 10, 70.0),
        ("c", "z", 2, 9.0),
    ]
    df = spark.createDataFrame(cells, "r string, c string, n long, total double")
    fitted = with_balanced_rate(df, "r", "c", "n", "total").collect()
    for level in "abcxyz":
        level_cells = [cell for cell in fitted if level in (cell.r, cell.c)]
        total = sum(cell.total for cell in level_cells)
        assert sum(cell.n * cell.rate for cell in level_cells) == pytest.approx(total)
    rate = {cell.r + cell.c: cell.rate for cell in fitted}
    assert rate["ax"] * rate["by"] == pytest.approx(rate["ay"] * rate["bx"])

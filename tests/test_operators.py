import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from placelink.operators import components, numbering, skew
from placelink.operators.chains import resolve_chain_ends
from placelink.plans.links import identifier_links, link_by_name_sql
from tests import brute_force, made_up
from tests.helpers import executed_plan, rows


def test_join_shared_values_handles_either_side_being_smaller(spark):
    left = [(a, value) for a in range(6) for value in range(a, 3 * a)]
    right = [(b, value) for b in range(6) for value in range(2 * b, 9)]
    pairs = [(a, b) for a in range(7) for b in range(7) if (a + b) % 3]
    dfs = map(
        spark.createDataFrame,
        (pairs, left, right),
        (["a", "b"], ["a", "v"], ["b", "v"]),
    )
    expected = [
        (a, b, v)
        for a, b in pairs
        for v in range(20)
        if (a, v) in left and (b, v) in right
    ]
    assert sorted(rows(skew.join_shared_values(*dfs))) == expected


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    min_values_df = facts_df.groupBy("key").agg(F.min("value").alias("first"))
    counts_df = (
        skew.lookup_join(facts_df, min_values_df, "key")
        .groupBy("key")
        .agg(expr("count_if(value > first) AS n"))
    )
    assert "skew=true" in executed_plan(counts_df.filter("n > 0"))


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = skew.top_n_per_group(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert sorted(rows(top_df)) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "Partial" in executed_plan(top_df).split("Exchange")[-1]


def test_running_totals_handle_sparse_positions(spark):
    rng = random.Random(1)
    positions = sorted(
        {-(2**63), 2**63 - 1, *(rng.randint(-(4**n), 4**n) for n in [*range(30)] * 5)}
    )
    weights = [rng.randrange(5) for _ in positions]
    df = spark.createDataFrame(
        list(zip(positions, weights)), "seq BIGINT, weight BIGINT"
    ).repartition(5)
    max_position = df.agg(numbering.max_abs_position("seq")).first()[0]
    totals_df = numbering.add_running_totals(
        df, "seq", {"n": lit(1), "total": col("weight")}, max_position
    )
    expected = zip(
        positions, weights, range(len(weights)), accumulate(weights, initial=0)
    )
    assert sorted(rows(totals_df)) == list(expected)
    assert "SinglePartition" not in executed_plan(totals_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = numbering.add_row_numbers(
        session.range(500).selectExpr("string(id) AS text"), ["text"]
    )
    assert sorted(rows(numbered_df, "position", "text")) == list(
        enumerate(sorted(map(str, range(500))), 1)
    )


@pytest.mark.parametrize("edges_per_task", [30, 10_000])
def test_connected_components_of_paths_stars_and_cycles(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    rng = random.Random(2)
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *pairwise([2000, 2001, 2002, 2000, 2001]),
        *(tuple(rng.sample(range(3000, 3200), 2)) for _ in range(90)),
    ]
    labels_df = components.connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "a INT, b INT")
    )
    groups = brute_force.group_by_key(rows(labels_df, "component", "node"))
    assert sorted(map(sorted, groups.values())) == sorted(
        map(sorted, brute_force.connected_components(edges))
    )


def test_resolves_chain_ends_and_detects_cycles(spark):
    lengths = (1, 3, 4, 5, 16, 70)
    chains = [
        edge for n in lengths for edge in pairwise(range(1000 * n, 1000 * n + n + 1))
    ]
    cycles = [(1, 2), (2, 1), *pairwise([*range(10, 30), 26])]
    actual = rows(
        resolve_chain_ends(
            spark.createDataFrame(chains + cycles, "node INT, target INT")
        )
    )
    expected = [
        (node, node // 1000 * 1001, node // 1000 - node % 1000, True)
        for node, _ in chains
    ]
    assert sorted(row for row in actual if row[3]) == expected
    assert sorted(row[0] for row in actual if not row[3]) == [
        node for node, _ in cycles
    ]


def _make_tied_entries(seed: int) -> tuple[list, list]:
    """Generate left and right entries from a small name pool, producing many tied scores.

    Some entries have two names.
    """
    rng = random.Random(seed)
    left_names = [
        "Neustadt",
        *(f"Neustadt {c}" for c in "abc"),
        "Neustedt",
        "Altdorf",
        "Altdorfx",
    ]
    right_names = [
        "Neustadt",
        *(f"Neustadt {c}" for c in "cde"),
        "Neustodt",
        "Altdorfy",
        "Altdorfz",
    ]
    return (
        [(str(rng.randrange(45)), rng.choice(left_names)) for _ in range(30)],
        [(rng.randrange(45), rng.choice(right_names)) for _ in range(30)],
    )


def test_default_sql_distributes_hot_key_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [(n, f"name {n}" if n % 50 else "") for n in range(100_000)]
    data_dir = made_up.write_tables(
        tmp_path,
        dnb_meta=[(n, str(n), name) for n, name in names],
        gaz_meta=[(n, n, name) for n, name in names],
    )
    links_df = link_by_name_sql(session, data_dir).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [size for _, size in rows(links_df.groupBy("task").count())]
    assert sum(partition_sizes) == 2000**2 + 98_000
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )

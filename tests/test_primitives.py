"""Test the skew-resistant primitives against naive reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_dataframes_equal, get_physical_plan, values
from tillmarts.primitives.components import with_component
from tillmarts.primitives.lookups import (
    BROADCAST_LIMIT,
    fits_in_broadcast,
    join_lookup,
    join_on,
    split_by_candidate_keys,
)
from tillmarts.primitives.neighbours import (
    EARTH_RADIUS,
    cluster_places,
    find_nearest_neighbours,
)
from tillmarts.primitives.ranking import with_running_sums, with_rank
from tillmarts.primitives.spans import join_prefix_sums
from tillmarts.primitives.spelling import fuzzy_join


def make_skewed_df(session, num_rows=6000):
    """Build a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 1, F.col("id") % 700)
    return session.range(num_rows).select(
        "id", key.cast("bigint").alias("key"), F.pmod(F.hash("id"), 9).alias("value")
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how, nulls_match):
    lookup_rows = [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (9999, "e")]
    lookup = strained.createDataFrame(lookup_rows, "key bigint, name string")
    joined = join_lookup(
        make_skewed_df(strained), lookup, ["key"], how, nulls_match=nulls_match
    )
    assert "Broadcast" not in get_physical_plan(joined)
    assert_dataframes_equal(
        joined, join_on(make_skewed_df(strained), lookup, ["key"], how, nulls_match)
    )


def test_salted_join_distributes_hot_key_across_all_partitions(strained):
    joined = join_lookup(
        make_skewed_df(strained), strained.range(700).toDF("key"), ["key"]
    )
    rows = joined.select("key", F.spark_partition_id().alias("task")).collect()
    partition_counts = Counter(row.task for row in rows if row.key == 0)
    assert len(partition_counts) == 5 and max(partition_counts.values()) < 2 * min(
        partition_counts.values()
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "10000")
    assert fits_in_broadcast(session.range(100))
    assert not fits_in_broadcast(session.range(1000))
    assert not fits_in_broadcast(
        session.range(2).select(F.repeat(F.lit("x"), 6000).alias("text"))
    )
    assert not fits_in_broadcast(
        session.range(2).select(F.sequence(F.lit(0), F.lit(2000)).alias("numbers"))
    )


def test_candidate_split_avoids_shuffle_or_falls_back_to_all_rows(spark, strained):
    def split(session):
        return split_by_candidate_keys(
            make_skewed_df(session),
            session.createDataFrame([(5,), (None,)], "key bigint"),
            ["key"],
        )

    matched, unmatched = split(spark)
    assert set(values(matched, "key")) == {None, 5} and not {None, 5} & set(
        values(unmatched, "key")
    )
    assert_dataframes_equal(matched.union(unmatched), make_skewed_df(spark))
    assert "hashpartitioning" not in get_physical_plan(unmatched)
    assert [df.count() for df in split(strained)] == [6000, 0]


def test_running_sums_accumulate_across_partitions(strained):
    df = make_skewed_df(strained)
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(F.desc("value"), "id")
    expected = df.select(
        "*",
        F.count("*").over(running_window).alias("place"),
        F.sum("value").over(running_window).alias("running"),
        F.count("*").over(group_window).alias("place_total"),
        F.sum("value").over(group_window).alias("running_total"),
    )
    result = with_running_sums(
        df, ["key"], [F.desc("value"), "id"], place=F.lit(1), running=F.col("value")
    )
    assert_dataframes_equal(result, expected)


def test_rank_matches_window_rank_with_many_ties(strained):
    df = make_skewed_df(strained)
    group_window = Window.partitionBy("key")
    rank = F.rank().over(group_window.orderBy(F.desc("value")))
    size = F.count("*").over(group_window)
    assert_dataframes_equal(
        with_rank(df, ["key"], "value", "rank"),
        df.withColumns({"rank": rank, "group_size": size}),
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_connected_components_on_path_star_and_random_graphs(request, session):
    session = request.getfixturevalue(session)
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 600), 300)),
        (900, 900),
    ]
    edges += [(899, leaf) for leaf in range(600, 899)]
    edges += [(rng.randrange(901, 1200), rng.randrange(901, 1200)) for _ in range(200)]
    edges_df = session.createDataFrame(edges, "a bigint, b bigint")
    result = with_component(session.range(1200), "id", edges_df, "component")
    assert dict(values(result, "id", "component")) == reference_components(
        range(1200), edges
    )


def haversine(point1, point2):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(
        2
        * EARTH_RADIUS
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def places():
    """Return coordinates covering a dense cluster, co-located points, the date line, a pole and an isolated point."""
    rng = random.Random(2)
    coordinates = [(rng.gauss(48, 0.03), rng.gauss(11, 0.05)) for _ in range(250)] + [
        (48.01, 11.01)
    ] * 150
    coordinates += [(48.02 + rng.random() * 1e-7, 11.0) for _ in range(30)]
    coordinates += [
        (rng.uniform(-0.1, 0.1), rng.choice([-1, 1]) * rng.uniform(179.95, 180))
        for _ in range(40)
    ]
    coordinates += [
        (rng.uniform(89.95, 90), rng.uniform(-180, 180)) for _ in range(30)
    ] + [(-30.0, 20.0)]
    rng.shuffle(coordinates)
    return dict(enumerate(coordinates))


def make_locations_df(spark, places):
    rows = [(place, *coordinates) for place, coordinates in places.items()]
    return spark.createDataFrame(
        rows, "place bigint, latitude double, longitude double"
    )


def find_neighbours_within(places, radius):
    neighbours = {}
    for place, origin in places.items():
        distances = (
            (haversine(origin, point), candidate)
            for candidate, point in places.items()
            if candidate != place
        )
        neighbours[place] = sorted(pair for pair in distances if pair[0] <= radius)
    return neighbours


@pytest.mark.parametrize("sparse", [3, 64])
def test_nearest_neighbours_are_exact_in_dense_areas(spark, places, sparse):
    expected = [
        (place, rank, metres, neighbour)
        for place, neighbours in find_neighbours_within(places, 10_000).items()
        for rank, (metres, neighbour) in enumerate(neighbours[:5], 1)
    ]
    result = find_nearest_neighbours(
        make_locations_df(spark, places), 10_000, 5, sparse
    )
    assert values(result, "place", "rank", "metres", "neighbour") == expected


@pytest.mark.parametrize("sparse", [3, 64])
def test_clusters_and_neighbour_counts_are_exact_in_dense_areas(spark, places, sparse):
    neighbours = find_neighbours_within(places, 3_000)
    clusters = reference_components(
        places, [(src, dst) for src in places for _, dst in neighbours[src]]
    )
    result = cluster_places(make_locations_df(spark, places), 3_000, sparse)
    expected = [(place, len(neighbours[place]), clusters[place]) for place in places]
    assert values(result, "place", "neighbour_count", "cluster") == expected


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, char in enumerate(source, 1):
        cells = zip(pairwise(costs), target)
        partial_costs = [
            min(above + 1, diagonal + (char != target_char))
            for (diagonal, above), target_char in cells
        ]
        costs = list(
            accumulate(
                partial_costs, lambda left, cost: min(left + 1, cost), initial=row
            )
        )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_max_edit_distance(spark, max_edits):
    rng = random.Random(3)
    names, known_names = (
        {"".join(rng.choices("abéè🍷", k=rng.randint(1, 8))) for _ in range(250)}
        for _ in range(2)
    )
    names, known_names = names | {"ab" * 150 + "x"}, known_names | {
        "b" + "ab" * 149 + "y"
    }
    pairs = ((*pair, edit_distance(*pair)) for pair in product(names, known_names))
    result = fuzzy_join(
        spark.createDataFrame(
            [("shelf", name) for name in names], "key string, name string"
        ),
        spark.createDataFrame(
            list(product(["shelf", "elsewhere"], known_names)),
            "key string, known_name string",
        ),
        ["key"],
        max_edits,
    )
    expected = sorted(pair for pair in pairs if pair[2] <= max_edits)
    assert values(result.distinct(), "name", "known_name", "edit_distance") == expected


def test_prefix_sum_terms_add_up_to_date_range_totals(strained):
    rng = random.Random(4)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(40)]
    daily = [
        (key, day, rng.randint(-5, 9))
        for key in ("a", None)
        for day in rng.sample(days[5:35], 15)
    ]
    spans = [
        (span_id, rng.choice(["a", None, "unsold"]), *sorted(rng.choices(days, k=2)))
        for span_id in range(60)
    ]
    terms = join_prefix_sums(
        strained.createDataFrame(
            spans, "number int, key string, first date, last date"
        ),
        {"only": (F.col("first"), F.col("last"))},
        strained.createDataFrame(daily, "key string, business_date date, units bigint"),
        ["key"],
        ["units"],
    )
    assert values(
        terms.groupBy("number").agg(F.sum("units").alias("units")), "number", "units"
    ) == [
        (
            span_id,
            sum(
                units
                for row_key, day, units in daily
                if row_key == key and start <= day <= end
            ),
        )
        for span_id, key, start, end in spans
    ]

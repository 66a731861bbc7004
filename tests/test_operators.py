"""Tests for generic operators: correctness against brute force and partition balance under skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from random import Random
from statistics import median
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmill.operators import cooccurrence
from starmill.operators.components import find_connected_components
from starmill.operators.cooccurrence import find_associated_pairs
from starmill.operators.cubes import aggregate_cube
from starmill.operators.frames import map_concurrently, create_literal_df
from starmill.operators.history import as_of_join, with_next_start
from starmill.operators.joins import fits_broadcast, lookup_join, sparse_lookup_join
from starmill.operators.membership import bloom_might_contain
from starmill.operators.quantiles import exact_median, build_quantile_scores
from starmill.operators.ranking import number_rows
from starmill.operators.similarity import (
    KEPT_SEGMENTS,
    find_similar_texts,
    generate_candidate_pairs,
)
from starmill.operators.staging import (
    materialize,
    create_temp_folder,
    short_lived_tables,
)
from tests.comparison import collect_rows


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    ("row_key", "table_key"),
    [
        ("if(id % 3 = 0, 7, id)", "id"),
        ("if(id % 3 = 0, NULL, id)", "id"),
        ("id", "if(id % 3 = 0, 7, id)"),
        ("if(id % 3 = 0, NULL, id)", "if(id % 3 = 1, NULL, id)"),
        ("if(id % 100 = 0, 7, id)", "if(id % 100 = 0, 7, if(id % 100 = 1, NULL, id))"),
    ],
)
def test_lookup_join_balances_hot_keys_and_matches_left_join(
    wide_spark, row_key, table_key
):
    df = wide_spark.range(15_000).selectExpr(f"{row_key} AS key", "id AS line")
    lookup_df = wide_spark.range(12_000).selectExpr(
        f"{table_key} AS key", "id AS attribute"
    )
    joined = lookup_join(df, lookup_df, "key")
    baseline = df.join(lookup_df, "key", "left")
    assert joined.columns == baseline.columns
    assert collect_rows(joined) == collect_rows(baseline)
    assert largest_partition_share(joined) < 0.1 < largest_partition_share(baseline)


def test_salting_is_deterministic_on_recomputation(shuffling_spark):
    df = shuffling_spark.range(3000).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "id % 5 AS line"
    )
    lookup_df = shuffling_spark.range(300).selectExpr(
        "if(id % 3 = 0, 9, id) AS key", "id AS attribute"
    )
    spark_env = shuffling_spark._jvm.org.apache.spark.SparkEnv.get()
    actual = Counter()
    # Fetch partitions one at a time, dropping all shuffle output in between to force recomputation.
    for row in lookup_join(df, lookup_df, "key").toLocalIterator():
        actual[tuple(row)] += 1
        if actual.total() % 1000 == 1:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert actual == collect_rows(df.join(lookup_df, "key", "left"))


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize(("copies", "width"), [(3_000_000, 2), (20_000, 1_000)])
def test_highly_compressed_large_table_is_not_broadcast(spark, copies, width):
    table = materialize(
        spark.range(copies).selectExpr("7 AS key", f"repeat('x', {width}) AS text")
    )
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in table.inputFiles())
        < 200_000
    )
    joined = lookup_join(
        spark.range(10).selectExpr("int(id) AS key"), table, "key"
    ).agg(F.count("text"))
    assert joined.collect() == [(copies,)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_most_unmatched_rows_bypass_sparse_lookup_join(shuffling_spark):
    df = shuffling_spark.range(20_000).selectExpr(
        "string(nullif(id % 10000, 5)) AS key", "id"
    )
    lookup_df = materialize(
        shuffling_spark.range(0, 2_000, 4).selectExpr("string(id) key", "-id x")
    )
    assert collect_rows(sparse_lookup_join(df, lookup_df, "key")) == collect_rows(
        df.join(lookup_df, "key", "left")
    )
    assert 1_000 <= df.filter(bloom_might_contain(lookup_df, "key")).count() < 1_300


def test_materialize_writes_to_checkpoint_dir(spark):
    (uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in uri


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temp_table_cleanup_preserves_other_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables() as stage:
        temp_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3


def test_row_numbers_and_running_totals_span_partitions(wide_spark):
    rng = Random(1)
    values = [
        rng.choice([None, 5, 5, rng.randint(-(2**40), 2**40)]) for _ in range(3000)
    ]
    df = create_literal_df(wide_spark, zip(values), "value bigint").repartition(16)
    numbered = number_rows(df, ["value"], "number", {"total": "value"})

    ordered = [None] * values.count(None) + sorted(
        value for value in values if value is not None
    )
    totals = accumulate(value or 0 for value in ordered)
    assert sorted(numbered.collect()) == list(
        zip(range(1, 3001), ordered, totals, strict=True)
    )
    rows_per_file = numbered.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in rows_per_file) < 0.2 * len(values)


def test_with_next_start_matches_lead_window(shuffling_spark):
    rng = Random(2)
    starts = [
        None,
        *(datetime(2020, 1, day, hour) for day in (1, 2, 9) for hour in (0, 12)),
    ]
    versions = [
        (
            rng.choice([None, "hot", "hot", str(i)]),
            rng.choice(starts),
            rng.randrange(300),
        )
        for i in range(4000)
    ]
    df = create_literal_df(
        shuffling_spark, versions, "key string, start timestamp_ntz, cost int"
    )
    next_start = F.lead("start").over(
        Window.partitionBy("key").orderBy("start", "cost")
    )
    assert collect_rows(
        with_next_start(df, F.col("key"), "start", "next")
    ) == collect_rows(df.withColumn("next", next_start.cast("date")))


def test_as_of_join_selects_effective_version(spark):
    first_start = date(2024, 1, 10)
    second_start = date(2024, 1, 20)
    versions = [
        ("a", first_start, 1),
        ("a", second_start, 2),
        ("a", None, 3),
        (None, first_start, 4),
    ]
    expected = {
        ("a", first_start - timedelta(1)): None,
        ("a", first_start): 1,
        ("a", second_start - timedelta(1)): 1,
        ("a", second_start + timedelta(400)): 2,
        ("a", None): None,
        ("b", second_start): None,
        (None, second_start): None,
    }
    events_df = create_literal_df(spark, expected, "key string, day date")
    versions_df = create_literal_df(spark, versions, "key string, day date, cost int")
    joined = as_of_join(events_df, versions_df, "key", "day", "cost")
    assert collect_rows(joined) == Counter(
        (*event, cost) for event, cost in expected.items()
    )


def test_exact_median_within_and_across_buckets(spark):
    rng = Random(3)
    groups = {
        key: [rng.randint(-spread, spread) for _ in range(size)]
        for key, (size, spread) in enumerate(
            (size, spread)
            for size in (1, 2, 3, 4, 100, 501)
            for spread in (2, 10**5, 10**9)
        )
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        create_literal_df(spark, rows, "key int, value bigint"), "key", "value", "m"
    )
    assert dict(medians.collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_tied_values_get_equal_quantile_scores(shuffling_spark):
    values = [1] * 47 + list(range(2, 40)) + [99] * 16
    df = create_literal_df(shuffling_spark, zip(values), "value int")
    scores = build_quantile_scores(
        df, {"up": F.col("value"), "down": -F.col("value")}, levels=5
    )
    for value, asc_score, desc_score in df.withColumns(scores).collect():
        assert asc_score == 1 + 5 * sum(other < value for other in values) // len(
            values
        )
        assert desc_score == 1 + 5 * sum(other > value for other in values) // len(
            values
        )


def test_aggregate_cube_matches_builtin_cube(spark):
    df = spark.range(2000).selectExpr(
        "nullif(id % 3, 0) AS a",
        "nullif(id % 7, 0) AS b",
        "nullif(id div 5, 9) AS buyer",
        "id",
    )
    cube = aggregate_cube(
        df, ["a", "b"], {"total": F.col("id")}, {"buyers": "buyer"}, "level"
    )
    expected = df.cube("a", "b").agg(
        F.grouping_id(), F.sum("id"), F.count_distinct("buyer")
    )
    assert collect_rows(
        cube.select("a", "b", "level", "total", "buyers")
    ) == collect_rows(expected)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    nodes = Random(4).sample(range(-1000, 1000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(5000, 5000), (5001, None), edges[0]]
    roots = find_connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_rows(roots) == Counter(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(3, 256), (3, 4), (1, 7)])
def test_associated_pairs_are_exact_across_basket_sizes(spark, min_baskets, tile_size):
    rng = Random(5)
    sizes = [1, 2, 3] * 30 + [5, 6, 9, 20, 20, 20, 45, 60]
    baskets = [rng.sample(range(60), size) for size in sizes]
    rows = [(str(i), item) for i, basket in enumerate(baskets) for item in basket]
    rows += [rows[0], (None, 1), ("nothing", None)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    support = Counter(item for basket in baskets for item in basket)

    df = create_literal_df(spark, rows, "basket string, item bigint")
    assert collect_rows(find_associated_pairs(df, min_baskets, tile_size)) == Counter(
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_two_huge_baskets_are_counted_without_enumerating_pairs(spark):
    huge_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS basket", "id div 2 AS item"
    )
    small_df = create_literal_df(
        spark, [("small", 5), ("small", 77)], "basket string, item bigint"
    )
    assert collect_rows(find_associated_pairs(huge_df.union(small_df), 3)) == {
        (5, 77, 3, 3, 3, 1.0): 1
    }


def test_large_baskets_do_not_materialize_candidate_pairs(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda rows: staged.append(materialize(rows)) or staged[-1],
    )
    df = spark.range(50_000).selectExpr(
        "id div 500 AS basket", "pmod(hash(id), 7200) AS item"
    )
    num_pairs = find_associated_pairs(df, 3).count()
    assert num_pairs and sum(table.count() for table in staged) < 4 * 50_000 + num_pairs


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous[j] + (source_char != target_char)
            current.append(min(substitution_cost, previous[j + 1] + 1, current[j] + 1))
        previous = current
    return previous[-1]


@pytest.mark.parametrize(
    ("edits", "kept"), [(2, 0), (2, 1), (2, 2), (2, 4), (1, 2), (3, 2)]
)
def test_finds_all_pairs_within_edit_distance(spark, edits, kept):
    rng = Random(6)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"abé🌲"]) + text[pos + rng.randrange(2) :]
            )
        return text

    blocks = defaultdict(set)
    for length in [*range(20), 90]:
        original = "".join(rng.choices("abcdefgé🌲 ", k=length))
        blocks[f"block {length // 2}"] |= {
            original,
            *(add_typos(original) for _ in range(25)),
        }
    expected = Counter(
        (block, frozenset(pair), distance)
        for block, texts in blocks.items()
        for pair in combinations(texts, 2)
        if (distance := edit_distance(*pair)) <= edits
    )

    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    matches = find_similar_texts(
        create_literal_df(spark, rows, "block string, text string"), edits, {2: kept}
    )
    assert (
        Counter((row[0], frozenset(row[1:3]), row[3]) for row in matches.collect())
        == expected
    )


def test_candidate_pairs_are_pruned_and_balanced_for_common_first_name(wide_spark):
    names = wide_spark.range(40_000).selectExpr(
        "'one day' AS block", "concat('alexandra ', left(md5(string(id)), 9)) AS text"
    )
    pairs = generate_candidate_pairs(materialize(names), 2, KEPT_SEGMENTS, 128)
    sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) < 40_000**2 / 200 and max(sizes) < 0.1 * sum(sizes)


def test_hot_signature_is_tiled_without_dropping_pairs(wide_spark):
    rng = Random(7)
    texts = {
        "a long first name " + "".join(rng.choices("abcdef", k=4)) for _ in range(300)
    }
    df = create_literal_df(wide_spark, zip(texts), "text string").withColumn(
        "block", F.lit("one day")
    )
    tiers = {2: 0, 8: 2, 16: 4}
    assert largest_partition_share(generate_candidate_pairs(df, 2, tiers, 4)) < 0.2
    matches = find_similar_texts(df, 2, tiers, 4).collect()
    assert Counter(frozenset(row[1:3]) for row in matches) == Counter(
        frozenset((left, right))
        for left, right in combinations(texts, 2)
        if edit_distance(left[-4:], right[-4:]) <= 2
    )


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor: int) -> None:
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, [0, 2, 3])
    assert sorted(results) == [2, 3]

"""Skew-resistant left joins that handle hot keys on either side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from math import ceil, inf, prod
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import map_concurrently, run_concurrently
from starmill.operators.membership import bloom_might_contain
from starmill.operators.staging import Stage, materialize

# Number of items reported and tracked by the frequent-items sketch that detects hot keys.
# An unreported key accounts for less than 0.1% of the rows and is joined without salting.
_HOT_KEYS_REPORTED = 1_000
_HOT_KEYS_TRACKED = 10_000

# In-memory size of a row's null bitmap and of each field, excluding variable-length data.
_SLOT_BYTES = 8

# Number of narrow rows a task can sort or hash in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

# Per-task limits for a grid join: bytes of each build-side table, and stream-side rows.
_SLICE_BYTES = 40 << 20
_ROWS_PER_CELL = 8 * ROWS_PER_TASK

# A callable that left-joins each (join key, table) pair to a DataFrame.
Lookup = Callable[[DataFrame, Iterable[tuple[str, DataFrame]]], DataFrame]


class KeyProfile(NamedTuple):
    """A DataFrame's row count and hot keys per column."""

    rows: int
    hot: dict[str, list]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    keys_like: DataFrame | None = None,
    even_rows: bool = False,
) -> DataFrame:
    """Left-join ``table`` to ``rows`` on their shared column ``key``.

    ``table`` should be a file scan so that estimating its size is cheap. If it is within the
    session's broadcast threshold, it is broadcast and ``rows`` is not shuffled. Otherwise
    both sides are shuffled, and hot keys on either side, including null, are salted across
    all partitions. Either way, the result is the same as a regular left join.

    Hot keys are detected in one shuffle-free pass over each side's key column. Pass
    ``keys_like`` if another DataFrame has the same keys as ``rows`` and is cheaper to scan, or
    ``even_rows`` if ``rows`` cannot be skewed, for example after aggregating by key.
    """
    return lookup_each(rows, [(key, table)], keys_like, even_rows)


def lookup_each(
    rows: DataFrame,
    tables: Iterable[tuple[str, DataFrame]],
    keys_like: DataFrame | None = None,
    even_rows: bool = False,
) -> DataFrame:
    """Join each table as in ``lookup_join``, detecting all hot keys of ``rows`` in one pass.

    Large tables with different join keys share one shuffle of ``rows`` when that moves less data.
    """
    spark, tables = rows.sparkSession, list(tables)
    broadcast_flags = map_concurrently(
        spark, fits_broadcast, (table for _, table in tables)
    )
    large_tables = [
        entry
        for entry, can_broadcast in zip(tables, broadcast_flags, strict=True)
        if not can_broadcast
    ]
    keys_df = rows if keys_like is None else keys_like
    left_profile, right_hot_keys = run_concurrently(
        spark,
        lambda: key_profile(
            keys_df, [] if even_rows else [key for key, _ in large_tables]
        ),
        lambda: map_concurrently(
            spark,
            lambda entry: find_hot_keys(entry[1], entry[:1])[entry[0]],
            large_tables,
        ),
    )
    is_balanced = all(
        value is None for hot_keys in right_hot_keys for value in hot_keys
    )
    if (
        is_balanced
        and not any(broadcast_flags)
        and (slice_counts := _plan_grid_join(rows, left_profile.rows, tables))
    ):
        return _grid_join(rows, dict(tables), slice_counts, left_profile.hot)
    joined = rows
    for (key, table), can_broadcast in zip(tables, broadcast_flags, strict=True):
        if can_broadcast:
            joined = joined.join(F.broadcast(table), key, "left")
        else:
            joined = _salted_join(
                joined, table, key, left_profile.hot.get(key, []), right_hot_keys.pop(0)
            )
    return joined


class CachedLookup:
    """A ``lookup_each`` that caches lookup tables to avoid reshuffling them for every batch.

    Large tables are partitioned by grid cell once and persisted on executor disks until
    ``release``; Spark recomputes lost partitions. Each batch then shuffles only its own rows
    and the lookup rows matching its hot keys. Tables that can be broadcast, have hot keys of
    their own or together fit in one slice fall back to ``lookup_each``.
    """

    def __init__(self):
        self._tables: list[tuple[str, DataFrame]] = []
        self._sizes: dict[str, int] = {}
        self._grids: dict[
            tuple[str, ...], tuple[dict[str, int], dict[str, DataFrame]]
        ] = {}

    def __call__(
        self, rows: DataFrame, tables: Iterable[tuple[str, DataFrame]]
    ) -> DataFrame:
        tables = list(tables)
        if not self._knows(tables):
            self._measure(rows.sparkSession, tables)
        sizes = {
            key: self._sizes[key]
            for key, table in tables
            if key in self._sizes and _key_types_match(rows, table, key)
        }
        if sum(sizes.values()) <= _SLICE_BYTES:
            return lookup_each(rows, tables)
        row_count, hot_keys = key_profile(rows, list(sizes))
        grids = [_choose_slice_counts(rows.sparkSession, row_count, sizes)]
        if not _is_replication_cheaper(rows, row_count, sizes, grids[0]):
            grids = [
                _choose_slice_counts(rows.sparkSession, row_count, {key: sizes[key]})
                for key in sizes
            ]
        joined = rows
        for slice_counts in grids:
            joined = self._join(joined, *self._grid(slice_counts), hot_keys)
        uncached_tables = [(key, table) for key, table in tables if key not in sizes]
        return lookup_each(joined, uncached_tables, keys_like=rows)

    def release(self) -> None:
        """Unpersist the cached tables. Earlier join results can still be computed."""
        while self._grids:
            _, (_, cached_tables) = self._grids.popitem()
            for table in cached_tables.values():
                table.unpersist()

    def _knows(self, tables: list[tuple[str, DataFrame]]) -> bool:
        return len(tables) == len(self._tables) and all(
            (key, table.columns) == (known_key, known_table.columns)
            and table.sameSemantics(known_table)
            for (key, table), (known_key, known_table) in zip(
                tables, self._tables, strict=True
            )
        )

    def _measure(
        self, spark: SparkSession, tables: list[tuple[str, DataFrame]]
    ) -> None:
        keys = [key for key, _ in tables]

        def estimate_cacheable_bytes(entry: tuple[str, DataFrame]) -> int:
            key, table = entry
            if keys.count(key) > 1 or fits_broadcast(table):
                return 0
            is_balanced = all(
                value is None for value in find_hot_keys(table, [key])[key]
            )
            return _estimate_uncompressed_bytes(table) if is_balanced else 0

        self.release()
        sizes = zip(
            keys, map_concurrently(spark, estimate_cacheable_bytes, tables), strict=True
        )
        self._tables, self._sizes = tables, {key: size for key, size in sizes if size}

    def _grid(
        self, slice_counts: dict[str, int]
    ) -> tuple[dict[str, int], dict[str, DataFrame]]:
        """Get or build the grid for these keys. The first batch to use it sets its slice counts."""
        keys = tuple(slice_counts)
        tables = dict(self._tables)
        if keys not in self._grids:
            cached_tables = {}
            self._grids[keys] = slice_counts, cached_tables
            for key, count in slice_counts.items():
                replicated = _replicate_table_to_cells(
                    tables[key], key, slice_counts, F.array(_slice_index(key, count))
                )
                cached_tables[key] = replicated.persist(StorageLevel.DISK_ONLY)
            # The planner only knows a cached table's partitioning once the cache is materialized.
            map_concurrently(
                tables[keys[0]].sparkSession,
                lambda table: table.count(),
                cached_tables.values(),
            )
        return self._grids[keys]

    def _join(
        self,
        rows: DataFrame,
        slice_counts: dict[str, int],
        kept: dict[str, DataFrame],
        hot_keys: dict[str, list],
    ) -> DataFrame:
        """Join the cached tables, replicating each hot key's matches to the slices that lack them."""
        joined = _partition_rows_by_cell(rows, slice_counts, hot_keys)
        tables = dict(self._tables)
        for key, count in slice_counts.items():
            joined = _join_in_cells(joined, kept[key], key)
            if all(value is None for value in hot_keys[key]):
                continue
            aliases = {
                name: f"_copied_{name}" for name in tables[key].columns if name != key
            }
            matches = (
                tables[key]
                .filter(isin_null_safe(key, hot_keys[key]))
                .withColumnsRenamed(aliases)
            )
            other_slices = F.array_remove(_range_array(count), _slice_index(key, count))
            joined = (
                _join_in_cells(
                    joined,
                    _replicate_table_to_cells(matches, key, slice_counts, other_slices),
                    key,
                )
                .withColumns(
                    {name: F.coalesce(name, alias) for name, alias in aliases.items()}
                )
                .drop(*aliases.values())
            )
        return joined.drop("_cell")


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, stage: Stage = materialize
) -> DataFrame:
    """Run ``lookup_join`` against a materialized table that only a small fraction of rows match.

    Even if the table is too large to broadcast, rows rejected by a Bloom filter on its keys
    skip the shuffle. This requires reading ``rows`` twice.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, "left")
    keys = table.select(F.col(key).cast(rows.schema[key].dataType))
    might_match = bloom_might_contain(keys, key, stage)
    joined = lookup_join(stage(rows.filter(might_match)), table, key)
    return joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table, unpacked in memory, is within ``spark.sql.autoBroadcastJoinThreshold``.

    Millions of equal rows compress into a tiny file, so a table that looks small is measured.
    That stops at the number of rows which could not fit even if all their values were empty.
    """
    if not _would_auto_broadcast(table):
        return False
    threshold = _get_broadcast_threshold(table)
    fixed_bytes = _fixed_row_bytes(table)
    row_sizes = _estimate_row_sizes(table)
    total_bytes = (
        row_sizes.coalesce(1)
        .limit(threshold // fixed_bytes + 1)
        .selectExpr("sum(size)")
        .collect()[0][0]
    )
    return (total_bytes or 0) <= threshold


def prevent_oversized_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would broadcast an oversized table. Assumes no hot keys."""
    return (
        table.hint("merge")
        if _would_auto_broadcast(table) and not fits_broadcast(table)
        else table
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the number of tasks needed to use all cores and stay within ``rows_per_task``."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / rows_per_task))


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], min_count: int = 0
) -> dict[str, list]:
    """Return each column's keys, including null, that would fill a quarter of an average partition.

    A key with fewer rows than there are partitions is never hot: replicating its matches to every
    partition would cost more than the join itself. Keys under ``min_count`` rows are also excluded.
    """
    return key_profile(rows, columns, min_count).hot


def key_profile(
    rows: DataFrame, columns: Sequence[str], min_count: int = 0, always_hot: float = inf
) -> KeyProfile:
    """Return the row count and hot keys, including keys with at least ``always_hot`` rows."""
    columns = list(dict.fromkeys(columns))
    if not columns:
        return KeyProfile(0, {})
    sketch_sizes = F.lit(_HOT_KEYS_REPORTED), F.lit(_HOT_KEYS_TRACKED)
    sketches = (
        F.call_function("approx_top_k", F.col(name), *sketch_sizes) for name in columns
    )
    row_count, *frequent_items = rows.agg(F.count("*"), *sketches).first()
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    threshold = min(
        max(row_count / num_partitions / 4, num_partitions, min_count), always_hot
    )
    hot_keys = {
        name: [entry["item"] for entry in entries if entry["count"] >= threshold]
        for name, entries in zip(columns, frequent_items, strict=True)
    }
    return KeyProfile(row_count, hot_keys)


def isin_null_safe(key: str, values: list) -> Column:
    """Test whether the column is in ``values``, which may include null. Never evaluates to null."""
    is_in_values = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.col(key).isNull(), None in values).otherwise(is_in_values)


def deterministic_salt(columns: Sequence[str], num_salts: int) -> Column:
    """Return a salt in ``[0, num_salts)`` that is stable across task retries.

    Hashing the values spreads distinct rows; hashing the input partition ID spreads duplicates.
    """
    return F.pmod(F.xxhash64(*columns, F.spark_partition_id()), F.lit(num_salts)).cast(
        "int"
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _fixed_row_bytes(table: DataFrame) -> int:
    return _SLOT_BYTES * (len(table.columns) + 1)


def _estimate_row_sizes(table: DataFrame) -> DataFrame:
    length_exprs = [
        f"nvl(octet_length(string(`{name}`)), 0)"
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return table.selectExpr(
        f"{' + '.join([f'{_fixed_row_bytes(table)}L', *length_exprs])} AS size"
    )


def _would_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's planner, which uses compressed file sizes, would broadcast the table."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(table)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    left_hot_keys: list,
    right_hot_keys: list,
) -> DataFrame:
    """Left-join by salting each hot key's rows and replicating its matches for every salt."""
    num_salts = get_shuffle_partitions(rows.sparkSession)
    table = table.filter(F.col(key).isNotNull())
    right_hot_keys = [value for value in right_hot_keys if value is not None]
    if _would_auto_broadcast(table):
        table = table.hint("merge")
    left, right, join_keys = rows, table, [key]
    if left_hot_keys:
        is_hot = isin_null_safe(key, left_hot_keys)
        left = left.withColumn(
            "_row_salt", _salt_where(is_hot, rows.columns, num_salts)
        )
        right = right.withColumn("_row_salt", _explode_salts_where(is_hot, num_salts))
        join_keys.append("_row_salt")
    if not right_hot_keys:
        return left.join(right, join_keys, "left").drop("_row_salt")

    is_hot = isin_null_safe(key, right_hot_keys)
    left = left.withColumn("_table_salt", _explode_salts_where(is_hot, num_salts))
    right = right.withColumns(
        {
            "_table_salt": _salt_where(is_hot, table.columns, num_salts),
            "_found": F.lit(True),
        }
    )
    # A key that is hot on the right always has matches, so drop replicas whose salt matched nothing.
    return (
        left.join(right, [*join_keys, "_table_salt"], "left")
        .filter(F.col("_found").isNotNull() | ~is_hot)
        .drop("_row_salt", "_table_salt", "_found")
    )


def _plan_grid_join(
    rows: DataFrame, row_count: int, tables: Sequence[tuple[str, DataFrame]]
) -> dict[str, int] | None:
    """Return slice counts per key, or None if a grid join is inapplicable or would move more data."""
    spark = rows.sparkSession
    keys = [key for key, _ in tables]
    types_match = all(_key_types_match(rows, table, key) for key, table in tables)
    if not (row_count and types_match and len(set(keys)) == len(keys) > 1):
        return None
    estimated_bytes = map_concurrently(
        spark, _estimate_uncompressed_bytes, dict(tables).values()
    )
    sizes = dict(zip(keys, estimated_bytes, strict=True))
    slice_counts = _choose_slice_counts(spark, row_count, sizes)
    return (
        slice_counts
        if _is_replication_cheaper(rows, row_count, sizes, slice_counts)
        else None
    )


def _key_types_match(rows: DataFrame, table: DataFrame, key: str) -> bool:
    return dict(rows.dtypes).get(key) == dict(table.dtypes)[key]


def _estimate_uncompressed_bytes(table: DataFrame) -> int:
    return _estimate_row_sizes(table).agg(F.sum("size")).first()[0] or 0


def _choose_slice_counts(
    spark: SparkSession, row_count: int, sizes: dict[str, int]
) -> dict[str, int]:
    slice_counts = {key: size // _SLICE_BYTES + 1 for key, size in sizes.items()}
    largest_table_key = max(sizes, key=sizes.get)
    cells_per_slice = prod(slice_counts.values()) // slice_counts[largest_table_key]
    num_tasks = tasks_for(spark, row_count, _ROWS_PER_CELL)
    slice_counts[largest_table_key] = max(
        slice_counts[largest_table_key], ceil(num_tasks / cells_per_slice)
    )
    return slice_counts


def _is_replication_cheaper(
    rows: DataFrame, row_count: int, sizes: dict[str, int], slice_counts: dict[str, int]
) -> bool:
    replicated_bytes = sum(
        size * (prod(slice_counts.values()) // slice_counts[key] - 1)
        for key, size in sizes.items()
    )
    return replicated_bytes < (len(sizes) - 1) * row_count * _fixed_row_bytes(rows)


def _grid_join(
    rows: DataFrame,
    tables: dict[str, DataFrame],
    slice_counts: dict[str, int],
    hot_keys: dict[str, list],
) -> DataFrame:
    """Hash-partition each table into slices and join each slice combination (cell) in one task.

    Each row is routed to the cell covering all its join keys, so it is shuffled once and never
    sorted. A hot key's rows are salted across the slices and its matches are replicated to each.
    """
    joined = _partition_rows_by_cell(rows, slice_counts, hot_keys)
    for key, count in slice_counts.items():
        hashed_slice = F.array(_slice_index(key, count))
        target_slices = F.when(
            isin_null_safe(key, hot_keys[key]), _range_array(count)
        ).otherwise(hashed_slice)
        joined = _join_in_cells(
            joined,
            _replicate_table_to_cells(tables[key], key, slice_counts, target_slices),
            key,
        )
    return joined.drop("_cell")


def _partition_rows_by_cell(
    rows: DataFrame, slice_counts: dict[str, int], hot_keys: dict[str, list]
) -> DataFrame:
    cell_id = F.lit(0)
    for key, count in slice_counts.items():
        salted_slice = F.when(
            isin_null_safe(key, hot_keys[key]), deterministic_salt(rows.columns, count)
        )
        cell_id += _stride(slice_counts, key) * salted_slice.otherwise(
            _slice_index(key, count)
        )
    return rows.select(cell_id.alias("_cell"), "*").repartitionById(
        prod(slice_counts.values()), "_cell"
    )


def _replicate_table_to_cells(
    table: DataFrame, key: str, slice_counts: dict[str, int], target_slices: Column
) -> DataFrame:
    """Replicate each row to every cell of the slices in the ``target_slices`` array."""
    num_cells = prod(slice_counts.values())
    stride = _stride(slice_counts, key)
    return (
        table.filter(F.col(key).isNotNull())
        .withColumn("_slice", F.explode(target_slices))
        .withColumn("_before", F.explode(_range_array(stride)))
        .withColumn(
            "_after", F.explode(_range_array(num_cells, stride * slice_counts[key]))
        )
        .withColumn(
            "_cell", F.col("_before") + stride * F.col("_slice") + F.col("_after")
        )
        .drop("_slice", "_before", "_after")
        .repartitionById(num_cells, "_cell")
    )


def _join_in_cells(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return rows.join(table.hint("shuffle_hash"), [key, "_cell"], "left")


def _slice_index(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _stride(slice_counts: dict[str, int], key: str) -> int:
    return prod(list(slice_counts.values())[: list(slice_counts).index(key)])


def _range_array(stop: int, step: int = 1) -> Column:
    return F.sequence(F.lit(0), F.lit(stop - 1), F.lit(step))


def _salt_where(condition: Column, columns: Sequence[str], num_salts: int) -> Column:
    return F.when(condition, deterministic_salt(columns, num_salts)).otherwise(0)


def _explode_salts_where(condition: Column, num_salts: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.when(condition, num_salts - 1).otherwise(0))
    )

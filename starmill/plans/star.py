"""Star schema query interface for reports and analyses.

An analysis requests only the columns it needs from a ``Star``, so the same code runs
against the published gold tables or directly against the silver layer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import repeat_rows, run_concurrently
from starmill.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_each,
    sparse_lookup_join,
)
from starmill.operators.membership import bloom_might_contain
from starmill.operators.staging import materialize
from starmill.plans.gold import (
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    Dimension,
    fact_lines,
    join_dimensions,
)
from starmill.schemas import GOLD, Layer

# Takes fact rows and a column name, and aggregates by that column and optionally others.
Summary = Callable[[DataFrame, str], DataFrame]

# Like Summary, but the second argument holds the order lines before any other dimension join
# or fan-out. They are sufficient for detecting hot keys and cheaper to scan.
KeyedSummary = Callable[[DataFrame, DataFrame, str], DataFrame]

# Maximum number of order line copies that one row of the duplicate key counts can represent.
_COPIES_PER_ROW = 1_000


class Star(ABC):
    """Interface to the customer, product and sales tables with consistent surrogate keys."""

    def customers(self, *columns: str) -> DataFrame:
        """Return the customer dimension, optionally selecting only the given columns."""
        return self._dimension(CUSTOMERS, columns or CUSTOMERS.columns)

    def products(self, *columns: str) -> DataFrame:
        """Return the product dimension, optionally selecting only the given columns."""
        return self._dimension(PRODUCTS, columns or PRODUCTS.columns)

    def sales(self, *columns: str, reread: bool = False) -> DataFrame:
        """Return the sales fact table, or the given fact and dimension columns at fact grain.

        Set ``reread`` if the result will be read multiple times, to avoid repeating shuffles.
        """
        columns = columns or tuple(GOLD["fact_sales"])
        df, lookups = self._sales_with(columns)
        df = df.select(*columns)
        return (
            materialize(df) if reread and not all(map(fits_broadcast, lookups)) else df
        )

    def per_customer(
        self, attributes: Sequence[str], columns: Sequence[str], agg_fn: Summary
    ) -> DataFrame:
        """Aggregate fact ``columns`` by customer, then join the customer ``attributes``.

        Map-side aggregation reduces the lines before any shuffle, even for skewed customers.
        Unmatched lines are returned as one or more groups with null attributes.
        """
        return self._summarized(CUSTOMERS, attributes, columns, agg_fn)

    def per_product(
        self, attributes: Sequence[str], columns: Sequence[str], agg_fn: Summary
    ) -> DataFrame:
        """Aggregate like ``per_customer``, but by product."""
        return self._summarized(PRODUCTS, attributes, columns, agg_fn)

    def per_product_key(
        self, attributes: Sequence[str], columns: Sequence[str], agg_fn: KeyedSummary
    ) -> DataFrame:
        """Aggregate like ``per_product``, with ``product_key`` and unmatched lines in one group."""
        aggregated = self._summarized_by_key(columns, agg_fn)
        products = self.products(PRODUCTS.key, *attributes)
        return lookup_join(aggregated, products, PRODUCTS.key, even_rows=True)

    @abstractmethod
    def lines(self, *columns: str) -> DataFrame:
        """Select non-key fact columns without a join.

        The result may differ from the fact table only in how often each row is duplicated.
        """

    @abstractmethod
    def orphans(self) -> tuple[DataFrame, int]:
        """Return the materialized fact rows with an unmatched key, and the total fact row count."""

    @abstractmethod
    def _dimension(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        """Select exactly the given columns from a dimension."""

    @abstractmethod
    def _sales_with(self, columns: Sequence[str]) -> tuple[DataFrame, list[DataFrame]]:
        """Return fact rows with at least the given columns, and the joined lookup tables."""

    @abstractmethod
    def _summarized(
        self,
        dimension: Dimension,
        attributes: Sequence[str],
        columns: Sequence[str],
        agg_fn: Summary,
    ) -> DataFrame:
        """Aggregate fact columns per dimension row and join that row's attributes."""

    @abstractmethod
    def _summarized_by_key(
        self, columns: Sequence[str], agg_fn: KeyedSummary
    ) -> DataFrame:
        """Aggregate fact columns by ``product_key``, including the null key."""


class StoredStar(Star):
    """Star schema backed by stored gold tables."""

    def __init__(self, gold: Layer):
        self._gold = gold

    def lines(self, *columns):
        return self._gold("fact_sales").select(*columns)

    def orphans(self):
        fact = flagged = self.sales()

        def find_orphan_keys(dimension: Dimension) -> DataFrame:
            dimension_keys = self._dimension(dimension, [dimension.key])
            missing_keys = _find_missing_keys(fact, dimension_keys, dimension.key)
            return materialize(
                missing_keys.withColumn(f"{dimension.link}_dangles", F.lit(True))
            )

        row_count, *orphan_key_dfs = run_concurrently(
            fact.sparkSession,
            fact.count,
            *(partial(find_orphan_keys, dim) for dim in DIMENSIONS),
        )
        is_orphan = _has_null_key()
        for dimension, orphan_keys in zip(DIMENSIONS, orphan_key_dfs, strict=True):
            if not orphan_keys.isEmpty():
                flagged = sparse_lookup_join(flagged, orphan_keys, dimension.key)
                is_orphan |= F.col(f"{dimension.link}_dangles")
        return materialize(flagged.filter(is_orphan).select(*fact.columns)), row_count

    def _dimension(self, dimension, columns):
        return self._gold(dimension.table).select(*columns)

    def _sales_with(self, columns):
        lookups = {
            dimension.key: self._keyed(dimension, columns)
            for dimension in DIMENSIONS
            if set(columns) & set(dimension.columns) - {dimension.key}
        }
        fact = self._gold("fact_sales")
        sales = fact.select(
            *(name for name in fact.columns if name in (*columns, *lookups))
        )
        return lookup_each(sales, lookups.items()), list(lookups.values())

    def _summarized(self, dimension, attributes, columns, agg_fn):
        aggregated = agg_fn(self.sales(dimension.key, *columns), dimension.key)
        if list(attributes) == [dimension.key]:
            return aggregated
        enriched = lookup_join(
            aggregated,
            self._keyed(dimension, attributes),
            dimension.key,
            even_rows=True,
        )
        return enriched if dimension.key in attributes else enriched.drop(dimension.key)

    def _summarized_by_key(self, columns, agg_fn):
        sales = self.sales(PRODUCTS.key, *columns)
        return agg_fn(sales, sales, PRODUCTS.key)

    def _keyed(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        selected_cols = [
            name for name in dimension.columns if name in (dimension.key, *columns)
        ]
        return self._dimension(dimension, selected_cols)


class DerivedStar(Star):
    """Star schema derived from a silver layer, computing only what the requested columns need.

    A single join between the order lines and each dimension also supplies its attributes.
    A dimension is sorted and assigned surrogate keys only if they are requested, and only once.
    """

    def __init__(self, spark: SparkSession, silver: Layer):
        self._spark = spark
        self._silver = silver
        self._numbered: dict[Dimension, DataFrame] = {}

    def lines(self, *columns):
        return fact_lines(self._silver("crm_sales_details")).select(*columns)

    def orphans(self):
        # Keys come from the dimensions, so only null keys are unmatched. All other rows reduce
        # to a count map-side, so one scan of the fact yields both the orphans and the row count.
        orphan = F.when(_has_null_key(), F.struct("*")).alias("orphan")
        counts = materialize(self.sales().select(orphan).groupBy("orphan").count())
        row_count = counts.agg(F.sum("count")).first()[0] or 0
        return (
            repeat_rows(counts.dropna(subset="orphan"), F.col("count")).select(
                "orphan.*"
            ),
            row_count,
        )

    def _dimension(self, dimension, columns):
        if dimension not in self._numbered:
            if dimension.key not in columns:
                return dimension.rows(self._silver).select(*columns)
            self._numbered[dimension] = dimension.build(self._silver)
        return self._numbered[dimension].select(*columns)

    def _sales_with(self, columns):
        lines, lookups = self._join_inputs(columns)
        return _join_with_fanout(lines, lookups), list(lookups.values())

    def _summarized(self, dimension, attributes, columns, agg_fn):
        lines, lookups = self._join_inputs([*attributes, *columns])
        dimension_df = lookups.pop(dimension)
        aggregated = agg_fn(_join_with_fanout(lines, lookups), dimension.link)
        return lookup_join(
            aggregated, dimension_df, dimension.link, even_rows=True
        ).drop(dimension.link)

    def _summarized_by_key(self, columns, agg_fn):
        key, join_key = PRODUCTS.key, PRODUCTS.link
        lines, lookups = self._join_inputs([key, *columns])
        products = lookups.pop(PRODUCTS)

        def aggregate_by(group_col: str, df: DataFrame) -> DataFrame:
            return agg_fn(_join_with_fanout(df, lookups), df, group_col)

        if fits_broadcast(products):
            return aggregate_by(
                key, lines.join(F.broadcast(products), join_key, "left")
            )
        # Aggregate by product number to avoid shuffling the lines for the join. Then re-aggregate
        # only the lines with unmatched product numbers, which belong in a single group.
        aggregated = materialize(
            lookup_join(
                aggregate_by(join_key, lines), products, join_key, even_rows=True
            )
        )
        may_be_unmatched = bloom_might_contain(
            aggregated.filter(F.isnull(key)), join_key
        ) | F.isnull(join_key)
        unmatched = lookup_join(
            materialize(lines.filter(may_be_unmatched)), products, join_key
        ).filter(F.isnull(key))
        return (
            aggregated.dropna(subset=key)
            .drop(join_key)
            .unionByName(aggregate_by(key, unmatched))
        )

    def _join_inputs(
        self, columns: Sequence[str]
    ) -> tuple[DataFrame, dict[Dimension, DataFrame]]:
        lines, *lookups = run_concurrently(
            self._spark,
            lambda: fact_lines(self._silver("crm_sales_details")),
            *(partial(self._linkable, dimension, columns) for dimension in DIMENSIONS),
        )
        unused_cols = (name for name in GOLD["fact_sales"] if name not in columns)
        return lines.drop(*unused_cols), dict(zip(DIMENSIONS, lookups, strict=True))

    def _linkable(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        """Return a lookup table with the requested columns that belong to this dimension.

        The table is materialized so that its size is known when the join is planned.
        """
        selected_cols = [name for name in dimension.columns if name in columns]
        dimension_df = self._dimension(
            dimension, sorted({dimension.natural_key, *selected_cols})
        )
        lookup_df = dimension.linkable(dimension_df, *selected_cols)
        if not selected_cols:
            return materialize(_count_duplicate_keys(lookup_df, dimension))
        return lookup_df if dimension in self._numbered else materialize(lookup_df)


def _find_missing_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in ``df`` that are missing from ``lookup_df``.

    Avoids an anti-join, which Spark would run before deduplicating the keys.
    """
    return (
        df.select(key, F.lit(False).alias("is_listed"))
        .union(lookup_df.select(key, F.lit(True)))
        .groupBy(key)
        .agg(F.max("is_listed").alias("is_listed"))
        .filter(F.col(key).isNotNull() & ~F.col("is_listed"))
        .select(key)
    )


def _has_null_key() -> Column:
    return F.isnull(CUSTOMERS.key) | F.isnull(PRODUCTS.key)


def _count_duplicate_keys(lookup_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return duplicate natural keys and their counts, in chunks of up to ``_COPIES_PER_ROW``.

    Duplicate keys fan out order lines even when no dimension column is selected. They are
    rare, so this table can be broadcast even when the full dimension is far too large.
    """
    counts = (
        lookup_df.dropna().groupBy(dimension.link).count().filter(F.col("count") > 1)
    )
    remaining = F.explode(F.sequence("count", F.lit(1), F.lit(-_COPIES_PER_ROW)))
    return counts.withColumn("remaining", remaining).select(
        dimension.link,
        F.least("remaining", F.lit(_COPIES_PER_ROW)).alias(_copies(dimension)),
    )


def _join_with_fanout(
    lines: DataFrame, lookups: dict[Dimension, DataFrame]
) -> DataFrame:
    joined = join_dimensions(lines, lookups)
    for count_col in set(map(_copies, lookups)) & set(joined.columns):
        joined = joined.withColumn(
            count_col, F.explode_outer(F.sequence(F.lit(1), count_col))
        )
        joined = joined.drop(count_col)
    return joined


def _copies(dimension: Dimension) -> str:
    return f"{dimension.link}_copies"

"""Column profiling for raw tables and null-rate drift detection for deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df, union_all
from starmill.schemas import BRONZE, Layer
from starmill.sources.delivery import feed_rows, rejected_lines

# Assign each raw column an integer ID to keep table and column names out of the shuffle.
_COLUMNS = [
    (column_id, *column)
    for column_id, column in enumerate(
        (table, name, data_type)
        for table, columns in BRONZE.items()
        for name, data_type in columns.items()
    )
]


def profile_columns(bronze: Layer) -> DataFrame:
    """Compute null, exact distinct, blank and padded counts and max length per raw column.

    Each table is scanned once and aggregated to counts by column and value, so string
    checks run once per distinct value rather than once per row.
    """
    unpivoted = union_all(
        bronze(table).select(_unpivot_columns(table)) for table in BRONZE
    )
    value_counts = unpivoted.groupBy("column_id", "text", "number").count()
    text, row_count = F.col("text"), F.col("count")
    is_null = text.isNull() & F.col("number").isNull()
    is_blank = F.trim(text) == ""
    stats = value_counts.groupBy("column_id").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.sum(F.when(is_blank, row_count)).alias("blank_count"),
        F.sum(F.when(~is_blank & (F.trim(text) != text), row_count)).alias(
            "padded_count"
        ),
        F.max(F.length(text)).alias("max_length"),
    )
    schema = "column_id int, table_name string, column_name string, data_type string"
    is_string = F.col("data_type") == "string"
    common_metrics = ("row_count", "null_count", "distinct_count")
    string_metrics = ("blank_count", "padded_count")
    return (
        create_literal_df(unpivoted.sparkSession, _COLUMNS, schema)
        .join(stats, "column_id", "left")
        .select(
            "table_name",
            "column_name",
            *(F.zeroifnull(name).alias(name) for name in common_metrics),
            *(
                F.when(is_string, F.zeroifnull(name)).alias(name)
                for name in string_metrics
            ),
            "max_length",
        )
    )


def compute_null_drift(
    baseline: Layer, lines: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each raw column's null rate in a delivery with the baseline to detect bad exports.

    Empty fields are allowed, so a column that a source stops populating still passes validation.
    ``has_drifted`` is true where the two rates differ by more than ``tolerance``, and for all
    columns of a feed whose ``delivered_rows`` is zero or less than ``rejected_lines``.
    """
    baseline_rate = F.col("stored_null_share")
    delivered_rate = F.col("delivered_null_share")
    rejected_counts = (
        rejected_lines(lines).groupBy(F.col("feed").alias("table_name")).count()
    )
    has_too_few_rows = F.col("delivered_rows") < F.greatest("count", F.lit(1))
    return (
        _compute_null_rates(baseline, "stored")
        .join(
            _compute_null_rates(partial(feed_rows, lines), "delivered"),
            ["table_name", "column_name"],
        )
        .join(rejected_counts, "table_name", "left")
        .select(
            "table_name",
            "column_name",
            baseline_rate,
            delivered_rate,
            (
                has_too_few_rows
                | F.coalesce(
                    F.abs(delivered_rate - baseline_rate) > tolerance, F.lit(False)
                )
            ).alias("has_drifted"),
            "delivered_rows",
            F.zeroifnull("count").alias("rejected_lines"),
        )
    )


def _compute_null_rates(layer: Layer, prefix: str) -> DataFrame:
    def compute_table_null_rates(table: str) -> DataFrame:
        null_rates = (
            F.avg(F.isnull(name).cast("int")).alias(name) for name in BRONZE[table]
        )
        id_cols = [
            F.lit(table).alias("table_name"),
            F.count("*").alias(f"{prefix}_rows"),
        ]
        stats = layer(table).agg(*id_cols, *null_rates)
        return stats.unpivot(
            stats.columns[:2], None, "column_name", f"{prefix}_null_share"
        )

    return union_all(map(compute_table_null_rates, BRONZE))


def _unpivot_columns(table: str) -> Column:
    """Build a ``stack`` expression that emits one (column_id, text, number) row per cell."""
    stack_rows = [
        (F.lit(column_id), *_cast_to_text_or_number(F.col(name), data_type))
        for column_id, column_table, name, data_type in _COLUMNS
        if column_table == table
    ]
    stack_args = (expr for row in stack_rows for expr in row)
    return F.stack(F.lit(len(stack_rows)), *stack_args).alias(
        "column_id", "text", "number"
    )


def _cast_to_text_or_number(value: Column, data_type: str) -> tuple[Column, Column]:
    if data_type == "string":
        return value, F.lit(None).cast("bigint")
    if data_type == "date":
        value = F.unix_date(value)
    elif data_type == "timestamp_ntz":
        value = F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01").cast(data_type), value
        )
    return F.lit(None).cast("string"), value.cast("bigint")

"""Helpers for measuring the shuffle volume of a query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def generate_synthetic_star(
    spark: SparkSession, num_lines: int = 60_000
) -> tuple[DataFrame, ...]:
    """Generate synthetic cleaned sales (two lines per order), customers and products."""
    sales_df = spark.range(0, num_lines, numPartitions=2).selectExpr(
        "format_string('SO%09d', id div 2) AS sls_ord_num",
        "format_string('PR-%07d', pmod(hash(id, 1), 500)) AS sls_prd_key",
        "pmod(xxhash64(id div 2), 5000) AS sls_cust_id",
        "DATE '2024-01-01' + int(id div 1000) AS sls_order_dt",
        "sls_order_dt + pmod(hash(id div 2, 2), 10) AS sls_ship_dt",
        "sls_order_dt + pmod(hash(id div 2, 3), 30) AS sls_due_dt",
        "1 + pmod(hash(id, 4), 5) AS sls_quantity",
        "1 + pmod(xxhash64(id, 5), 3000) AS sls_price",
        "sls_quantity * sls_price AS sls_sales",
    )
    customers_df = spark.range(5000).selectExpr(
        "id + 1 AS customer_key", "id AS customer_id"
    )
    products_df = spark.range(500).selectExpr(
        "id + 1 AS product_key",
        "format_string('PR-%07d', id) AS product_number",
        *(f"'any' AS {name}" for name in ("product_name", "category", "subcategory")),
        "1 AS cost",
    )
    return sales_df, customers_df, products_df


def measure_max_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the bytes written by its largest shuffle."""

    def get_max_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                node_bytes,
                *(
                    get_max_shuffle_bytes(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    max_bytes = get_max_shuffle_bytes(query_execution.executedPlan())
    assert max_bytes, "The plan shuffles nothing."
    return max_bytes


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return total shuffle records written, excluding cached plans."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    return sum_shuffle_records(query_execution.executedPlan())


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    """Return the IDs of all persisted RDDs in the Spark application."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())

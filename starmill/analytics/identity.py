"""Identity resolution for customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import sum_or_zero
from starmill.functions.text import full_name
from starmill.operators.components import find_connected_components
from starmill.operators.joins import lookup_join
from starmill.operators.similarity import find_similar_texts
from starmill.operators.staging import materialize
from starmill.plans.silver import UNKNOWN
from starmill.plans.star import Star


def find_duplicate_candidates(star: Star, max_distance: int = 2) -> DataFrame:
    """Find account pairs by fuzzy name matching, blocking on birthdate and country.

    Lowercased names match if their edit distance is at most ``max_distance``. Each distinct
    name in a block is compared once, regardless of how many accounts share it.
    """
    accounts = materialize(
        star.customers("customer_id", "first_name", "last_name", "birthdate", "country")
        .filter(F.col("birthdate").isNotNull() & (F.col("country") != UNKNOWN))
        .filter((F.col("first_name") != "") & (F.col("last_name") != ""))
        .select(
            "customer_id",
            F.concat_ws(" ", F.unix_date("birthdate").cast("string"), "country").alias(
                "block"
            ),
            F.lower(full_name("first_name", "last_name")).alias("text"),
        )
    )
    is_shared = F.min("customer_id") < F.max("customer_id")
    distinct_names = materialize(
        accounts.groupBy("block", "text").agg(is_shared.alias("is_shared"))
    )
    fuzzy_matches = find_similar_texts(distinct_names.drop("is_shared"), max_distance)
    exact_matches = distinct_names.filter("is_shared").select(
        "block", "text", "text", F.lit(0)
    )
    pairs = materialize(fuzzy_matches.union(exact_matches))

    for side in "ab":
        join_key = _name_join_key(f"text_{side}")
        account_lookup = accounts.select(
            _name_join_key("text"), F.col("customer_id").alias(f"id_{side}")
        )
        pairs = lookup_join(
            pairs.select("*", join_key), account_lookup, "spelling"
        ).drop("spelling")
    return (
        pairs.filter(F.col("id_a") != F.col("id_b"))
        .select(
            F.least("id_a", "id_b").alias("customer_id_a"),
            F.greatest("id_a", "id_b").alias("customer_id_b"),
            F.col("distance").alias("name_distance"),
        )
        .distinct()
    )


def build_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids that share a customer number in any record, directly or transitively.

    Each id is linked to the smallest id for each of its customer numbers, so the edge count
    grows linearly rather than quadratically. ``group_id`` is the smallest id in the group.
    """
    records = raw_customers.filter(F.col("cst_id").isNotNull())
    components = find_connected_components(
        _build_customer_number_edges(records), "cst_id", "first_id"
    )
    members = components.toDF("cst_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_ids = lookup_join(members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("cst_id", F.col("group_id"))
    )
    return (
        records.select("cst_id")
        .distinct()
        .join(linked_ids, "cst_id", "left")
        .select(
            "cst_id",
            F.coalesce("group_id", "cst_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def resolve_master_ids(raw_customers: DataFrame, star: Star) -> DataFrame:
    """Map each ``customer_id`` to its ``master_id``, the smallest id for the same person.

    Accounts resolve to the same person if they are transitively connected by shared customer
    numbers or fuzzy name matches.
    """
    edges = _build_customer_number_edges(raw_customers).union(
        find_duplicate_candidates(star).drop("name_distance")
    )
    components = find_connected_components(edges, "cst_id", "first_id").toDF(
        "customer_id", "root"
    )
    return (
        star.customers("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("master_id"))
    )


def build_master_records(
    master_ids: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build one record per stored master id, with the latest known attributes and sales totals.

    Cleaned order lines are aggregated per account without joining the customer dimension,
    so accounts with multiple dimension rows are not double-counted.
    """
    attributes = ["first_name", "last_name", "country", "gender", "birthdate"]
    newest_first = F.struct(
        F.isnull("create_date"), -F.unix_date("create_date"), "customer_key"
    )

    def latest_known_value(name: str) -> Column:
        is_known = ~F.col(name).cast("string").isin("", UNKNOWN)
        return F.min_by(name, F.when(is_known, newest_first)).alias(name)

    master_attributes = (
        lookup_join(customers, master_ids, "customer_id")
        .groupBy("master_id")
        .agg(*map(latest_known_value, attributes))
    )
    account_sales = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count("*").alias("line_count"), F.sum("sls_sales").alias("total_sales")
    )
    measures = ["line_count", "total_sales"]
    sum_exprs = (sum_or_zero(name).alias(name) for name in measures)
    return (
        master_ids.join(account_sales, "customer_id", "left")
        .groupBy("master_id")
        .agg(F.count("*").alias("account_count"), *sum_exprs)
        .join(master_attributes, "master_id")
        .select("master_id", "account_count", *attributes, *measures)
    )


def _build_customer_number_edges(raw_customers: DataFrame) -> DataFrame:
    """Link each ``cst_id`` to the smallest id (``first_id``) of every customer number it shares."""
    customer_numbers = raw_customers.select(
        "cst_id", F.upper(F.trim("cst_key")).alias("number")
    ).filter(F.col("cst_id").isNotNull() & (F.col("number") != ""))
    shared_numbers = materialize(
        customer_numbers.groupBy("number")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    return lookup_join(customer_numbers, shared_numbers, "number").select(
        "cst_id", "first_id"
    )


def _name_join_key(name_col: str) -> Column:
    """Build a composite join key from block and name, length-prefixed to avoid collisions."""
    return F.concat_ws(" ", F.length("block").cast("string"), "block", name_col).alias(
        "spelling"
    )

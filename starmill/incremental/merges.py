"""Cleaned tables that support incremental merges.

Merges are atomic and idempotent, and write only the rows for the affected keys.
Every stored row records the id of the load that delivered it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.joins import lookup_join
from starmill.operators.ranking import number_rows
from starmill.operators.staging import materialize
from starmill.plans.silver import (
    clean_categories,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales,
)
from starmill.schemas import BRONZE, CLEANED, to_ddl
from starmill.sources.tables import KeyedTable, StoredTable

_LOAD_ID_SCHEMA = {"load_id": "string"}


class MergedTable(ABC):
    """Base class for a cleaned table with an initial full load followed by incremental merges."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        key: Column,
        **extra_columns: str,
    ):
        self.name = name
        self.table = KeyedTable(
            spark, path, {**CLEANED[name], **_LOAD_ID_SCHEMA, **extra_columns}, key
        )

    def load(self, raw_df: DataFrame, load_id: str) -> None:
        """Overwrite the table from a full extract."""
        self.table.replace(self._stored_form(raw_df, load_id), load_id)

    @abstractmethod
    def merge(self, raw_df: DataFrame, load_id: str) -> None:
        """Merge a delivery's raw rows into the table."""

    def cleaned(self) -> DataFrame:
        """Return the rows with only the cleaned silver columns."""
        return self._rows().select(*CLEANED[self.name])

    def read(self, load_id: str) -> DataFrame:
        """Return all rows, with ``is_delivered`` flagging those from the given load."""
        is_delivered = F.col("load_id") == load_id
        return self._rows().select(
            *CLEANED[self.name], is_delivered.alias("is_delivered")
        )

    def _rows(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _stored_form(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        """Clean raw rows and add the stored table's metadata columns."""


class CustomerTable(MergedTable):
    """The latest cleaned record for each customer."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "crm_cust_info", F.col("cst_id"), change_type="string"
        )

    def merge(self, raw_df: DataFrame, load_id: str) -> None:
        """Upsert customers, skipping records that are unchanged or older than the stored one.

        A null create date is treated as older than any other date. No rows are deleted.
        """
        record = F.struct(*CLEANED[self.name])
        stored_df = self._rows().select("cst_id", record.alias("stored"))
        stored_date = F.col("stored.cst_create_date")
        is_current = stored_date.isNull() | (F.col("cst_create_date") >= stored_date)
        is_update = is_current & (record != F.col("stored"))
        change_type = F.when(F.col("stored").isNull(), "inserted").when(
            is_update, "updated"
        )
        changes_df = (
            self._stored_form(raw_df, load_id)
            .join(stored_df, "cst_id", "left")
            .withColumn("change_type", change_type)
            .filter(F.col("change_type").isNotNull())
        )
        self.table.upsert(changes_df, load_id)

    def read(self, load_id: str) -> DataFrame:
        """Return all customers with their ``change_type`` for the given load."""
        change_type = F.when(
            F.col("load_id") == load_id, F.col("change_type")
        ).otherwise("unchanged")
        return self._rows().select(
            *CLEANED[self.name], change_type.alias("change_type")
        )

    def _stored_form(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        return _with_load_id(clean_customers(raw_df), load_id).withColumn(
            "change_type", F.lit("inserted")
        )


class SalesTable(MergedTable):
    """Cleaned order lines. An incoming order replaces all stored lines for that order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "crm_sales_details", match_key("sls_ord_num"))

    def merge(self, raw_df: DataFrame, load_id: str) -> None:
        """Upsert new, late-arriving and corrected orders without reading or rewriting stored ones.

        Lines with a null order number are dropped because no later merge could replace them.
        """
        valid_df = raw_df.filter(F.col("sls_ord_num").isNotNull())
        self.table.upsert(self._stored_form(valid_df, load_id), load_id)

    def _stored_form(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        return _with_load_id(clean_sales(raw_df), load_id)


class ErpTable(MergedTable):
    """A cleaned ERP table. Rows have no update date, so the latest delivery of each id is kept."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        clean_fn: Callable[[DataFrame], DataFrame],
    ):
        id_column = next(iter(CLEANED[name]))
        super().__init__(spark, path, name, match_key(id_column))
        self._clean = clean_fn

    def merge(self, raw_df: DataFrame, load_id: str) -> None:
        """Replace the stored rows for each incoming id. Rows with a null id are dropped."""
        valid_df = self._stored_form(raw_df, load_id).filter(self.table.key.isNotNull())
        self.table.upsert(valid_df, load_id)

    def _stored_form(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        return _with_load_id(self._clean(raw_df), load_id)


class ProductHistory(MergedTable):
    """Cleaned product history (SCD Type 2). Validity periods are closed as new versions arrive.

    Each row also stores its raw record, which determines version ordering.
    """

    def __init__(self, spark: SparkSession, path: str):
        name = "crm_prd_info"
        raw_type = f"struct<{to_ddl(BRONZE[name])}>"
        super().__init__(
            spark, path, name, F.col("product"), product="string", raw=raw_type
        )

    def merge(self, raw_df: DataFrame, load_id: str) -> None:
        """Upsert versions by id and rebuild the history of each affected product.

        A product is affected if it gains or loses a version, for example when a correction
        changes a version's product key. Versions with a null id are dropped.
        """
        incoming_df = materialize(
            _key_by_product(raw_df.filter(F.col("prd_id").isNotNull()), load_id)
        )
        incoming_ids_df = incoming_df.select(
            "raw.prd_id", F.lit(True).alias("is_replaced")
        ).distinct()
        versions_df = self._rows().select("prd_id", *incoming_df.columns)
        stored_df = lookup_join(versions_df, incoming_ids_df, "prd_id")
        replaced_keys_df = stored_df.filter("is_replaced").select("product")
        affected_keys_df = materialize(
            incoming_df.select("product").union(replaced_keys_df).distinct()
        )
        flagged_keys_df = affected_keys_df.withColumn("is_concerned", F.lit(True))
        retained_df = (
            lookup_join(stored_df, flagged_keys_df, "product", keys_like=versions_df)
            .filter(F.col("is_concerned") & F.col("is_replaced").isNull())
            .select(*incoming_df.columns)
        )
        # Key-only rows act as tombstones, replacing a product even if it has no versions left.
        rebuilt_df = _with_cleaned_version(retained_df.unionByName(incoming_df))
        self.table.upsert(
            rebuilt_df.unionByName(affected_keys_df, allowMissingColumns=True), load_id
        )

    def _rows(self) -> DataFrame:
        return self.table.read().filter(F.col("load_id").isNotNull())

    def _stored_form(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        return _with_cleaned_version(_key_by_product(raw_df, load_id))


class CustomerKeyMap:
    """Mapping from customer ids to surrogate keys that are stable across loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, {"cst_id": "bigint", "stable_key": "bigint", **_LOAD_ID_SCHEMA}
        )

    def extend(self, raw_df: DataFrame, load_id: str) -> None:
        """Assign the next surrogate keys to new customer ids, in ascending id order."""
        stored_df = self.table.read()
        max_key = stored_df.agg(F.zeroifnull(F.max("stable_key"))).first()[0]
        new_ids_df = (
            raw_df.select("cst_id")
            .dropna()
            .distinct()
            .join(stored_df, "cst_id", "left_anti")
        )
        new_keys_df = number_rows(new_ids_df, ["cst_id"], "number").withColumns(
            {"stable_key": F.col("number") + max_key, "load_id": F.lit(load_id)}
        )
        self.table.append(new_keys_df, load_id)

    def read(self, load_id: str) -> DataFrame:
        """Return all ids and keys, with ``is_new`` flagging those added by the given load."""
        return (
            self.table.read()
            .withColumn("is_new", F.col("load_id") == load_id)
            .drop("load_id")
        )


def get_erp_tables(
    spark: SparkSession, base_dir: str, as_of: date
) -> dict[str, ErpTable]:
    """Return the three ERP tables under ``base_dir``, keyed by name."""
    cleaners = {
        "erp_cust_az12": partial(clean_demographics, as_of=as_of),
        "erp_loc_a101": clean_locations,
        "erp_px_cat_g1v2": clean_categories,
    }
    return {
        name: ErpTable(spark, f"{base_dir}/{name}", name, clean_fn)
        for name, clean_fn in cleaners.items()
    }


def _with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumn("load_id", F.lit(load_id))


def _key_by_product(raw_df: DataFrame, load_id: str) -> DataFrame:
    """Pair each raw version with its product key, JSON-encoded to make the key null-safe."""
    product_key = F.to_json(F.array(match_key("prd_key")))
    raw_record = F.struct(*BRONZE["crm_prd_info"])
    return _with_load_id(
        raw_df.select(product_key.alias("product"), raw_record.alias("raw")), load_id
    )


def _with_cleaned_version(versions_df: DataFrame) -> DataFrame:
    return clean_products(versions_df.select("raw.*", "load_id", "product", "raw"))

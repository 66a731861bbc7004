"""Silver-to-gold lineage tracking and detection of stale gold objects."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmill.schemas import SILVER, Layer
from starmill.warehouse.catalog import Warehouse

# The silver tables that each gold object depends on, directly or through other gold objects.
GOLD_SOURCES = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_products": ("crm_prd_info", "erp_px_cat_g1v2"),
    "fact_sales": tuple(SILVER),
    "report_customers": tuple(SILVER),
    "report_products": tuple(SILVER),
}


class SilverState(NamedTuple):
    """The six silver tables, their latest load IDs and the most recently loaded raw sales lines."""

    layer: Layer
    versions: Mapping[str, str]
    raw_sales: Callable[[], DataFrame]

    def versions_for(self, gold_object: str) -> dict[str, str]:
        """Return the versions of a gold object's upstream tables."""
        return {name: self.versions[name] for name in GOLD_SOURCES[gold_object]}


def get_silver_state(warehouse: Warehouse) -> SilverState:
    """Return the current state of the silver layer; raise if it is not fully loaded."""
    warehouse.require_complete("silver")
    return SilverState(
        layer=warehouse.layer("silver"),
        versions=warehouse.versions("silver"),
        raw_sales=lambda: warehouse.table("bronze", "crm_sales_details"),
    )


def find_stale_gold_objects(
    warehouse: Warehouse, silver_state: SilverState
) -> list[str]:
    """Return the gold objects that are unpublished or whose upstream table versions have changed."""
    manifest = warehouse.published_gold()
    return [
        name
        for name in GOLD_SOURCES
        if name not in manifest
        or manifest[name].sources != silver_state.versions_for(name)
    ]


def digest(*inputs: object) -> str:
    """Return a short, deterministic hash of the inputs."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]

"""CSV delivery ingestion: line numbering, validation and type casting.

A delivery is represented as a DataFrame of lines. Fields are comma-delimited, quotes are
literal characters, and fields map to columns by position regardless of the header. Spark's
CSV reader is not used because it accepts padded numbers and loosely formatted dates, and
cannot report the file and line number of a malformed record.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmill.operators.joins import prevent_oversized_broadcast
from starmill.operators.staging import Stage, materialize
from starmill.schemas import BRONZE, DELIVERY_LINES
from starmill.sources.folders import Folder
from starmill.sources.formats import line_pattern

log = logging.getLogger(__name__)

# Case-insensitive file name prefix per feed, matching e.g. cust_info.csv or cust_info_2025-03.csv.
FEED_FILES = {
    "crm_cust_info": "cust_info",
    "crm_prd_info": "prd_info",
    "crm_sales_details": "sales_details",
    "erp_cust_az12": "CUST_AZ12",
    "erp_loc_a101": "LOC_A101",
    "erp_px_cat_g1v2": "PX_CAT_G1V2",
}


class DeliveryError(ValueError):
    """Raised when ambiguous file names make it unclear which files of a delivery to load."""


def read_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recursively read the feeds' CSV files under ``source_dir``, one row per line.

    No file is skipped silently. A file name that contains a feed prefix but breaks the naming
    convention, such as ``old_cust_info.csv`` or ``cust_info.txt``, raises ``DeliveryError``.
    Other unrecognized files are logged.
    """
    files = spark.read.load(source_dir, "binaryFile", recursiveFileLookup=True)
    file_name = F.col("_metadata.file_name")
    unrecognized_files = files.filter(_feed_from_file_name(file_name).isNull()).select(
        file_name.alias("file_name")
    )
    if log_unrecognized_files(unrecognized_files):
        ambiguous_files = unrecognized_files.filter(
            F.col("file_name").rlike(f"(?i){'|'.join(FEED_FILES.values())}")
        )
        if names := _format_file_names(ambiguous_files):
            raise DeliveryError(
                f"Name these files <feed>_<anything>.csv or remove them: {names}"
            )
    return add_line_numbers(
        read_delivery_text(spark, source_dir, spark.read).dropna(subset="feed")
    )


def log_unrecognized_files(unrecognized_files: DataFrame) -> bool:
    """Log the ``file_name`` of files that match no feed, and return whether there are any."""
    if names := _format_file_names(unrecognized_files):
        log.warning("These files belong to no feed and are not loaded: %s", names)
    return bool(names)


def delivery_fingerprint(spark: SparkSession, source_dir: str) -> int | None:
    """Hash file metadata to detect added, removed or rewritten feed files without reading them."""
    files = spark.read.load(source_dir, "binaryFile", recursiveFileLookup=True)
    feed_files = files.filter(
        _feed_from_file_name(F.col("_metadata.file_name")).isNotNull()
    )
    return feed_files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_delivery_text(
    spark: SparkSession, source_dir: str, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    """Read all files as lines, with their feed (null if unrecognized) and input split offset."""
    return (
        reader.text(source_dir, lineSep="\n", recursiveFileLookup=True)
        .withColumn("feed", _feed_from_file_name(F.col("_metadata.file_name")))
        .select(
            _relative_path(Folder(spark, source_dir), "_metadata.file_path").alias(
                "file_name"
            ),
            "feed",
            F.col("value").alias("line_text"),
            F.col("_metadata.file_block_start").alias("split"),
        )
    )


def add_line_numbers(raw_lines: DataFrame, stage: Stage = materialize) -> DataFrame:
    """Add per-file line numbers to ``read_delivery_text`` output that is still in read order.

    Large files are read in parallel splits. The lines are materialized once, and each line
    number is the position within its split plus the line count of the file's earlier splits.
    """
    staged_lines = stage(raw_lines.withColumn("place", F.monotonically_increasing_id()))
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    line_offsets = stage(
        staged_lines.groupBy("file_name", "split").agg(
            (cumulative_count - F.max("place")).alias("shift")
        )
    )
    return (
        staged_lines.join(
            prevent_oversized_broadcast(line_offsets), ["file_name", "split"]
        )
        .withColumn("line_no", F.col("place") + F.col("shift"))
        .select(*DELIVERY_LINES)
    )


def feed_rows(lines: DataFrame, feed: str, keep: Iterable[str] = ()) -> DataFrame:
    """Parse a feed's valid lines into typed rows, preceded by the input columns in ``keep``.

    No cleaning is applied: empty fields become null and all other text is unchanged.
    """
    line = F.col("line_text")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    typed_cols = (
        F.nullif(F.get("fields", position), F.lit("")).try_cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(BRONZE[feed].items())
    )
    is_loadable = (
        (F.col("feed") == feed)
        & ~_is_skipped()
        & line.rlike(line_pattern(BRONZE[feed]))
    )
    return (
        lines.filter(is_loadable)
        .withColumn("fields", F.split(text, ","))
        .select(*keep, *typed_cols)
    )


def rejected_lines(lines: DataFrame, feeds: Iterable[str] = tuple(BRONZE)) -> DataFrame:
    """Return lines that fail validation, with the reason ``field_count`` or ``bad_value``."""
    feeds, line = list(feeds), F.col("line_text")
    is_valid = expected_field_count = F.lit(None)
    for feed in feeds:
        is_feed = F.col("feed") == feed
        columns = BRONZE[feed]
        is_valid = F.when(is_feed, line.rlike(line_pattern(columns))).otherwise(
            is_valid
        )
        expected_field_count = F.when(is_feed, len(columns)).otherwise(
            expected_field_count
        )
    field_count_matches = F.size(F.split(line, ",")) == expected_field_count
    reason = F.when(field_count_matches, "bad_value").otherwise("field_count")
    return lines.filter(F.col("feed").isin(feeds) & ~_is_skipped() & ~is_valid).select(
        "file_name", "line_no", "feed", reason.alias("reason"), line
    )


def feed_inventory(lines: DataFrame) -> DataFrame:
    """Count the files and skipped (header or empty) lines of each delivered feed."""
    return (
        lines.filter(F.col("feed").isin(*BRONZE))
        .groupBy("feed")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.count_if(_is_skipped()).alias("skipped_lines"),
        )
    )


def _format_file_names(files: DataFrame, limit: int = 20) -> str:
    names = [
        row.file_name for row in files.distinct().orderBy("file_name").head(limit + 1)
    ]
    return ", ".join(names[:limit]) + (" and more" if len(names) > limit else "")


def _is_skipped() -> Column:
    return (F.col("line_no") == 1) | F.col("line_text").isin("", "\r")


def _feed_from_file_name(file_name: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                file_name.rlike(rf"(?i)^{prefix}([^a-z].*)?\.csv(\.gz|\.bz2)?$"), feed
            )
            for feed, prefix in FEED_FILES.items()
        )
    )


def _relative_path(folder: Folder, uri_col: str) -> Column:
    """Convert a file URI column to a URL-decoded path relative to ``folder``."""
    encoded_path = F.regexp_replace(
        uri_col, rf"^[^:]+:(//[^/]*)?(/[^/]+){{{folder.depth()}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

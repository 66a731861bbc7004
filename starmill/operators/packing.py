"""Bit packing of small integers into one column to improve shuffle compression."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_COLUMN = "_packed"


def pack_columns(df: DataFrame, bit_widths: Mapping[str, int]) -> DataFrame:
    """Pack the low bits of the given integer or date columns into an appended ``PACKED_COLUMN``.

    Every field that varies between rows costs a few shuffle bytes, however small its value.
    The original columns retain their nulls and high bits, which rarely vary, so ``unpack_columns``
    is lossless for any value. ``bit_widths`` only affects how much space is saved.
    """
    if sum(bit_widths.values()) > 64:
        raise ValueError(
            f"At most 64 bits can be packed, not {sum(bit_widths.values())}."
        )
    packed, high_bits = F.lit(0).cast("bigint"), {}
    for name, dtype, width, offset in _iter_bit_fields(df, bit_widths):
        value = _to_bigint(name, dtype)
        packed = packed.bitwiseOR(
            F.shiftleft(_low_bits(F.coalesce(value, F.lit(0)), width), offset)
        )
        high_bits[name] = _from_bigint(F.shiftright(value, width), dtype)
    return df.withColumns({**high_bits, PACKED_COLUMN: packed})


def unpack_columns(df: DataFrame, bit_widths: Mapping[str, int]) -> DataFrame:
    """Restore the columns packed by ``pack_columns``, given the same ``bit_widths``."""
    restored = {}
    for name, dtype, width, offset in _iter_bit_fields(df, bit_widths):
        low_bits = _low_bits(F.shiftright(PACKED_COLUMN, offset), width)
        restored[name] = _from_bigint(
            F.shiftleft(_to_bigint(name, dtype), width).bitwiseOR(low_bits), dtype
        )
    return df.withColumns(restored).drop(PACKED_COLUMN)


def _iter_bit_fields(
    df: DataFrame, bit_widths: Mapping[str, int]
) -> Iterator[tuple[str, str, int, int]]:
    dtypes = dict(df.dtypes)
    offsets = accumulate(bit_widths.values(), initial=0)
    return (
        (name, dtypes[name], width, next(offsets)) for name, width in bit_widths.items()
    )


def _low_bits(value: Column, width: int) -> Column:
    return value.bitwiseAND((1 << width) - 1)


def _to_bigint(name: str, dtype: str) -> Column:
    return (F.unix_date(name) if dtype == "date" else F.col(name)).cast("bigint")


def _from_bigint(value: Column, dtype: str) -> Column:
    return (
        F.date_from_unix_date(value.cast("int"))
        if dtype == "date"
        else value.cast(dtype)
    )

"""String functions. "Space" always means U+0020; tabs and other whitespace are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(key: Column | str) -> Column:
    """Normalize a string join key so that comparisons ignore case and trailing spaces."""
    return F.upper(F.rtrim(key))


def map_code_to_label(
    code: Column | str, labels: Mapping[str, str], default: Column | str
) -> Column:
    """Look up the trimmed, uppercased code in ``labels``, whose keys must be uppercase."""
    label_map = F.create_map(
        *(F.lit(text) for entry in labels.items() for text in entry)
    )
    return F.coalesce(
        F.try_element_at(label_map, F.upper(F.trim(code))), F.lit(default)
    )


def has_leading_space(text: Column | str) -> Column:
    """Check for a leading space, which breaks key matching. All-space strings return false."""
    return F.rtrim(text) != F.trim(text)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Concatenate first and last name with a space, treating nulls as empty strings."""
    return F.concat_ws("", first, F.lit(" "), last)

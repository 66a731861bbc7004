"""Java regular expressions that validate the fields of a delivered CSV line.

The patterns also enforce numeric ranges and valid calendar dates, so one match validates a
whole line and invalid values cost no more to check than valid ones. Numbers, dates and
timestamps must not be padded with whitespace.
"""

from __future__ import annotations

from starmill.schemas import Columns

# Days 1 to 28 of any month, 29 and 30 except in February, and 31 in 31-day months.
_MONTH_AND_DAY = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = f"(?:(?!0000)[0-9]{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def line_pattern(columns: Columns) -> str:
    """Build a regex matching one empty or valid field per column and an optional trailing CR."""
    type_patterns = {
        "string": "[^,]+",
        "int": _integer_pattern(32),
        "bigint": _integer_pattern(64),
        "date": _DATE,
        "timestamp_ntz": f"{_DATE}(?: {_TIME})?",
    }
    terminators = [","] * (len(columns) - 1) + [r"\r?\z"]
    # Atomic groups prevent backtracking into earlier fields when a field fails to match.
    field_patterns = (
        f"(?>(?:{type_patterns[data_type]})?{terminator})"
        for data_type, terminator in zip(columns.values(), terminators, strict=True)
    )
    return r"\A" + "".join(field_patterns)


def _integer_pattern(bits: int) -> str:
    limit = 2 ** (bits - 1)
    return f"{_bounded_digits_pattern(limit - 1)}|-{_bounded_digits_pattern(limit)}"


def _bounded_digits_pattern(limit: int) -> str:
    """Build a regex matching integers from 0 to ``limit`` inclusive, allowing leading zeros.

    A value matches if it has fewer digits than the limit, has the same length and is lower
    at the first differing digit, or equals the limit.
    """
    digits = str(limit)
    below_limit_patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return (
        f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(below_limit_patterns)}|{digits})"
    )

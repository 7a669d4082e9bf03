"""SQL expressions for strict parsing of text and bytes. Invalid input yields null and never fails a job."""

import re
import string

from pickpost.functions.expressions import is_finite

# Accepted number and integer formats. A plain cast would also accept "NaN", "1d" or "0x1p3".
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def split_fields(line: str, separator: str) -> str:
    """Split on every separator, even inside quotes, and drop trailing empty fields."""
    return (
        f"split(trim(TRAILING r'{separator}' FROM {line}), r'{re.escape(separator)}')"
    )


def is_integer(text: str) -> str:
    """Check whether the text is an optional sign and 1 to 18 ASCII digits, which always fits in a BIGINT."""
    return f"({text} RLIKE r'{INTEGER_PATTERN}')"


def to_number(text: str) -> str:
    """Parse a decimal string as a finite double, allowing surrounding spaces. ``-0`` is normalized to 0.

    Most ratings are a single digit, so a fast path skips the regex and double parsing for those.
    """
    value = f"try_cast({text} AS DOUBLE)"
    return f"""CASE
        WHEN octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9' THEN double(int({text}))
        WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND {is_finite(value)} THEN {value} + 0D END"""


def decode_utf8(raw: str) -> str:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return f"try_validate_utf8(string({raw}))"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

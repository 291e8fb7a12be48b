"""Name normalization and the three patient key formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sequence key is this prefix followed by a zero-padded number, e.g. P00001.
KEY_PREFIX = "P"
KEY_DIGITS = 5


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase. Tabs, inner spaces and accents are preserved."""
    return F.lower(F.trim(text))


def hash_key(normalized_name: Column | str) -> Column:
    """Return a deterministic key: the SHA-256 hex digest of the name."""
    return F.sha2(normalized_name, 256)


def sequence_key(number: Column | str) -> Column:
    """Format a number as a sequence key that widens as needed: P00001, P99999, P100000."""
    return F.format_string(f"{KEY_PREFIX}%0{KEY_DIGITS}d", number)


def fixed_width_key(number: Column) -> Column:
    """Format a legacy six-character key. Longer numbers are truncated, so keys can collide."""
    return F.concat(F.lit(KEY_PREFIX), F.lpad(number.cast("string"), KEY_DIGITS, "0"))


def key_number(key: Column | str) -> Column:
    """Extract the number from a sequence key, or return null for any other key format."""
    digits = F.regexp_extract(key, rf"\A{KEY_PREFIX}([0-9]{{1,18}})\z", 1)
    return digits.try_cast("bigint")

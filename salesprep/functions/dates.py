"""Column expressions for date parsing and calendar features."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict yyyy-MM-dd format with ASCII digits, for years 0001 to 9999.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Regex for each datetime pattern token. Spark's parser alone also accepts signs and extra digits.
FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "mm", "ss"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d", "H"], "[0-9]{1,2}"),
    "[": "(?:",
    "]": ")?",
    "'": "",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid.

    A plain cast would also accept ``2021-3-7``, ``2021`` and trailing text.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse text as TIMESTAMP_NTZ using a Spark datetime pattern, returning null on failure."""
    is_valid = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_valid, F.to_timestamp_ntz(text, F.lit(pattern)))


def parse_datetime(text: Column, formats: Sequence[str]) -> Column:
    """Parse text as TIMESTAMP_NTZ using the first matching Spark date pattern, or return null.

    The date may be followed by a space and HH:mm:ss. The time defaults to midnight.
    """

    def token_to_regex(match: re.Match) -> str:
        return FORMAT_TOKEN_PATTERNS.get(
            match[0], ".+?" if match[0].isalpha() else re.escape(match[0])
        )

    def try_parse(pattern: str) -> Column:
        regex = re.sub(r"([A-Za-z])\1*|.", token_to_regex, pattern)
        return F.when(text.rlike(rf"\A{regex}\z"), parse_timestamp_ntz(text, pattern))

    if not formats:
        raise ValueError("name at least one date format")
    return F.coalesce(
        *[try_parse(f"{date_format}[ HH:mm:ss]") for date_format in formats]
    )


def is_weekend(date: Column) -> Column:
    """Return 1 for Saturday or Sunday and 0 otherwise, including for null dates."""
    return F.when(F.weekday(date) >= 5, 1).otherwise(0)


def encode_cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """Encode a cyclical value as sine and cosine so that it wraps around continuously."""
    angle = value * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)

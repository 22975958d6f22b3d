"""Date formats used in invoice exports."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Candidate formats for files with no specified date format, in order of preference.
DATE_FORMATS = (
    "M/d/yyyy H:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/MM/dd HH:mm",
)
DEFAULT_DATE_FORMAT = DATE_FORMATS[0]

# Zero padding is optional for one-letter tokens and required for two-letter tokens.
_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)(?<y>\d{4})",
    **{letter: rf"(?<{letter}>\d{{1,2}})" for letter in "MdHms"},
    **{letter * 2: rf"(?<{letter}>\d{{2}})" for letter in "MdHms"},
}


def to_iso_timestamp(text: Column, date_format: str) -> Column:
    """Convert a string in `date_format` to ISO format, or null if it doesn't match. Cast the result to validate it.

    The format requires yyyy, M and d, and may include H, m, s and literal text, with letters in single quotes.
    Spark's built-in parser isn't used because it fails the job on some malformed inputs.
    """
    pattern, seen_letters = "", set()
    for token, _, literal in re.findall(r"(([A-Za-z])\2*)|('[^']*'|.)", date_format):
        if token and (token not in _TOKEN_PATTERNS or token[0] in seen_letters):
            raise ValueError(
                f"The date format {date_format} has an unknown or repeated part: {token}"
            )
        pattern += _TOKEN_PATTERNS[token] if token else re.escape(literal.strip("'"))
        seen_letters.update(token)
    if not seen_letters >= set("yMd"):
        raise ValueError(
            f"The date format {date_format} lacks the year, the month or the day"
        )
    iso_template = "{}-{}-{} {}:{}:{}".format(
        *(
            "${" + letter + "}" if letter in seen_letters else "00"
            for letter in "yMdHms"
        )
    )
    anchored_pattern = rf"\A{pattern}\z"
    return when(
        text.rlike(anchored_pattern),
        regexp_replace(text, anchored_pattern, iso_template),
    )

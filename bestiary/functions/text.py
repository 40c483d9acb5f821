"""Column expressions for names and URLs. Text is never trimmed, case-converted or normalised."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    replace,
    url_encode,
)

WHITE_SPACE = " \t\r\n"

# Replacements that convert form encoding, which Spark implements, to RFC 3986 path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~"}


def is_non_blank(text: Column | str) -> Column:
    """Check whether the text is neither null nor blank. Never null."""
    return isnotnull(text) & (ltrim(text, lit(WHITE_SPACE)) != "")


def percent_encode(text: Column | str) -> Column:
    """Encode the text as a URL path segment, escaping all bytes except letters, digits and ``-._~`` as %XX."""
    encoded = url_encode(text)
    for form_token, path_token in _FORM_TO_PATH.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return encoded


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group, or return null if the pattern does not match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))

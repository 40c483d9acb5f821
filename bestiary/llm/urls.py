"""Column expressions for parsing and canonicalising URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    when,
)

from bestiary.llm.columns import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_part(url, 1))


def path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no ``://``."""
    return _part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalise a URL to its host, path and sorted query, or null if it has no host.

    Strips the scheme, user info, ``www.``, the host's trailing dot, ports 80 and 443, trailing
    slashes, tracking parameters and the fragment.
    """
    canonical_host = regexp_replace(
        host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        host(url) != "",
        concat_ws("?", concat(canonical_host, rtrim(path(url), lit("/"))), query),
    )


def _part(url: Column | str, index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, index)

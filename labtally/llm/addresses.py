"""Column expressions for parsing URLs. A bare hostname or source name is treated as the host."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:]*[^/?#:.])?"
# Common second-level suffixes of country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port, "www." or trailing dot, or null if there is no host."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(url.cast("string"))), _HOST_PATTERN, 1),
        F.lit(""),
    )


def extract_domain(host: Column) -> Column:
    """Return the host's registered domain."""
    return F.when(
        host.rlike(_SECOND_LEVEL_SUFFIX_PATTERN), F.substring_index(host, ".", -3)
    ).otherwise(F.substring_index(host, ".", -2))


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for a single-label host."""
    return F.when(host.contains("."), F.substring_index(host, ".", -1))

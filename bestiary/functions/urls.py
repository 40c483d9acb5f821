"""URL constants and builders for the catalog service."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from bestiary.functions.text import percent_encode

# Default collection URL used in reports.
COLLECTION_URL = "https://catalog.example/api/v2/creature/"

PAGE_SIZE = 60

# Maximum page offset of a trial crawl. The limit is inclusive and applies to offsets, not rows: it
# covers the four pages at 0, 60, 120 and 180.
TRIAL_LAST_OFFSET = 200

# Matches a resource link such as /move/12/, capturing the resource type and ID.
RESOURCE_URL = r"\A/([^/]+)/([0-9]{1,18})/\z"


def page_url(collection_url: str, page_size: int, offset: Column) -> Column:
    """Build the URL of the listing page that starts at the given offset."""
    return concat(
        lit(f"{collection_url}?limit={page_size}&offset="), offset.cast("string")
    )


def detail_url(collection_url: str, name: Column) -> Column:
    """Build the URL of the detail document for the given name."""
    return concat(lit(collection_url), percent_encode(name))

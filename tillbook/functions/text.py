"""Text standardization: make spelling variants of the same label agree.

Values are trimmed and inner runs of whitespace become one space; labels are
then matched against a canonical list ignoring case, with the word 'and'
equal to '&', and replaced by the canonical spelling.  Unmatched values keep
their cleaned form, so standardizing twice equals standardizing once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of product categories, regions and store types.
CATEGORIES = ["Tech & Audio", "Apparel", "Home & Living", "Outdoor & Fitness"]
REGIONS = ["North America", "Europe", "Asia Pacific", "Latin America", "Middle East & Africa", "Online"]
STORE_TYPES = ["Online", "Standard", "Flagship", "Outlet", "Express"]


def squeeze(value: Column) -> Column:
    """Trim and collapse inner whitespace runs to a single space."""
    return F.trim(F.regexp_replace(value, r"\s+", " "))


def match_key(value: Column) -> Column:
    """Case-folded form in which the word 'and' and '&' are the same."""
    return F.regexp_replace(F.lower(squeeze(value)), r"\band\b", "&")


def _python_key(label: str) -> str:
    import re

    return re.sub(r"\band\b", "&", " ".join(label.split()).lower())


def canonical(value: Column, labels: list[str]) -> Column:
    """The canonical label ``value`` matches, else ``value`` squeezed; NULL stays NULL."""
    pairs = []
    for label in labels:
        pairs += [F.lit(_python_key(label)), F.lit(label)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.element_at(lookup, match_key(value)), squeeze(value))


def standard_email(value: Column) -> Column:
    return F.lower(F.trim(value))

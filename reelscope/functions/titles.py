"""Catalog title patterns: split 'Name (YYYY)' into a name and a release year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two title patterns of the catalog jobs.  Strict requires the title to end
# exactly in '(YYYY)'; lenient also allows white space after it.  Both are
# anchored to the whole title: '(?s)' lets the name hold any character and
# '\z' is the absolute end of the text.
STRICT_TITLE_YEAR = r"(?s)^(.*?)\s*\((\d{4})\)\z"
LENIENT_TITLE_YEAR = r"(?s)^(.*?)\s*\((\d{4})\)\s*\z"


def strict_name(title: Column) -> Column:
    """Name before a trailing '(YYYY)'; '' when the strict pattern fails."""
    return F.regexp_extract(title, STRICT_TITLE_YEAR, 1)


def strict_year(title: Column) -> Column:
    """The four-digit year as text; '' when the strict pattern fails."""
    return F.regexp_extract(title, STRICT_TITLE_YEAR, 2)


def clean_title(title: Column) -> Column:
    """Lenient name, falling back to the original title when it is empty."""
    name = F.regexp_extract(title, LENIENT_TITLE_YEAR, 1)
    return F.when(name == F.lit(""), title).otherwise(name)


def year_as_int(year_text: Column) -> Column:
    """Year text as INT; '' and NULL give NULL rather than a cast error."""
    return year_text.try_cast("int")

"""Multi-valued labels stored as pipe-separated strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator between genre labels, as a regular expression.
LABEL_SEPARATOR = r"\|"
# The catalog's marker for a movie without genres; it gets no flag column.
NO_GENRES_LABEL = "(no genres listed)"


def split_labels(labels: Column) -> Column:
    """Split on '|' keeping every token, empty and trailing ones included."""
    return F.split(labels, LABEL_SEPARATOR, -1)

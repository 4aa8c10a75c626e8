"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Normalise a manually entered identifier by upper-casing it and removing all Unicode whitespace."""
    return F.upper(F.regexp_replace(name, r"\p{IsWhite_Space}+", ""))

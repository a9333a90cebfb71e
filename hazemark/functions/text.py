"""Text normalization for matching user-entered names."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

# Spark's `trim` only removes ASCII spaces, but names can also contain tabs, newlines and wide spaces.
# The lookbehind avoids rescanning a long run of inner whitespace once per character.
_OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s+\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def name_key(text: Column | str) -> Column:
    """Normalize a name for matching by trimming and lowercasing it. Accents are preserved."""
    return lower(strip(text))

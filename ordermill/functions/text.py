"""Text normalization for matching spelling variants."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, reflect, regexp_replace, trim, when

# Spark has no function for Unicode decomposition, but ships the ICU library for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def folded(text: Column) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim ASCII whitespace."""
    decomposed = when(
        text.isNotNull(), reflect(lit(_NORMALIZER), lit("decompose"), text, lit(False))
    )
    normalized = lower(regexp_replace(decomposed, r"\p{M}", ""))
    return trim(regexp_replace(normalized, r"\s+", " "))

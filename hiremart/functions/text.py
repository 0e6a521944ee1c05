"""Text column expressions: display names and normalised labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\r\f\v"


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a NULL part counts as empty.

    ('Sam', NULL) gives 'Sam ', (NULL, 'Lee') gives ' Lee' and two NULLs
    give ' '.  Stored case and white space are kept.
    """
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def normalised_label(text: Column) -> Column:
    """Trimmed, lower-cased text; NULL when NULL or empty after trimming."""
    cleaned = F.lower(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.when(cleaned != "", cleaned)


def normalised_code(text: Column) -> Column:
    """Trimmed, upper-cased code; NULL when NULL or empty after trimming."""
    cleaned = F.upper(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.when(cleaned != "", cleaned)

"""Text normalisation used by reports that compare values loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (Unicode white space, not only ASCII blanks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def loose_key(c: Column) -> Column:
    """Surrounding white space removed and each letter replaced by its own lower-case letter.

    ``lower`` alone would look at a capital sigma's neighbours and turn a dotted
    capital i into two characters.
    """
    return F.lower(F.translate(strip_space(c), "\u0130\u03a3", "i\u03c3"))

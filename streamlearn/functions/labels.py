"""Label normalisation and coding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlearn.functions.text import trim_space

SPAM = "spam"
HAM = "ham"
# The binary classes in sorted order; the first is coded -1 by linear models.
CLASSES = (HAM, SPAM)


def normalise_label(c: Column | str) -> Column:
    """Trim and lower-case; ``0`` means spam and ``1`` ham; others give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(trim_space(c))
    return (
        F.when(low == "0", F.lit(SPAM))
        .when(low == "1", F.lit(HAM))
        .when(low.isin(SPAM, HAM), low)
    )


def encode_label(c: Column | str) -> Column:
    """0 when the label is exactly ``spam`` or ``0``, 1 otherwise (NULL too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.cast("string").isin(SPAM, "0"), F.lit(0)).otherwise(F.lit(1))


def label_sign(c: Column | str) -> Column:
    """+1 for spam and -1 for ham, the coding of the linear models."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == SPAM, F.lit(1.0)).otherwise(F.lit(-1.0))

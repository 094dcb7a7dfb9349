"""Customer age bands used by the demographic reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive age bands, in band order; anything else (a NULL age, or an
# implausible one such as 500) falls through to the last band.
AGE_BANDS = [
    ("Under 20", None, 19),
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
]
TOP_BAND = "50+"


def age_group(age: Column | str) -> Column:
    """The age band of an age: 'Under 20', '20-29', '30-39', '40-49' or '50+'."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, low, high in AGE_BANDS:
        cond = a <= high if low is None else a.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TOP_BAND)

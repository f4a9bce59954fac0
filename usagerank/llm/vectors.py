"""Column expressions for numeric arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and contains no null, NaN or infinite values."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` as a long for each component, or null for a non-finite vector.

    Products of quantized vectors are exact, so they do not depend on machine or evaluation order.
    """
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)

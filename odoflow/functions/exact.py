"""Integer arithmetic beyond Spark's 38-digit decimal precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_SPLIT_BASE = 10**17


def _split_high_low(name: str) -> tuple[Column, Column]:
    value = F.col(name)
    high = F.call_function("div", value, F.lit(_SPLIT_BASE))
    return high.cast(INTEGER_DECIMAL_TYPE), (value % _SPLIT_BASE).cast(
        INTEGER_DECIMAL_TYPE
    )


def product_difference(a: str, b: str, c: str, d: str) -> Column:
    """Compute `a*b - c*d` as a double, for integer-valued decimal columns of up to 35 digits.

    Operands are split into high and low parts in base 10**17, so the products are subtracted
    exactly before casting to double. This avoids catastrophic cancellation: the result is 0 only
    if the products are equal, and stays precise when they are nearly equal.
    """
    (a1, a0), (b1, b0), (c1, c0), (d1, d0) = map(_split_high_low, (a, b, c, d))
    high = a1 * b1 - c1 * d1
    middle = a1 * b0 + a0 * b1 - c1 * d0 - c0 * d1
    low = a0 * b0 - c0 * d0
    upper = F.try_add(F.try_multiply(high, F.lit(_SPLIT_BASE)), middle)
    exact_result = F.try_add(F.try_multiply(upper, F.lit(_SPLIT_BASE)), low)
    # Falling back to double is safe: a term that overflows is too large for lower terms to cancel.
    approx_upper = F.coalesce(
        upper.cast("double"), high.cast("double") * _SPLIT_BASE + middle
    )
    return F.coalesce(exact_result.cast("double"), approx_upper * _SPLIT_BASE + low)

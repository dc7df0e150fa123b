"""Column expressions over feature vectors, always computed in double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, expr, lit, when, zip_with

# Sums with more terms than this do not fit in a single codegen method.
MAX_UNROLLED_RANK = 24


def dot(left: str, right: str, max_rank: int | None = None) -> Column:
    """Return the dot product of two equal-length array columns, or null if either is null.

    Higher-order functions are interpreted, so when the vectors are known to be short the sum is
    unrolled to stay within codegen. Both forms add the terms in the same order.
    """
    if max_rank is None or max_rank > MAX_UNROLLED_RANK:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)
    terms = [
        f"nvl(double(get({left}, {i})) * get({right}, {i}), 0D)"
        for i in range(max_rank)
    ]
    both_not_null = col(left).isNotNull() & col(right).isNotNull()
    return when(both_not_null, expr(" + ".join(["0D", *terms])))

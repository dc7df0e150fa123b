"""Column expressions that convert amounts to ratings and scores."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, length, lit, when

# Minimum amount for a player to count as paying in a game.
PAYMENT_THRESHOLD = 1000.0


def is_paying(amount: Column, threshold: float = PAYMENT_THRESHOLD) -> Column:
    """Check ``amount >= threshold``, excluding NaN, which Spark orders above all other numbers."""
    return (amount >= threshold) & ~isnan(amount)


def binary_rating(amount: Column, threshold: float = PAYMENT_THRESHOLD) -> Column:
    """Return 1.0 if the amount meets the payment threshold and 0.0 if it does not."""
    return is_paying(amount, threshold).cast("double")


def bucketize(value: Column, boundaries: Iterable[float]) -> Column:
    """Return the bucket index: the count of boundaries strictly below the value, with repeats."""
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(0))


def power_of_two_bucket(count: Column) -> Column:
    """Round a count down to the nearest power of two. Zero maps to 0."""
    return when(count > 0, F.pow(2, length(F.bin(count)) - 1)).otherwise(0).cast("long")

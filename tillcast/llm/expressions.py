"""Native Spark column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash. A 64-bit hash would collide across the hundreds of billions of lines in a large corpus."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def lower_ascii(text: Column | str) -> Column:
    """Convert A to Z to lower case, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudo-random number in the open interval (0, 1), deterministic across retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return F.transform(F.array(value), body)[0]

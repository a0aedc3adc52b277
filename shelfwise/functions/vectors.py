"""Vector arithmetic on small, fixed-length array columns.

Sums are unrolled element by element because higher-order array functions do not support
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, sqrt

from shelfwise.functions.numeric import ratio_or_zero


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two vector columns in double precision."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size)))


def unit(vector: str, size: int) -> Column:
    """L2-normalize a vector, returning all zeros if its norm is 0."""
    norm = sqrt(dot(vector, vector, size))
    return array(*[ratio_or_zero(col(vector)[i], norm) for i in range(size)])


def seeded_vector(key: str, size: int, seed: int) -> Column:
    """Generate a pseudorandom vector with values in (0, 1], determined by the key and seed."""
    resolution = 2**20
    elements = (
        f"(pmod(xxhash64({key}, {seed}, {i}), {resolution}) + 1) / {resolution}"
        for i in range(size)
    )
    return expr(f"array({', '.join(elements)})").cast("array<float>")

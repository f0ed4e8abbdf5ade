"""Binary search as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, try_element_at, when


def count_leading(
    items: Column, max_size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array items that satisfy ``predicate``. All matching items must come first in the array."""
    strides = array(*(lit(1 << bit) for bit in reversed(range(max_size.bit_length()))))

    def advance(count: Column, stride: Column) -> Column:
        return when(
            predicate(try_element_at(items, count + stride)), count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)

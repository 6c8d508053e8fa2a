"""Binary search over sorted array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    get,
    lit,
    log2,
    sequence,
    when,
)

from pressmark.functions.columns import ColumnOrName, as_column


def count_below(
    sorted_array: ColumnOrName, value: ColumnOrName, inclusive: bool = False
) -> Column:
    """Count the elements less than ``value`` using binary search, including equal ones if ``inclusive`` is set."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate_count = count + call_function("shiftleft", lit(1), bit)
        element = get(sorted_array, candidate_count - 1)
        target = as_column(value)
        return when(
            element <= target if inclusive else element < target, candidate_count
        ).otherwise(count)

    highest_bit = log2(array_size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)

"""Column expressions for small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size, struct, transform


def array_pairs(array: Column | str) -> Column:
    """Return all two-element combinations of an array, as structs with ``earlier`` and ``later`` fields."""

    def pair_with_later_elements(element: Column, index: Column) -> Column:
        later_elements = F.slice(array, index + 2, size(array))
        return transform(
            later_elements,
            lambda later: struct(element.alias("earlier"), later.alias("later")),
        )

    return flatten(transform(array, pair_with_later_elements))

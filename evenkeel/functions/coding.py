"""Encode categorical values as integer codes and decode them. Strings are always matched exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_ordinal(value: Column, levels: Sequence) -> Column:
    """Return the zero-based index of ``value`` in ``levels``, or -1 if it is null or not found."""
    return (
        F.coalesce(F.array_position(F.lit(list(levels)), value).cast("int"), F.lit(0))
        - 1
    )


def element_at_index(elements: Sequence, index: Column) -> Column:
    """Return the element at the zero-based ``index``, or null if it is out of bounds."""
    return F.get(F.lit(list(elements)), index)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is null or not found."""
    return element_at_index(list(mapping.values()), encode_ordinal(key, list(mapping)))


def ordinal_rank_or_null(value: Column, levels: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``levels``, or null if it is null or not found."""
    return map_lookup(value, {level: rank for rank, level in enumerate(levels)})


def swap_rare_classes(code: Column) -> Column:
    """Return a prediction that is correct only for class 0: swap codes 1 and 2, and increment higher codes."""
    return F.coalesce(map_lookup(code, {0: 0, 2: 1}), code + 1)

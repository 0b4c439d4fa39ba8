"""Scalar column helpers.

Every helper returns a Column built from Spark's own functions, so it stays
inside whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A slice file's name, compared without regard to case, starts with this
# prefix and ends with this suffix.
SLICE_PREFIX = "slice"
SLICE_SUFFIX = ".json"


def is_slice_name(name: Column | str) -> Column:
    """True when a file name is a slice of the dump, ignoring case."""
    lowered = F.lower(F.col(name) if isinstance(name, str) else name)
    return lowered.startswith(SLICE_PREFIX) & lowered.endswith(SLICE_SUFFIX)


def parse_index_list(text: Column | str) -> Column:
    """``"3,1"`` -> ``[3, 1]``; an empty or NULL field is an empty list, never ``[0]``."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.filter(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.trim(x) != "")
    return F.transform(parts, lambda x: F.trim(x).cast("int"))


def format_index_list(items: Column | str) -> Column:
    """``[3, 1]`` -> ``"3,1"``; an empty list gives the empty string."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.transform(c, lambda x: x.cast("string")), ",")


def pad_fields(values: Column, width: int) -> Column:
    """Pad an ``array<string>`` with empty strings up to ``width`` fields.

    ``concat_ws`` skips NULLs, so padding must use empty strings.
    """
    missing = F.greatest(F.lit(0), F.lit(width) - F.size(values))
    return F.concat(values, F.array_repeat(F.lit(""), missing))


def pool_order_key(seed: int | Column, query_id: Column, idx: Column) -> Column:
    """Per-query permutation key: lower-case hex md5 of ``'<seed>:<query>:<idx>'``."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat_ws(":", seed_col.cast("string"), query_id.cast("string"), idx.cast("string")))


def sorted_values(pairs: Column, field: str) -> Column:
    """Sort an array of structs by all of its fields in order and keep one field."""
    return F.transform(F.array_sort(pairs), lambda x: x[field])

"""Column expressions shared by the operators (all JVM-side built-ins)."""

from seqrec.functions.columns import (
    format_index_list,
    is_slice_name,
    pad_fields,
    parse_index_list,
    pool_order_key,
    sorted_values,
)

__all__ = [
    "format_index_list",
    "is_slice_name",
    "pad_fields",
    "parse_index_list",
    "pool_order_key",
    "sorted_values",
]

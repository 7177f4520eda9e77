"""Column expressions shared by the operators and jobs."""

from widen.functions.columns import (
    json_object,
    json_scalar,
    normalised_text,
    nulls_last_struct,
    present_reasons,
    type_description,
)

__all__ = [
    "json_object",
    "json_scalar",
    "normalised_text",
    "nulls_last_struct",
    "present_reasons",
    "type_description",
]

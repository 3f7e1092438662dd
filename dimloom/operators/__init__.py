"""General DataFrame operators; none of them knows the sales model."""

from dimloom.operators.history import OPEN_END, as_of_lookup, with_validity
from dimloom.operators.keys import assign_keys, max_key
from dimloom.operators.latest import latest_per_key
from dimloom.operators.lookups import (
    code_lookup,
    code_table,
    lookup,
    one_per_key,
)
from dimloom.operators.profile import profile_columns

__all__ = [
    "OPEN_END",
    "as_of_lookup",
    "assign_keys",
    "code_lookup",
    "code_table",
    "latest_per_key",
    "lookup",
    "max_key",
    "one_per_key",
    "profile_columns",
    "with_validity",
]

"""Column-level building blocks shared by all coding operators."""

from lexicode.functions.lookup import delete_matching, key_flag, lookup_update, one_row_per_key
from lexicode.functions.scope import ALL, UNCODED, Scope, from_level, test_subset

__all__ = [
    "ALL",
    "UNCODED",
    "Scope",
    "delete_matching",
    "from_level",
    "key_flag",
    "lookup_update",
    "one_row_per_key",
    "test_subset",
]

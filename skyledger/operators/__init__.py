"""Reusable DataFrame operators."""

from skyledger.operators.changes import (
    Change,
    ChangeRejected,
    Guard,
    apply_all_or_nothing,
    delete,
    insert,
    update_from,
    update_where,
    with_ids,
)
from skyledger.operators.graph import connected_components, cycle_members, walk_to_root
from skyledger.operators.quality import (
    Reference,
    check,
    checks,
    not_null,
    orphans,
    orphans_of,
    primary_key,
    unique,
    with_defaults,
)
from skyledger.operators.ranking import extremes, top_n, top_n_per_group

__all__ = [
    "Change",
    "ChangeRejected",
    "Guard",
    "Reference",
    "apply_all_or_nothing",
    "check",
    "checks",
    "connected_components",
    "cycle_members",
    "delete",
    "extremes",
    "insert",
    "not_null",
    "orphans",
    "orphans_of",
    "primary_key",
    "top_n",
    "top_n_per_group",
    "unique",
    "update_from",
    "update_where",
    "walk_to_root",
    "with_defaults",
    "with_ids",
]

"""Reusable DataFrame operators for dimensional modelling."""

from dimforge.operators.bridge import bridge_weights, weight_for_count
from dimforge.operators.checks import check_domain, check_foreign_key, check_not_null, check_unique
from dimforge.operators.lookup import (
    anti_join_new_rows,
    denormalize,
    first_failure,
    lookup_columns,
    pick_one_per_group,
    update_from_join,
)
from dimforge.operators.ordering import assign_surrogate_keys, max_key, ordered_running_sum
from dimforge.operators.scd1 import diff_by_key, scd1_upsert
from dimforge.operators.snapshot import fill_open_milestones, milestone_keys, milestone_times

__all__ = [
    "anti_join_new_rows",
    "assign_surrogate_keys",
    "bridge_weights",
    "check_domain",
    "check_foreign_key",
    "check_not_null",
    "check_unique",
    "denormalize",
    "diff_by_key",
    "fill_open_milestones",
    "first_failure",
    "lookup_columns",
    "max_key",
    "milestone_keys",
    "milestone_times",
    "ordered_running_sum",
    "pick_one_per_group",
    "scd1_upsert",
    "update_from_join",
    "weight_for_count",
]

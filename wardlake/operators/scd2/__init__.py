"""Type 2 slowly changing dimensions (SCD2): tables that keep every version of each key.

A version is valid from `effective_start_date` to `effective_end_date`, inclusive. The open
version ends on 9999-12-31 and has `is_current` set.

Keys can be heavily skewed, with one key holding a third of all rows. Every operator therefore
aggregates to one row per key and date before applying window functions. This bounds a task's rows
per key by the number of dates rather than by the size of the table.
"""

from wardlake.operators.scd2.audit import change_log, differences, integrity_faults
from wardlake.operators.scd2.dimension import (
    CHANGE_ID,
    CURRENT,
    END,
    OPEN_END,
    START,
    Dimension,
)
from wardlake.operators.scd2.merges import (
    ACTION,
    Action,
    add_versions,
    applied_changes,
    backfill,
    decide,
    decide_feed,
    explain_changes,
    merge,
    merge_unguarded,
    rebuild_timelines,
    unusable_changes,
    usable_changes,
    versions_to_add,
    winning_changes,
)
from wardlake.operators.scd2.point_in_time import (
    as_of,
    snapshot,
    snapshots,
    validity_spans,
)
from wardlake.operators.scd2.versions import (
    current_versions,
    full_history,
    initial_versions,
    key_history,
    preferred_versions,
    repair,
)

__all__ = [
    "ACTION",
    "CHANGE_ID",
    "CURRENT",
    "END",
    "OPEN_END",
    "START",
    "Action",
    "Dimension",
    "add_versions",
    "applied_changes",
    "as_of",
    "backfill",
    "change_log",
    "current_versions",
    "decide",
    "decide_feed",
    "differences",
    "explain_changes",
    "full_history",
    "initial_versions",
    "integrity_faults",
    "key_history",
    "merge",
    "merge_unguarded",
    "preferred_versions",
    "rebuild_timelines",
    "repair",
    "snapshot",
    "snapshots",
    "unusable_changes",
    "usable_changes",
    "validity_spans",
    "versions_to_add",
    "winning_changes",
]

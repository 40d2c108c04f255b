"""Reprocess quarantined events that can be repaired."""

from pyspark.sql import functions as F

from orderloom.orders.changes import with_change_fields
from orderloom.orders.repair import repair_rejected
from orderloom.orders.schema import CHANGE_COLUMNS
from orderloom.storage.table import Table
from orderloom.streaming.state import LatestState


def replay_quarantine(
    quarantine: Table, recovered: Table, state: LatestState | None = None
) -> None:
    """Move repairable rows to the ``recovered`` change table and merge them into ``state``.

    The quarantine holds the output of ``build_quarantine_rows`` and retains its schema. Only rows
    written since the last replay are recovered, and they are committed before being removed from
    the quarantine. A failure at any point therefore neither loses nor duplicates rows, even if
    more rows are quarantined before the retry.
    """
    version = quarantine.version()
    is_valid = F.isnull("rejection_reason")
    if recovered.progress() < version:
        repaired_df = repair_rejected(
            quarantine.read_written_after(recovered.progress())
        )
        changes_df = with_change_fields(repaired_df.filter(is_valid))
        if state and not changes_df.isEmpty():
            state.merge(changes_df.select(*CHANGE_COLUMNS))
        recovered.append(
            changes_df.select(*CHANGE_COLUMNS, "original_reason"), progress=version
        )
    quarantine.replace(repair_rejected(quarantine.read(version)).filter(~is_valid))


def is_replay_unfinished(quarantine: Table, recovered: Table) -> bool:
    """Return whether a replay recovered rows but failed before removing them from quarantine."""
    if not recovered.version():
        return False
    return (
        quarantine.read_written_after(recovered.progress()).count()
        < quarantine.read().count()
    )

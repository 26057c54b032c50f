"""All waiting batches applied to the stored tables in one run."""

from __future__ import annotations

from rollcall.operators.audits import used_ids
from rollcall.plans.attendance_import import AttendanceImport
from rollcall.plans.maintenance import correct_pax_counts
from rollcall.plans.merges import OrgMerge, TypeMerge, UserMerge
from rollcall.plans.user_import import UserImport
from rollcall.sources.database import Database

#: The tables that a refresh can change.
CHANGED = ["users", "slack_users", "user_grants", "attendance", "event_instances", "series", "event_types", "orgs"]


def refresh(database: Database) -> None:
    """Imports attendance and users, merges users, event types and orgs, and corrects head counts.

    Each step works on the tables as the one before left them. All of it is
    committed at once, with rejected files and requests and the undo manifest.
    New ids are above those in use, dangling references included.
    """
    change = database.change()
    t = change.tables
    AttendanceImport(t, t["posts"], used_ids(t, "event_instances"), used_ids(t, "attendance")).apply(change)
    t = change.tables
    UserImport(t["users"], t["orgs"], t["user_rows"]).apply(change, used_ids(t, "users"))
    for merge in (UserMerge, TypeMerge, OrgMerge):
        merge(change.tables).apply(change)
    correct_pax_counts(change)
    change.commit()

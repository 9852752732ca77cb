"""General DataFrame operators, usable on any keyed table."""

from rentlake.operators.changes import apply_changes, changes
from rentlake.operators.latest import latest_per_key
from rentlake.operators.pivot import flag_columns, pivot_flags
from rentlake.operators.quality import expect, quality_report
from rentlake.operators.upsert import upsert

__all__ = ["apply_changes", "changes", "expect", "flag_columns", "latest_per_key", "pivot_flags", "quality_report", "upsert"]

"""Log task runs in the schema used by the ``playtrail.plans.operations`` reports."""

from __future__ import annotations

from datetime import datetime, timezone

from playtrail.plans.operations import FAILED, SUCCEEDED
from playtrail.sources.warehouse import Warehouse


def new_log_entry() -> tuple[int, datetime]:
    """Return an id and timestamp for a new log entry. The id is epoch microseconds, to avoid reading the log."""
    now = datetime.now(timezone.utc)
    return round(now.timestamp() * 1_000_000), now


class TaskRun:
    """Context manager that logs a run to the warehouse's ``task_runs``. Exceptions are logged and propagated."""

    def __init__(
        self,
        warehouse: Warehouse,
        task_name: str,
        trigger: str,
        after: TaskRun | None = None,
    ):
        self._warehouse = warehouse
        self._task_name = task_name
        self._trigger = trigger
        self._after = after
        self.id, self._started = new_log_entry()
        self.state = SUCCEEDED

    def __enter__(self) -> TaskRun:
        return self

    def __exit__(self, kind, error: BaseException | None, traceback) -> None:
        if error:
            self.state = FAILED
        self._warehouse.task_runs.append_row(
            run_id=self.id,
            parent_run_id=self._after and self._after.id,
            database_name=self._warehouse.name,
            task_name=self._task_name,
            scheduled_from=self._trigger,
            state=self.state,
            scheduled_time=self._started,
            completed_time=datetime.now(timezone.utc),
            error_message=error and str(error),
        )

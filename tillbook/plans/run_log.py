"""Run log for multi-stage pipelines, also used as the checkpoint for resuming a run."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillbook.sources.stored import Store

_SCHEMA = """
    stages array<struct<
        stage_number int, process_name string, status string, row_count bigint,
        started_at timestamp, completed_at timestamp
    >>
"""


class RunLog:
    """Records each status change as a new revision of `run_log`, preserving run history."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._document = store.document("run_log")

    def run(self, stages: Mapping[str, Callable[[], int]], resume: bool = True) -> None:
        """Run the stages in order. Each overwrites its own output and returns its row count.

        If `resume` is true and the last run did not finish, its completed stages are skipped.
        """
        last_run = (
            self._document.read()
            if self._document.exists()
            else {"run": 0, "stages": []}
        )
        completed = [
            stage for stage in last_run["stages"] if stage["status"] == "completed"
        ]
        run_id = last_run["run"]
        if not (resume and 0 < len(completed) < len(stages)):
            run_id, completed = run_id + 1, []

        for name, stage_fn in list(stages.items())[len(completed) :]:
            entry = {
                "stage_number": len(completed) + 1,
                "process_name": name,
                "started_at": _now(),
            }
            self._record(run_id, completed, entry, status="running")
            try:
                row_count = stage_fn()
            except Exception as error:
                self._record(
                    run_id, completed, entry, status="failed", error=str(error)
                )
                raise
            completed = self._record(
                run_id,
                completed,
                entry,
                status="completed",
                row_count=row_count,
                completed_at=_now(),
            )

    def read(self) -> DataFrame:
        """Return one row per stage of the latest run."""
        log = self._spark.read.json(
            self._document.current_file(), schema=_SCHEMA, multiLine=True
        )
        return log.selectExpr("inline(stages)")

    def _record(
        self, run_id: int, completed: list[dict], entry: dict, **status_fields
    ) -> list[dict]:
        stages = [*completed, {**entry, **status_fields}]
        self._document.write({"run": run_id, "stages": stages})
        return stages


def _now() -> str:
    return datetime.now(UTC).isoformat()

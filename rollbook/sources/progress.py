"""Track a run's completed stages so that a restart can skip them."""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import SparkSession

from rollbook.sources import files


class ProgressTracker:
    """Persists the ``finished`` stages of a run and their small results in a JSON file.

    A run with a different id, or with no id, starts by clearing the saved state, because it is
    about to overwrite the outputs recorded there as complete.
    """

    def __init__(
        self, spark: SparkSession, path: files.Path, run_id: str | None
    ) -> None:
        self._spark = spark
        self._path = path
        self._run_id = run_id
        self.finished: dict[str, list] = {}
        # Treat a missing or truncated state file as having no completed stages.
        with suppress(json.JSONDecodeError):
            state = json.loads(files.read_text(spark, path))
            if run_id is not None and state["run_id"] == run_id:
                self.finished = state["finished"]
        self._save()

    def record(self, stage: str, result: list) -> None:
        """Record that a stage has written all of its output."""
        self.finished[stage] = result
        self._save()

    def _save(self) -> None:
        state = {"run_id": self._run_id, "finished": self.finished}
        files.write_text(self._spark, self._path, json.dumps(state))

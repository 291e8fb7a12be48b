"""Persistent checkpoints for the completed stages of a pipeline run."""

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from wardlake.lake import Lake

log = logging.getLogger(__name__)

_DONE_SUFFIX = ".done"


class RunStopped(Exception):
    """Raised when a run has completed its `stop_after` stage."""


class RunLog:
    """Track completed stages so that a run restarted with the same ID can skip them.

    A stage is recorded after its tables are committed. A failure in between reruns that stage, so
    every stage must be idempotent. Omitting `run_id` starts a new run. `stop_after` stops the run
    once that stage is recorded, for example to inspect a merge before publishing.
    """

    def __init__(
        self, lake: Lake, run_id: str | None = None, stop_after: str | None = None
    ):
        self.run_id = run_id or uuid4().hex
        self._folder = lake.root / "runs" / self.run_id
        self._stop_after = stop_after

    def finished(self) -> set[str]:
        """Return the names of the completed stages."""
        return {
            name.removesuffix(_DONE_SUFFIX)
            for name in self._folder.names(f"*{_DONE_SUFFIX}")
        }

    def stage(self, name: str, job: Callable[..., object], *args: object) -> None:
        """Call `job(*args)` unless this run has already completed the stage `name`."""
        if name in self.finished():
            log.info("run %s: %s was finished before", self.run_id, name)
            self._stop_if_asked(name)
        else:
            job(*args)
            self.record(name)

    def record(self, name: str) -> None:
        """Write the completion marker for the stage `name`."""
        (self._folder / f"{name}{_DONE_SUFFIX}").create_text(
            datetime.now(timezone.utc).isoformat()
        )
        log.info("run %s: finished %s", self.run_id, name)
        self._stop_if_asked(name)

    def _stop_if_asked(self, name: str) -> None:
        if name == self._stop_after:
            raise RunStopped(f"run {self.run_id} stopped after {name}")

"""Running the steps of a job in order, with retries and a log of what happened."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A named step; ``run`` returns the rows it made, if it counts any."""

    name: str
    run: Callable[[], int | None]
    attempts: int = 1
    pause_seconds: float = 0


@dataclass(frozen=True)
class StepResult:
    step: str
    attempts: int
    status: str
    rows: int | None = None


def run_steps(steps: list[Step]) -> tuple[list[StepResult], Exception | None]:
    """Run steps until one fails for good; returns one result per step and that failure.

    A step is 'done', 'failed', or 'skipped' when an earlier one failed. A step is
    tried again from its beginning, so it must be safe to repeat.
    """
    results: list[StepResult] = []
    failure: Exception | None = None
    for step in steps:
        if failure is not None:
            results.append(StepResult(step.name, 0, "skipped"))
            continue
        for attempt in range(1, step.attempts + 1):
            try:
                results.append(StepResult(step.name, attempt, "done", step.run()))
                break
            except Exception as error:
                log.warning("step %s failed (attempt %d of %d)", step.name, attempt, step.attempts, exc_info=True)
                if attempt == step.attempts:
                    failure = error
                    results.append(StepResult(step.name, attempt, "failed"))
                else:
                    time.sleep(step.pause_seconds)
    return results, failure

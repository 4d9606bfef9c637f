"""Log one ``key=value`` line per stage, with its status, metrics and duration."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("coverlake")

Metrics = dict[str, int]


@contextmanager
def logged_stage(layer: str) -> Iterator[Metrics]:
    """Yield a metrics dict and log it on exit, whether the block succeeds or fails."""
    metrics: Metrics = {}
    start_time = time.monotonic()
    level, status = logging.ERROR, "FAILED"
    try:
        yield metrics
        level, status = logging.INFO, "SUCCESS"
    finally:
        elapsed_seconds = f"{time.monotonic() - start_time:.1f}"
        fields = {
            "LAYER": layer,
            "STATUS": status,
            **metrics,
            "SECONDS": elapsed_seconds,
        }
        log.log(level, " ".join(f"{key}={value}" for key, value in fields.items()))

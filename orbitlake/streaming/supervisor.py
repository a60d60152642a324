"""Automatic restarts and graceful shutdown for streaming jobs."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from orbitlake.streaming.batches import StreamJob

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RestartPolicy:
    """Limit on consecutive restarts (None for unlimited) and exponential backoff settings.

    The backoff doubles with each failure. A run lasting at least `healthy_after_s` resets the
    failure count and the backoff.
    """

    max_restarts: int | None = None
    first_pause_s: float = 5.0
    max_pause_s: float = 300.0
    healthy_after_s: float = 600.0


def supervise(
    start_job: Callable[[], StreamJob],
    policy: RestartPolicy = RestartPolicy(),
    stop_event: threading.Event | None = None,
    *,
    until_caught_up: bool = False,
) -> int:
    """Run a job, restarting it from its checkpoint on failure, and return the restart count.

    Stops when the job finishes, when `stop_event` is set or, with `until_caught_up`, once all
    available data is processed. Configuration and query plan errors are not retryable and are
    raised immediately.
    """
    stop_event = stop_event or threading.Event()
    restarts = 0
    failures = 0
    backoff_s = policy.first_pause_s
    while not stop_event.is_set():
        start_time = time.monotonic()
        try:
            with start_job() as job:
                if until_caught_up:
                    job.catch_up()
                else:
                    job.wait(stop_event)
            break
        except (StreamingQueryException, Py4JJavaError):
            if time.monotonic() - start_time >= policy.healthy_after_s:
                failures, backoff_s = 0, policy.first_pause_s
            if policy.max_restarts is not None and failures >= policy.max_restarts:
                raise
            _log.exception("the stream failed; restarting in %.0f s", backoff_s)
        stop_event.wait(backoff_s)
        restarts = restarts + 1
        failures = failures + 1
        backoff_s = min(2 * backoff_s, policy.max_pause_s)
    return restarts


@contextmanager
def interrupt_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

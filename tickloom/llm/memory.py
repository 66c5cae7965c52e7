"""Release unused memory from idle Python workers to the operating system.

Spark reuses workers across tasks, and their allocators retain memory allocated for arrays in earlier tasks. In a job
with several operators, idle workers can therefore hold more memory than active ones.
"""

import ctypes
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

# A task that starts within this interval of the previous one reuses its memory.
_IDLE_SECONDS = 0.5

_pending_timers: list[threading.Timer] = []


@contextmanager
def released_when_idle() -> Iterator[None]:
    """Release unused process memory shortly after the context exits, unless it is entered again first."""
    while _pending_timers:
        _pending_timers.pop().cancel()
    yield
    timer = threading.Timer(_IDLE_SECONDS, _release)
    timer.daemon = True
    timer.start()
    _pending_timers.append(timer)


def _release() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)

"""Memory that lasts as long as a Python worker on an executor."""

from __future__ import annotations

import sys
import types


def worker_memory(name: str) -> dict:
    """A dictionary that tasks of the same worker process share.

    Only for values that can be computed again, such as loaded vocabulary files and their results.
    """
    home = sys.modules.setdefault("_seasonwise_worker_memory", types.ModuleType("_seasonwise_worker_memory"))
    return home.__dict__.setdefault(name, {})

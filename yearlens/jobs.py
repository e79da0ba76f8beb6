"""Catalogue of the named jobs, for the command line and for callers that pick jobs by name.

A job is any public function of the modules below that needs only a session and a folder of
tables, and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from yearlens.plans import (attendance, compare, export_lines, history, incidents, ingest, models, nearby,
                            sketches, typed_series, updates)
from yearlens.streaming import change_counts
from yearlens.streaming import updates as stream_updates
from yearlens.streaming import yearly_report as stream_report

MODULES = (export_lines, typed_series, incidents, attendance, compare, updates, ingest, sketches,
           models, nearby, history, stream_updates, change_counts, stream_report)


def jobs_of(module: ModuleType) -> dict[str, Callable]:
    """The jobs that a module defines, by function name."""
    found = {}
    for name, function in vars(module).items():
        if inspect.isfunction(function) and function.__module__ == module.__name__ and name[0] != "_":
            signature = inspect.signature(function)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if needed == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[name] = function
    return found


JOBS = {name: job for module in MODULES for name, job in jobs_of(module).items()}

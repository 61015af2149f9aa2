"""Shipping task-side Python helpers to executors.

Functions given to mapInPandas or pandas UDFs are normally pickled by
reference to their module, which then has to be importable on every
executor.  Registering the module for pickling by value sends the helper's
code with the task instead, so the helpers run even where this package is
not installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    """Pickle the functions of module `name` by value from now on."""
    cloudpickle.register_pickle_by_value(sys.modules[name])

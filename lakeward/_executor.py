"""Make modules with executor-side Python code travel with the tasks.

Functions of a registered module are pickled by value, so Python workers can
run them even where the package is not installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

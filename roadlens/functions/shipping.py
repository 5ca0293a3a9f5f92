"""Make Python code that runs inside Spark tasks independent of how the
package is installed on the executors.

Functions passed to ``mapInPandas`` are pickled; by default functions of an
importable module are pickled by reference and must be importable on every
executor. Registering a module for pickling by value ships the code itself
with each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Make this package's Python code travel with the Spark tasks that need it.

Functions handed to ``mapInArrow`` are pickled
on the driver and rebuilt in executor Python workers.  Registering the package
for pickling by value sends the code itself rather than a module name, so
executors need not have the package installed.
"""

from __future__ import annotations

_registered = False


def ship_with_tasks() -> None:
    """Register the package for pickling by value (idempotent)."""
    global _registered
    if _registered:
        return
    from pyspark import cloudpickle

    import marquee

    cloudpickle.register_pickle_by_value(marquee)
    _registered = True

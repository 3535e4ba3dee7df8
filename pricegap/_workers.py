"""Make this package's Python code available to Spark's Python workers.

Functions and data-source classes that run on executors are pickled by value, so workers need
neither the package installed nor this repository on their path.
"""

from pyspark import cloudpickle

import pricegap

_done = False


def ship_code() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(pricegap)
        _done = True

"""Serialize Python code and objects for executors that do not have this package installed."""

from __future__ import annotations

import pickle
from types import ModuleType

from pyspark import Broadcast, SparkContext, cloudpickle

MAX_BROADCAST_BYTES = 256 << 20


def register_pickle_by_value(package: ModuleType) -> None:
    """Register a package for pickling by value, so its functions and classes are serialized with tasks using them."""
    cloudpickle.register_pickle_by_value(package)


def broadcast_object(value: object) -> Broadcast:
    """Broadcast an object together with its class definition.

    Spark's built-in broadcast pickles classes by reference, which requires workers to import them.
    Every Python worker holds a copy, so an object larger than ``MAX_BROADCAST_BYTES`` raises ``ValueError``.
    """
    pickled = cloudpickle.dumps(value)
    if len(pickled) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"This {type(value).__name__} is too large to broadcast. Let it open its data on first use."
        )
    return SparkContext.getOrCreate().broadcast(_PickledObject(pickled))


class _PickledObject:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)

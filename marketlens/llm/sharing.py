"""Small models sent to every worker once."""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame


def share(df: DataFrame, thing: object) -> Broadcast:
    """Broadcast ``thing`` with its class, so that workers need not have this library."""
    return df.sparkSession.sparkContext.broadcast({"pickled": cloudpickle.dumps(thing)})


def held(shared: Broadcast):
    """What :func:`share` sent; a worker unpacks it once and keeps what the object caches."""
    box = shared.value
    if "thing" not in box:
        box["thing"] = pickle.loads(box.pop("pickled"))
    return box["thing"]

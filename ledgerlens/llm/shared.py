"""What all tasks of an operator need: models, and column names that are still free."""

from __future__ import annotations

import pickle
from collections.abc import Iterable
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from ledgerlens.session import ship_package


class Shared:
    """A value that goes to each executor once.

    It is sent together with the code of its classes, so workers can read it without this package on their path.
    """

    def __init__(self, spark: SparkSession, value: object):
        ship_package()
        self.sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> object:
        return pickle.loads(self.sent.value)


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores after it if ``columns`` has it already."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name

"""Positions and running totals over all rows in an order, without a task that holds them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerlens.llm.blocks import long_array
from ledgerlens.session import reliable_checkpoint, ship_package


def running_total(rows: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the sum of column ``value`` (long, not null) up to each row.

    The rows are dealt to range partitions and saved.  One number for each partition, its sum, goes
    to the driver; each task then adds what lies before its partition.  ``order`` should tell rows
    apart, or a large group of equals stays in one partition.
    """
    ship_package()
    part = f"{name}_part"
    dealt = reliable_checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(part, F.spark_partition_id()))
    sums = sorted((row[0], row[1]) for row in dealt.groupBy(part).agg(F.sum(value)).collect())
    before = dict(zip((p for p, _ in sums), np.cumsum([0, *(n for _, n in sums)]).tolist()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = before[batch[part][0].as_py()] if total is None else total
                sums = total + np.cumsum(batch[value].to_numpy(zero_copy_only=False))
                total = int(sums[-1])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], long_array(sums)], [*batch.schema.names[:-1], name])

    return dealt.mapInArrow(add, StructType(dealt.schema.fields[:-1]).add(name, LongType()))

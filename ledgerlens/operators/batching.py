"""Batches of bounded concurrency over a queue of (pos, value) rows.

Rows are numbered 1, 2, ... in pos order over the whole table and cut into
batches of ``size``.  The batched map then range-partitions whole batches over
at most ``max_tasks`` tasks; inside a task the batches run one after another,
each with at most ``size`` calls of ``f`` in flight.  So at most
``size * max_tasks`` calls run at once across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import number_rows
from ledgerlens.session import reliable_checkpoint, ship_package, shuffle_partitions

RESULT_SCHEMA = "pos long, value int, batch_no long, result int"


def multiply_by_100(value: int) -> int:
    """The default per-value function."""
    return value * 100


def check_size(size: int) -> int:
    if not isinstance(size, int) or size <= 0:
        raise ValueError(f"batch size must be a positive integer, got {size!r}")
    return size


def assign_batches(queue: DataFrame, size: int = 4, pos: str = "pos",
                   n_buckets: int | None = None) -> DataFrame:
    """(pos, row_no, batch_no): row_no counts rows in pos order, batch_no = (row_no - 1) div size."""
    check_size(size)
    numbered = number_rows(queue, pos, "row_no", n_buckets)
    return numbered.withColumn("batch_no", F.floor((F.col("row_no") - 1) / F.lit(size)).cast("long"))


def run_batches(pdf: pd.DataFrame, f: Callable[[int], int], pool: ThreadPoolExecutor) -> pd.DataFrame:
    """Apply ``f`` batch by batch; a batch starts only when the previous one has finished.

    The first failing call raises before any later batch is submitted.  Null
    values give null results without calling ``f``.
    """
    results: list = [None] * len(pdf)
    values = pdf["value"].tolist()
    batch_nos = pdf["batch_no"].to_numpy()
    start = 0
    while start < len(pdf):
        end = start
        while end < len(pdf) and batch_nos[end] == batch_nos[start]:
            end += 1
        futures = {
            i: pool.submit(f, int(values[i]))
            for i in range(start, end)
            if values[i] is not None and not pd.isna(values[i])
        }
        for i, fut in futures.items():
            results[i] = fut.result()
        start = end
    out = pdf[["pos", "value", "batch_no"]].copy()
    out["value"] = out["value"].astype("Int32")
    out["result"] = pd.array(results, dtype="Int32")
    return out


def apply_in_batches(batches: DataFrame, f: Callable[[int], int], size: int,
                     max_tasks: int | None = None) -> DataFrame:
    """Run ``f`` over rows carrying (pos, value, batch_no); output keeps ascending pos.

    Whole batches are range-partitioned by batch_no and sorted by pos inside
    each task, so the output partitions are already in pos order and no sort
    (whose sampling pass would call ``f`` a second time) follows.
    """
    check_size(size)
    ship_package()
    tasks = max_tasks or shuffle_partitions(batches.sparkSession)
    placed = (
        batches.select("pos", "value", "batch_no")
        .repartitionByRange(tasks, "batch_no")
        .sortWithinPartitions("pos")
    )

    def per_task(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        with ThreadPoolExecutor(max_workers=size) as pool:
            for pdf in chunks:
                if carry is not None:
                    pdf = pd.concat([carry, pdf], ignore_index=True)
                if pdf.empty:
                    continue
                last = pdf["batch_no"].iloc[-1]
                ready = pdf[pdf["batch_no"] != last]
                carry = pdf[pdf["batch_no"] == last].reset_index(drop=True)
                if len(ready):
                    yield run_batches(ready.reset_index(drop=True), f, pool)
            if carry is not None and len(carry):
                yield run_batches(carry, f, pool)

    return placed.mapInPandas(per_task, RESULT_SCHEMA)


def batched_map(queue: DataFrame, f: Callable[[int], int] = multiply_by_100, size: int = 4,
                max_tasks: int | None = None, n_buckets: int | None = None) -> DataFrame:
    """(pos, value, batch_no, result = f(value)) for every queued row, in ascending pos.

    The numbered queue is checkpointed (reliable, in the shared checkpoint
    folder): the range partitioning samples it and then reads it again, and a
    task lost while calling ``f`` re-reads its input instead of recomputing
    the numbering.
    """
    check_size(size)
    numbered = assign_batches(queue.select("pos", "value"), size, "pos", n_buckets)
    numbered = reliable_checkpoint(numbered.select("pos", "value", "batch_no"))
    return apply_in_batches(numbered, f, size, max_tasks)

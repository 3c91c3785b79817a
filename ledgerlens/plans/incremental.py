"""Audits and statistics that advance in rounds over stored state.

A round reads only rows added since the previous round and folds them into a
small stored state; re-running a finished round rewrites its own partition with
the same rows, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import stamp_column
from ledgerlens.operators.calls import ntz_literal
from ledgerlens.operators.ordered import prior_max, split_points, with_bucket
from ledgerlens.session import reliable_checkpoint

_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of ``column`` present in ``df`` (idempotent per round)."""
    df.write.mode("overwrite").options(**_DYNAMIC).partitionBy(column).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# A bucket at most this large is sorted directly when looking for the k-th id.
DIRECT_SELECT_ROWS = 100_000


def lower_median_id(log: DataFrame, id_col: str = "entry_id") -> int | None:
    """The lower median of the distinct non-null ids, found exactly without a global sort.

    Ids are bucketed by split points; bucket counts locate the bucket holding
    the wanted rank, and the search narrows into that bucket until it holds at
    most ``DIRECT_SELECT_ROWS`` ids, which are then sorted.
    """
    ids = log.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    total = ids.count()
    if total == 0:
        return None
    rank = (total + 1) // 2
    part, size = ids, total
    while size > DIRECT_SELECT_ROWS:
        splits = split_points(part, id_col, 64)
        if not splits:
            break
        b = with_bucket(part, id_col, splits=splits)
        counts = sorted(
            (r["_bucket"], r["n"]) for r in b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
        )
        seen = 0
        for bucket, n in counts:
            if seen + n >= rank:
                part, size, rank = b.where(F.col("_bucket") == bucket).drop("_bucket"), n, rank - seen
                break
            seen += n
        if len(counts) == 1:
            break
    row = part.orderBy(id_col).offset(rank - 1).limit(1).first()
    return int(row[id_col])


def audit_round(spark: SparkSession, log: DataFrame, state_path: str, round_no: int,
                upto_id: int | None, id_col: str = "entry_id", date_col: str = "entry_date") -> None:
    """Audit rows with id above the stored high-water id (and at most ``upto_id``).

    The state per round is (round, max_id, max_date, ids): the highest id and
    latest date seen so far and the ids flagged in the round.  New rows all
    have larger ids than earlier rounds, so earlier rows can flag them but never
    the reverse; the stored latest date carries that in.
    """
    clean = log.where(F.col(id_col).isNotNull() & F.col(date_col).isNotNull())
    prev_id, prev_date = None, None
    if _exists(spark, f"{state_path}/marks"):
        marks = spark.read.schema("max_id long, max_date date, round int").parquet(f"{state_path}/marks").where(
            F.col("round") < round_no
        )
        last = marks.orderBy(F.col("round").desc()).limit(1).collect()
        if last:
            prev_id, prev_date = last[0]["max_id"], last[0]["max_date"]
    new = clean
    if prev_id is not None:
        new = new.where(F.col(id_col) > F.lit(prev_id))
    if upto_id is not None:
        new = new.where(F.col(id_col) <= F.lit(upto_id))
    per_id = new.groupBy(id_col).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    flagged = prior_max(per_id, id_col, "_hi", "_prior")
    carry = F.lit(prev_date).cast("date")
    flagged = flagged.withColumn("_limit", F.greatest(F.col("_prior"), carry)).where(
        F.col("_lo") < F.col("_limit")
    )
    replace_partitions(flagged.select(id_col).withColumn("round", F.lit(round_no)), f"{state_path}/flagged", "round")
    seen = new.agg(F.max(id_col).alias("max_id"), F.max(date_col).alias("max_date")).first()
    max_id = seen["max_id"] if seen["max_id"] is not None else prev_id
    max_date = max([d for d in (seen["max_date"], prev_date) if d is not None], default=None)
    mark = spark.createDataFrame([(round_no, max_id, max_date)], "round int, max_id long, max_date date")
    replace_partitions(mark, f"{state_path}/marks", "round")


def flagged_ids(spark: SparkSession, state_path: str, id_col: str = "entry_id") -> DataFrame:
    """All ids flagged so far with the round that flagged them, ascending."""
    return (
        spark.read.schema(f"{id_col} long, round int").parquet(f"{state_path}/flagged")
        .groupBy(id_col).agg(F.min("round").cast("int").alias("round"))
        .orderBy(id_col)
    )


def refresh_history(calls: DataFrame, dates: list | DataFrame | None, history_path: str, run_at) -> None:
    """Recompute per-operator counts of ``dates`` and replace only those date partitions.

    History is Parquet partitioned by date; partitions of other dates are left
    alone, and an empty ``dates`` list changes nothing.  ``None`` means every
    non-null call date and every date in the history.  Each refreshed date also
    gets a row with a count of 0, which readers skip: it replaces the partition
    of a date that no longer has calls.
    """
    spark, refreshed = calls.sparkSession, None
    if isinstance(dates, list) and not dates:
        return
    chosen = calls.where(F.col("call_date").isNotNull())
    if isinstance(dates, DataFrame):
        chosen = chosen.join(dates.select("call_date"), "call_date", "left_semi")
    elif dates is not None:
        chosen = chosen.where(F.col("call_date").isin(dates))
    counts = (
        chosen
        .groupBy(F.col("call_date").alias("date"), "oper_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("stat_date_time", stamp_column(run_at))
    )
    if isinstance(dates, DataFrame):
        refreshed = dates.select(F.col("call_date").alias("date")).distinct()
    elif dates is not None:
        refreshed = spark.createDataFrame([(d,) for d in dates], "date date")
    elif _exists(spark, history_path):
        refreshed = reliable_checkpoint(read_history(spark, history_path).select("date").distinct())
    if refreshed is not None:
        counts = counts.unionByName(refreshed.select(
            "date", F.lit(None).cast(counts.schema["oper_id"].dataType).alias("oper_id"),
            F.lit(0).cast("long").alias("count"), stamp_column(run_at).alias("stat_date_time")))
    replace_partitions(counts, history_path, "date")


HISTORY_SCHEMA = "oper_id int, count long, stat_date_time string, date date"


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    h = spark.read.schema(HISTORY_SCHEMA).parquet(history_path).where(F.col("count") > 0)
    return h.select("date", "oper_id", F.col("count").cast("long"), "stat_date_time")


MAX_LISTED_DATES = 10_000


def dates_received_after(calls: DataFrame, after) -> list | DataFrame:
    """Distinct non-null call dates having a call received after ``after``.

    Up to ``MAX_LISTED_DATES`` days come back as a list (pushed into scans as an
    ``IN`` filter); more come back as a checkpointed one-column frame.
    """
    late = calls.where((F.col("received_at") > ntz_literal(after)) & F.col("call_date").isNotNull())
    days = late.select("call_date").distinct()
    rows = days.limit(MAX_LISTED_DATES + 1).collect()
    if len(rows) <= MAX_LISTED_DATES:
        return sorted(r[0] for r in rows)
    return reliable_checkpoint(days)


def incremental_refresh(spark: SparkSession, calls: DataFrame, history_path: str, state_path: str,
                        run_at) -> list | DataFrame | None:
    """Recompute only dates that received calls since the stored high-water arrival time.

    The first run (no state) computes every date.  The latest received_at is
    read first and only calls up to it are counted, so calls that arrive during
    the run are left for the next one.  It is stored after the history is written.
    """
    top = calls.agg(F.max("received_at")).first()[0]
    if top is not None:
        calls = calls.where(F.col("received_at") <= ntz_literal(top))
    high = None
    if _exists(spark, f"{state_path}/high_water"):
        row = spark.read.parquet(f"{state_path}/high_water").agg(F.max("received_at").alias("h")).first()
        high = row["h"]
    dates = None if high is None else dates_received_after(calls, high)
    refresh_history(calls, dates, history_path, run_at)
    spark.createDataFrame([(top,)], "received_at timestamp_ntz").write.mode("append").parquet(f"{state_path}/high_water")
    return dates


"""Global order without a single partition.

Several operators are defined over one total order: "every earlier id", "the
next value", "rows numbered 1, 2, ...".  A window with ``orderBy`` and no
``partitionBy`` would send every row to one task.  Instead rows get an
order-preserving bucket from split points computed once, the window runs inside
each bucket, and each bucket is reduced to one summary row.  Only those few
summary rows (one per bucket, a number the caller bounds) are combined in an
unpartitioned window and joined back by broadcast.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import shuffle_partitions

MAX_BUCKETS = 1024

# Fine buckets: each coarse bucket of a numeric or date key is cut into up to this many
# equal-width pieces, so a window partition holds about ROWS_PER_BUCKET rows however
# large the table grows; the per-bucket tables stay within MAX_BUCKETS * MAX_FINE rows.
MAX_FINE = 256
ROWS_PER_BUCKET = 2_000_000

_QUANTILE_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType,
)


def default_buckets(spark) -> int:
    """Four buckets per shuffle partition, capped so the summary table stays small."""
    return max(1, min(MAX_BUCKETS, 4 * shuffle_partitions(spark)))


def split_points(df: DataFrame, column: str, n_buckets: int, seed: int = 17) -> list:
    """Up to ``n_buckets - 1`` sorted, distinct split values of ``column``."""
    return split_points_and_count(df, column, n_buckets, seed)[0]


def split_points_and_count(df: DataFrame, column: str, n_buckets: int, seed: int = 17) -> tuple[list, int]:
    """Split values of ``column`` (see ``split_points``) and the number of non-null values, in one pass.

    Numeric and date columns use ``percentile_approx`` (one aggregation pass, a
    bounded result).  Other orderable types (text) use a sample whose expected
    size is about 64 values per bucket.  Split points only balance the buckets;
    correctness never depends on them.
    """
    dtype = df.schema[column].dataType
    values = df.select(column).where(F.col(column).isNotNull())
    if n_buckets <= 1:
        return [], values.count()
    if isinstance(dtype, _QUANTILE_TYPES):
        pct = [i / n_buckets for i in range(1, n_buckets)]
        accuracy = max(10000, 20 * n_buckets)
        row = values.agg(
            F.percentile_approx(column, pct, accuracy).alias("q"), F.count(F.lit(1)).alias("n")
        ).first()
        points = [p for p in (row["q"] or []) if p is not None]
        total = int(row["n"])
    else:
        total = values.count()
        if total == 0:
            return [], 0
        fraction = min(1.0, 64.0 * n_buckets / total)
        sample = sorted(r[0] for r in values.sample(False, fraction, seed).collect())
        step = max(1, len(sample) // n_buckets)
        points = sample[step::step]
    return sorted(set(points)), total


def bucket_of(col: Column, splits: list) -> Column:
    """Bucket index of ``col``: bucket i holds splits[i-1] <= value < splits[i].

    Built as a balanced tree of ``when`` expressions, so each row costs
    log2(len(splits)) comparisons inside generated code.  Works for any
    orderable type.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(splits[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(splits))


def number_below(starts: Column, value: Column, most: int) -> Column:
    """How many elements of ``starts``, a sorted array of at most ``most``, are at or below ``value``; a binary search."""
    steps = F.lit([1 << b for b in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= value, at + step).otherwise(at))


def _finer_texts(df: DataFrame, column: str, splits: list, fine: int, total: int, seed: int = 23) -> list[str]:
    """Split points for a text column, up to ``fine`` for each stretch between neighbouring ``splits``.

    Each stretch has its own sample, about 64 values for each new point.  A value counts once, so one
    that is repeated over and over takes no room.
    """
    drawn = df.where(F.col(column).isNotNull()).sample(False, min(1.0, 64.0 * fine * (len(splits) + 1) / total), seed)
    sampled = drawn.groupBy(bucket_of(F.col(column), splits).alias("stretch")).agg(F.array_sort(F.collect_set(column)).alias("texts"))
    step = F.greatest(F.lit(1), F.ceil(F.size("texts") / fine))
    points = sampled.select("stretch", F.filter("texts", lambda _, i: i % step == 0).alias("points")).collect()
    return sorted({*splits, *(p for row in points for p in row["points"])})


@dataclass
class OrderedBuckets:
    """An order-preserving map from key values to bucket numbers 0 .. count - 1.

    Coarse buckets come from quantile split points.  For numeric and date keys
    each coarse bucket [lo, hi) is further cut into ``fine`` equal-width pieces
    by linear interpolation, which keeps the map monotone (so buckets stay in
    key order) while letting the bucket count follow the row count.  Text has
    no widths; a large table gets ``many`` split points instead, which are searched
    as a sorted list.
    """

    splits: list
    fine: int = 1
    low: object = None
    high: object = None
    kind: str | None = None
    total: int | None = None
    many: bool = False

    @property
    def count(self) -> int:
        return (len(self.splits) + 1) * self.fine

    def _number(self, col: Column) -> Column:
        return F.unix_date(col).cast("double") if self.kind == "date" else col.cast("double")

    def _as_number(self, value) -> float:
        if self.kind == "date":
            return float((value - _EPOCH).days)
        return float(value)

    def expr(self, col: Column) -> Column:
        if self.many:
            return number_below(F.from_json(F.lit(json.dumps(self.splits)), "array<string>"), col, len(self.splits))
        if self.fine <= 1:
            return bucket_of(col, self.splits)
        bounds = [self._as_number(v) for v in [self.low, *self.splits, self.high]]
        x = self._number(col)
        fine = self.fine

        def leaf(i: int) -> Column:
            lo, hi = bounds[i], bounds[i + 1]
            width = hi - lo
            if width <= 0:
                return F.lit(i * fine)
            piece = F.floor((x - F.lit(lo)) * F.lit(fine / width))
            piece = F.least(F.greatest(piece, F.lit(0)), F.lit(fine - 1))
            return (F.lit(i * fine) + piece).cast("int")

        def build(lo: int, hi: int) -> Column:
            if lo == hi:
                return leaf(lo)
            mid = (lo + hi) // 2
            return F.when(col < F.lit(self.splits[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

        return build(0, len(self.splits))


_EPOCH = _dt.date(1970, 1, 1)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def plan_buckets(df: DataFrame, column: str, n_buckets: int | None = None,
                 max_fine: int | None = None, rows_per_bucket: int | None = None) -> OrderedBuckets:
    """Buckets for ``column``: quantile split points, refined in proportion to the row count.

    One aggregation pass returns the split points, the count and the range.
    ``max_fine`` and ``rows_per_bucket`` default to the module settings.
    """
    n = n_buckets or default_buckets(df.sparkSession)
    max_fine = MAX_FINE if max_fine is None else max_fine
    rows_per_bucket = ROWS_PER_BUCKET if rows_per_bucket is None else rows_per_bucket
    dtype = df.schema[column].dataType
    if not isinstance(dtype, _NUMERIC + (T.DateType,)) or max_fine <= 1 or n <= 1:
        splits, total = split_points_and_count(df, column, n)
        wanted = math.ceil(total / rows_per_bucket)
        if not isinstance(dtype, T.StringType) or wanted <= n or max_fine <= 1 or n <= 1:
            return OrderedBuckets(splits, total=total)
        splits = _finer_texts(df, column, splits, min(max_fine, math.ceil(2 * wanted / n)), total)
        return OrderedBuckets(splits, total=total, many=True)
    values = df.select(column).where(F.col(column).isNotNull())
    pct = [i / n for i in range(1, n)]
    row = values.agg(
        F.percentile_approx(column, pct, max(10000, 20 * n)).alias("q"),
        F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"),
    ).first()
    splits = sorted({p for p in (row["q"] or []) if p is not None})
    total = int(row["n"])
    if total == 0:
        return OrderedBuckets([], total=0)
    wanted = math.ceil(total / rows_per_bucket)
    fine = max(1, min(max_fine, math.ceil(wanted / (len(splits) + 1))))
    kind = "date" if isinstance(dtype, T.DateType) else "number"
    return OrderedBuckets(splits, fine, row["lo"], row["hi"], kind, total)


def with_bucket(df: DataFrame, column: str, n_buckets: int | None = None,
                name: str = "_bucket", splits: list | None = None) -> DataFrame:
    """Add an order-preserving bucket column computed from split points of ``column``."""
    if splits is None:
        n = n_buckets or default_buckets(df.sparkSession)
        splits = split_points(df, column, n)
    return df.withColumn(name, bucket_of(F.col(column), splits))


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def prior_max(df: DataFrame, key: str, value: str, out: str = "prior_max",
              n_buckets: int | None = None, bucket: str = "_bucket",
              source: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = max(``value``) over all rows whose ``key`` is strictly smaller.

    ``key`` must be non-null.  Integral keys may repeat (a RANGE frame ending at
    ``key - 1`` leaves out rows with the same key); any other key type must be
    unique per row.  Rows are bucketed by ``key``; the running maximum runs
    inside each bucket and the maximum of all earlier buckets is added as a
    carry from the per-bucket summary.

    ``source`` (default ``df``) holds the rows that ``df`` was aggregated from,
    with the same ``key`` and ``value`` columns.  Split points and the bucket
    summary are taken from it, so they cost a narrow scan with a map-side
    aggregate instead of recomputing ``df``'s own shuffle.
    """
    src = df if source is None else source
    buckets = plan_buckets(src, key, n_buckets)
    b = df.withColumn(bucket, buckets.expr(F.col(key)))
    inner = Window.partitionBy(bucket).orderBy(key)
    if _is_integral(df, key):
        inner = inner.rangeBetween(Window.unboundedPreceding, -1)
    else:
        inner = inner.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        src.where(F.col(key).isNotNull())
        .groupBy(buckets.expr(F.col(key)).alias(bucket))
        .agg(F.max(value).alias("_bucket_max"))
    )
    carry = summary.select(
        bucket,
        F.max("_bucket_max").over(
            Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    return (
        b.withColumn("_local", F.max(value).over(inner))
        .join(F.broadcast(carry), bucket)
        .withColumn(out, F.greatest("_carry", "_local"))
        .drop("_carry", "_local", bucket)
    )


def number_rows(df: DataFrame, key: str, out: str = "row_no",
                n_buckets: int | None = None, bucket: str = "_bucket") -> DataFrame:
    """Number rows 1, 2, ... in ascending ``key`` (non-null, unique) over the whole table.

    The number is the count of rows in earlier buckets plus the row's place in
    its own bucket, so it does not depend on how the input is split.
    """
    b = df.withColumn(bucket, plan_buckets(df, key, n_buckets).expr(F.col(key)))
    counts = b.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        bucket,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        b.withColumn("_local", F.row_number().over(Window.partitionBy(bucket).orderBy(key)))
        .join(F.broadcast(offsets), bucket)
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_offset", "_local", bucket)
    )

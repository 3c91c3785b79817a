"""Sign changes and neighbours in integer series laid out as (series_id, pos, value) rows.

Rows with the same pos are copies and count once.  Within a series, order is
by pos.  A long series is cut into pos segments, every other series is one
segment; the window runs per (series, segment) and each segment is summarised
by its first and last signs, so the cross-segment terms come from a window
over the small segment table.  No task sorts more than about one segment of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signs import array_sign_changes, sign_of
from ledgerlens.operators import ordered
from ledgerlens.operators.ordered import default_buckets, number_below, plan_buckets

UNBOUNDED = Window.unboundedPreceding
MOST_BROADCAST = 4_000_000  # positions


def dedupe_positions(points: DataFrame) -> DataFrame:
    """One row per pos (rows sharing a pos are copies)."""
    return points.dropDuplicates(["pos"])


def filter_nonzero(points: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is neither null nor zero, repeated rows kept."""
    return points.where(F.col(value).isNotNull() & (F.col(value) != 0))


def with_segments(d: DataFrame, key: str | None, n_buckets: int | None = None) -> DataFrame:
    """Add ``_seg``: pos segments for long series (or for everything when ``key`` is None), else 0.

    A segment has about ROWS_PER_BUCKET rows at most, however large the table is.  The few series with
    more than 1/n of all rows share the table's own buckets; other long ones get split points of their own.
    """
    n = n_buckets or default_buckets(d.sparkSession)
    buckets = plan_buckets(d, "pos", n)
    if buckets.count <= 1:
        return d.withColumn("_seg", F.lit(0))
    seg = buckets.expr(F.col("pos"))
    if key is None:
        return d.withColumn("_seg", seg)
    threshold = max(1, (buckets.total or 0) // n)
    sizes = d.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = [r[0] for r in sizes.where(F.col("_n") > threshold).select(key).limit(n + 1).collect()]
    own = F.when(F.col(key).isin(hot), seg) if hot else F.lit(None).cast("int")
    most = ordered.ROWS_PER_BUCKET
    if threshold <= most:
        return d.withColumn("_seg", F.coalesce(own, F.lit(0)))
    starts = _segment_starts(d, sizes.where((F.col("_n") > most) & (F.col("_n") <= threshold)), key, most, threshold)
    if 3 * buckets.total / most <= MOST_BROADCAST:  # a series has at most three starts for each ``most`` rows
        starts = F.broadcast(starts)
    return d.join(starts, key, "left").withColumn(
        "_seg", F.coalesce(own, number_below(F.col("_starts"), F.col("pos"), -(-2 * threshold // most)), F.lit(0))).drop("_starts")


def _segment_starts(d: DataFrame, long: DataFrame, key: str, most: int, largest: int) -> DataFrame:
    """For each series of ``long`` the positions ``_starts`` that cut it into segments of at most ``most`` rows or so.

    All get the quantiles that one of ``largest`` rows needs; of these a shorter series keeps every second, third, ...
    """
    cuts = -(-2 * largest // most)
    quantiles = F.percentile_approx("pos", [i / cuts for i in range(1, cuts)], max(1000, 20 * cuts))
    step = F.greatest(F.lit(1), F.floor(F.lit(cuts * most / 2) / F.col("_n")))
    found = d.join(long.select(key), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_n"), quantiles.alias("_all"))
    return found.select(key, F.filter("_all", lambda _, i: (i + 1) % step == 0).alias("_starts"))


def _prepared(points: DataFrame, key: str | None, n_buckets: int | None) -> tuple[DataFrame, list[str]]:
    """Segmented rows with ``_s`` = sign, each position once.

    Copies share a pos, so they are neighbours in the (series, segment) window
    and are dropped there; the later windows reuse the same exchange and sort,
    so de-duplication costs no shuffle of its own.
    """
    d = points.withColumn("_all", F.lit(0)) if key is None else points
    keys = [key or "_all"]
    d = with_segments(d, key, n_buckets)
    w = Window.partitionBy(*keys, "_seg").orderBy("pos")
    d = d.withColumn("_copy", F.lag("pos").over(w) == F.col("pos")).where(
        ~F.coalesce(F.col("_copy"), F.lit(False))
    ).drop("_copy")
    return d.withColumn("_s", sign_of(F.col("value"))), keys


def _first_by(c: Column, when_present: Column) -> Column:
    return F.min_by(c, F.when(when_present, F.col("pos")))


def _last_by(c: Column, when_present: Column) -> Column:
    return F.max_by(c, F.when(when_present, F.col("pos")))


def series_profile(points: DataFrame, key: str | None = "series_id",
                   n_buckets: int | None = None) -> DataFrame:
    """Per series: position counts by value class, sign_changes, opposite_pairs and pos range.

    sign_changes drops zeros and nulls before pairing neighbours; opposite_pairs
    pairs raw neighbours, so a zero or null between two values breaks the pair.
    """
    d, keys = _prepared(points, key, n_buckets)
    w = Window.partitionBy(*keys, "_seg").orderBy("pos")
    nz = F.when(F.col("_s") != 0, F.col("_s"))
    rows = d.select(
        *keys, "_seg", "pos", "value", "_s",
        nz.alias("_nz"),
        F.last(nz, ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1)).alias("_prev_nz"),
        F.lag("_s").over(w).alias("_prev_s"),
    )
    seg = rows.groupBy(*keys, "_seg").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.count_if(F.col("value") > 0).alias("n_positive"),
        F.count_if(F.col("value") < 0).alias("n_negative"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.count_if(F.col("_nz").isNotNull() & (F.col("_prev_nz") != F.col("_nz"))).alias("_flips"),
        _first_by(F.col("_nz"), F.col("_nz").isNotNull()).alias("_first_nz"),
        _last_by(F.col("_nz"), F.col("_nz").isNotNull()).alias("_last_nz"),
        F.count_if((F.col("_prev_s") * F.col("_s")) < 0).alias("_opp"),
        F.min_by("_s", "pos").alias("_first_s"),
        F.max_by("_s", "pos").alias("_last_s"),
    )
    sw = Window.partitionBy(*keys).orderBy("_seg")
    prev_last_nz = F.last("_last_nz", ignorenulls=True).over(sw.rowsBetween(UNBOUNDED, -1))
    seg = seg.withColumn(
        "_b_flip", F.when(F.col("_first_nz") * prev_last_nz < 0, 1).otherwise(0)
    ).withColumn(
        "_b_opp", F.when(F.lag("_last_s").over(sw) * F.col("_first_s") < 0, 1).otherwise(0)
    )
    out = seg.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_positions", "n_null", "n_zero", "n_positive", "n_negative")],
        F.sum(F.col("_flips") + F.col("_b_flip")).cast("long").alias("sign_changes"),
        F.sum(F.col("_opp") + F.col("_b_opp")).cast("long").alias("opposite_pairs"),
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
    )
    return out if key is not None else out.drop("_all")


def sign_changes(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """(series_id, sign_changes) for every series, 0 when fewer than two non-zero values."""
    return series_profile(points, "series_id", n_buckets).select("series_id", "sign_changes")


def sign_changes_total(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Sign flips of the whole table read as one sequence in pos order; one row."""
    prof = series_profile(points, None, n_buckets).select("sign_changes")
    spark = points.sparkSession
    zero = spark.createDataFrame([(0,)], "sign_changes long")
    return prof.unionByName(zero).agg(F.max("sign_changes").alias("sign_changes"))


def count_opposite_pairs(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """(series_id, opposite_pairs): raw neighbours with strictly opposite signs."""
    return series_profile(points, "series_id", n_buckets).select("series_id", "opposite_pairs")


def series_sign_summary(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Per-series profile of positions, value classes, sign flips and pos range."""
    return series_profile(points, "series_id", n_buckets).select(
        "series_id", "n_positions", "n_null", "n_zero", "n_positive", "n_negative",
        "sign_changes", "first_pos", "last_pos",
    )


def top_flipping_series(points: DataFrame, k: int = 10, n_buckets: int | None = None) -> DataFrame:
    """The ``k`` series with most sign flips, ties to the smaller id; rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    k rows per partition move.
    """
    order = [F.col("sign_changes").desc(), F.col("series_id").asc()]
    top = sign_changes(points, n_buckets).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "series_id", "sign_changes",
    )


def adjacent_pairs(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Each row but the last of its series with the next row's pos and value; zeros and nulls kept."""
    d, keys = _prepared(points, "series_id", n_buckets)
    w = Window.partitionBy(*keys, "_seg").orderBy("pos")
    rows = d.select(
        "series_id", "_seg", "pos", "value",
        F.lead("pos").over(w).alias("next_pos"),
        F.lead("value").over(w).alias("next_value"),
    )
    inner = rows.where(F.col("next_pos").isNotNull())
    firsts = d.groupBy("series_id", "_seg").agg(
        F.min("pos").alias("_fp"), F.min_by("value", "pos").alias("_fv")
    )
    sw = Window.partitionBy("series_id").orderBy("_seg")
    nxt = firsts.select(
        "series_id", "_seg",
        F.lead("_fp").over(sw).alias("_np"),
        F.lead("_fv").over(sw).alias("_nv"),
    )
    edges = (
        rows.where(F.col("next_pos").isNull())
        .join(nxt, ["series_id", "_seg"])
        .where(F.col("_np").isNotNull())
        .select("series_id", "_seg", "pos", "value",
                F.col("_np").alias("next_pos"), F.col("_nv").alias("next_value"))
    )
    return inner.unionByName(edges).drop("_seg")


def _nonzero_rows(points: DataFrame, n_buckets: int | None):
    d, keys = _prepared(points, "series_id", n_buckets)
    nz = d.where(F.col("_s") != 0)
    w = Window.partitionBy(*keys, "_seg").orderBy("pos")
    return nz, w


def sign_change_events(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """One row per flip: (series_id, prev_pos, prev_value, pos, value), zeros and nulls skipped."""
    nz, w = _nonzero_rows(points, n_buckets)
    rows = nz.select(
        "series_id", "_seg", "pos", "value", "_s",
        F.lag("pos").over(w).alias("prev_pos"),
        F.lag("value").over(w).alias("prev_value"),
    )
    inner = rows.where(F.col("prev_pos").isNotNull() & (sign_of(F.col("prev_value")) * F.col("_s") < 0))
    seg = nz.groupBy("series_id", "_seg").agg(
        F.max("pos").alias("_lp"), F.max_by("value", "pos").alias("_lv")
    )
    sw = Window.partitionBy("series_id").orderBy("_seg")
    before = seg.select(
        "series_id", "_seg", F.lag("_lp").over(sw).alias("_pp"), F.lag("_lv").over(sw).alias("_pv")
    )
    edges = (
        rows.where(F.col("prev_pos").isNull())
        .join(before, ["series_id", "_seg"])
        .where(F.col("_pp").isNotNull() & (sign_of(F.col("_pv")) * F.col("_s") < 0))
        .select("series_id", "_seg", "pos", "value", "_s",
                F.col("_pp").alias("prev_pos"), F.col("_pv").alias("prev_value"))
    )
    return inner.unionByName(edges).select("series_id", "prev_pos", "prev_value", "pos", "value")


def sign_runs(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Maximal runs of same-signed values per series (zeros and nulls skipped).

    run_no is 1 plus the flips up to the row: flips before the row's segment
    (from the segment table) plus flips inside it up to the row.
    """
    nz, w = _nonzero_rows(points, n_buckets)
    prev = F.lag("_s").over(w)
    rows = nz.withColumn("_flip", F.when(prev.isNotNull() & (prev != F.col("_s")), 1).otherwise(0))
    rows = rows.withColumn("_cum", F.sum("_flip").over(w.rowsBetween(UNBOUNDED, 0)))
    seg = rows.groupBy("series_id", "_seg").agg(
        F.sum("_flip").alias("_inner"),
        F.min_by("_s", "pos").alias("_fs"),
        F.max_by("_s", "pos").alias("_ls"),
    )
    sw = Window.partitionBy("series_id").orderBy("_seg")
    seg = seg.withColumn(
        "_edge", F.when(F.lag("_ls").over(sw) != F.col("_fs"), 1).otherwise(0)
    )
    seg = seg.withColumn(
        "_carry",
        F.coalesce(F.sum(F.col("_inner") + F.col("_edge")).over(sw.rowsBetween(UNBOUNDED, -1)), F.lit(0))
        + F.col("_edge"),
    )
    numbered = rows.join(seg.select("series_id", "_seg", "_carry"), ["series_id", "_seg"]).withColumn(
        "run_no", (F.lit(1) + F.col("_carry") + F.col("_cum")).cast("long")
    )
    return numbered.groupBy("series_id", "run_no").agg(
        F.max("_s").cast("int").alias("sign"),
        F.min("pos").alias("start_pos"),
        F.max("pos").alias("end_pos"),
        F.count(F.lit(1)).alias("n_values"),
        F.sum(F.col("value").cast("long")).alias("total"),
    )


def sign_changes_array(lists: DataFrame, id_col: str = "list_id", values: str = "vals") -> DataFrame:
    """(list_id, sign_changes) per stored list; a null list gives null."""
    return lists.select(id_col, array_sign_changes(F.col(values)).cast("int").alias("sign_changes"))


def longest_sign_run(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Per series with a non-zero value: its longest same-sign run (zeros skipped), earliest on ties."""
    runs = sign_runs(points, n_buckets)
    w = Window.partitionBy("series_id").orderBy(F.col("n_values").desc(), F.col("run_no").asc())
    return (
        runs.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("series_id", "run_no", "sign", "start_pos", "end_pos", "n_values", "total")
    )


def overdraft_periods(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Each stretch of positions over which an account's running balance is below zero.

    ``series_id`` is an account that starts at 0 and ``value`` a movement (null
    moves nothing).  Balances and period numbers run inside each (series,
    segment); what earlier segments add comes from the small segment table.
    """
    d, keys = _prepared(points, "series_id", n_buckets)
    w = Window.partitionBy(*keys, "_seg").orderBy("pos").rowsBetween(UNBOUNDED, 0)
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(UNBOUNDED, -1)
    moved = F.coalesce(F.col("value").cast("long"), F.lit(0))
    rows = d.select(*keys, "_seg", "pos", moved.alias("_moved"))
    opening = rows.groupBy(*keys, "_seg").agg(F.sum("_moved").alias("_sum"), F.max("pos").alias("_last")).select(
        *keys, "_seg", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_opening"),
        F.max("_last").over(Window.partitionBy(*keys)).alias("_last_pos"),
    )
    rows = (
        rows.withColumn("_local", F.sum("_moved").over(w))
        .join(opening, [*keys, "_seg"])
        .withColumn("_balance", F.col("_opening") + F.col("_local"))
    )
    begins = (F.col("_balance") < 0) & (F.col("_balance") - F.col("_moved") >= 0)
    rows = rows.withColumn("_begins", begins.cast("long"))
    begun = rows.groupBy(*keys, "_seg").agg(F.sum("_begins").alias("_n")).select(
        *keys, "_seg", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begun"))
    return (
        rows.withColumn("_no", F.sum("_begins").over(w))
        .where(F.col("_balance") < 0)
        .join(begun, [*keys, "_seg"])
        .groupBy("series_id", (F.col("_begun") + F.col("_no")).alias("period_no"))
        .agg(
            F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"), F.count(F.lit(1)).alias("n_positions"),
            F.min("_balance").alias("lowest"), (F.max("pos") == F.max("_last_pos")).alias("is_open"),
        )
    )

"""Per-entity time-series operators: smoothing, rest days and most-recent cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtline.functions.ema import ema_columns, with_adjusted_emas


def series_window(key: str | Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*order)


def with_emas(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
              value: str = "pts", spans: Sequence[int] = (5, 10), adjusted: bool = True,
              prefix: str = "ema") -> DataFrame:
    """Add ``ema<span>`` columns of ``value`` per ``key`` along ``order``."""
    if adjusted:
        return with_adjusted_emas(df, [key] if isinstance(key, str) else key, order, value, {f"{prefix}{s}": s for s in spans})
    w = series_window(key, order)
    cols = ema_columns(value, w, list(spans), adjusted)
    return df.withColumns({f"{prefix}{s}": c for s, c in zip(spans, cols)})


def rest_days(date: str, window: WindowSpec) -> Column:
    """Days since the previous row of the series (0 for its first row)."""
    return F.coalesce(F.datediff(F.col(date), F.lag(date).over(window)), F.lit(0)).cast("int")


def with_rest_days(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                   date: str = "game_date", name: str = "rest_days") -> DataFrame:
    return df.withColumn(name, rest_days(date, series_window(key, order)))


def previous_value(column: str, window: WindowSpec) -> Column:
    """The column's value at the previous row of the series (null for the first)."""
    return F.lag(column).over(window)


def last_n_dates(lines: DataFrame, key: str, date: str = "game_date", n: int = 10,
                 distinct: bool = False) -> DataFrame:
    """Keep each key's lines on its ``n`` most recent distinct dates, all lines of a date kept.

    Dates are ranked on the distinct (key, date) pairs, which partial
    aggregation shrinks before the shuffle, so a key holding a large share of
    all lines (such as team-total lines) costs one row per date, not per line.
    The lines are then selected with a semi join on (key, date), which spreads
    a hot key over its dates. The dates are hashed, so the lines are not sorted
    for the join, and what follows per (key, date) needs no further shuffle.
    With ``distinct``, kept lines equal in every column count once.
    """
    days = lines.select(key, date).distinct()
    w = Window.partitionBy(key).orderBy(F.col(date).desc())
    kept = days.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
    found = lines.join(kept.hint("shuffle_hash"), [key, date], "left_semi").select(*lines.columns)
    return found.dropDuplicates() if distinct else found


def segmented_series(lines: DataFrame, key: str, segment: Column | str, within: Sequence[Column],
                     halo: int, segment_desc: bool = True) -> tuple[DataFrame, WindowSpec]:
    """Split each key's ordered series into segments (one per ``segment`` value) with a halo.

    The series of a key runs by ``segment`` (descending by default) and then by
    ``within``. Every row gets its global position ``_p`` in that order;
    segment offsets come from a per-(key, segment) count, a table with one row
    per segment. Each segment then receives, as halo rows, the ``halo`` rows
    that precede it in the key's series, so a window of up to ``halo + 1``
    rows evaluated per (key, segment) equals the same window over the whole
    series. A key holding many rows is thereby spread over its segments
    instead of one task.

    Returns the rows (own rows with ``_halo`` false, halo copies with true,
    ``_chunk`` naming the segment they serve) and the window to evaluate on.
    """
    seg_col = F.col(segment) if isinstance(segment, str) else segment
    seg_order = F.col("_seg").desc() if segment_desc else F.col("_seg").asc()
    numbered = (lines.withColumn("_seg", seg_col)
                .withColumn("_i", F.row_number().over(Window.partitionBy(key, "_seg").orderBy(*within))))
    segs = numbered.groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    rows = (numbered.join(segs.select(key, "_seg", "_start"), [key, "_seg"])
            .withColumn("_p", F.col("_start") + F.col("_i")).drop("_i", "_start"))
    src = segs.select(key, F.col("_seg").alias("_src"), F.col("_start").alias("_s0"), "_c")
    dst = segs.select(key, F.col("_seg").alias("_dst"), F.col("_start").alias("_d0"))
    # Segments of one key are few (one row each), so this join per key stays small.
    ahead = (F.col("_src") > F.col("_dst")) if segment_desc else (F.col("_src") < F.col("_dst"))
    feeds = (src.join(dst, key).where(ahead & (F.col("_s0") + F.col("_c") > F.col("_d0") - halo))
             .select(key, "_src", "_dst", (F.col("_d0") - halo + 1).alias("_lo"), F.col("_d0").alias("_hi")))
    copies = (rows.join(feeds, (rows[key] == feeds[key]) & (rows["_seg"] == feeds["_src"]))
              .where((F.col("_p") >= F.col("_lo")) & (F.col("_p") <= F.col("_hi")))
              .select(rows["*"], F.col("_dst").alias("_chunk"), F.lit(True).alias("_halo")))
    own = rows.withColumn("_chunk", F.col("_seg")).withColumn("_halo", F.lit(False))
    window = Window.partitionBy(key, "_chunk").orderBy("_p")
    return own.unionByName(copies).drop("_seg"), window


def last_before(points: DataFrame, states: DataFrame, key: str, date: str, columns: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Add to each point the ``columns`` of its key's last state on an earlier ``date``, or nulls.

    Points and states run through one window per key, ordered by date with the points of a day ahead of its
    states. That takes one sort, where a join on a date range would pair each point with every earlier state.
    ``partitions`` is for tables with more rows than the session's shuffle partitions should hold.
    """
    state = F.struct(*columns)
    rows = points.select(key, date, F.lit(False).alias("_is_state"), F.struct(*points.columns).alias("_point"))
    known = states.select(key, date, F.lit(True).alias("_is_state"), state.alias("_state"))
    earlier = (Window.partitionBy(key).orderBy(date, "_is_state")
               .rowsBetween(Window.unboundedPreceding, -1))
    both = rows.unionByName(known, allowMissingColumns=True)
    found = (both.repartition(partitions, key) if partitions else both).withColumn(
        "_found", F.last("_state", ignorenulls=True).over(earlier)).where(~F.col("_is_state"))
    return found.select("_point.*", *[F.col("_found")[c].alias(c) for c in columns])

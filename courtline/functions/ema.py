"""Exponential moving averages as window expressions.

Spark SQL has no exponential window aggregate, so each EMA folds the values of
a bounded trailing frame with a higher-order ``aggregate``. The frame holds the
last K rows, with K the smallest count whose dropped weight r^K is below
``tolerance`` (97 rows for span 5, 196 for span 10 at 1e-17), so the result
equals the full-history value to double precision while the work per row stays
bounded, however long a series grows. Everything stays in the JVM.

With alpha = 2 / (span + 1) and r = 1 - alpha:

* adjusted:  y_t = sum_i r^i x_(t-i) / sum_i r^i over the non-null values so far
  (weights by position, so a null still ages the older values);
* recursive: y_0 = x_0 and y_t = r y_(t-1) + alpha x_t; a null repeats y and a
  value after g nulls gives (r^(g+1) y + alpha x) / (r^(g+1) + alpha).

``with_adjusted_emas`` gives the adjusted average with running sums instead, so that the work per row
does not depend on the span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 1e-17


def decay(span: float) -> float:
    """r = 1 - 2 / (span + 1)."""
    return 1.0 - 2.0 / (span + 1.0)


def frame_rows(span: float, tolerance: float = DEFAULT_TOLERANCE) -> int:
    """Rows of history whose weights matter above ``tolerance``."""
    r = decay(span)
    if r <= 0.0:
        return 1
    return max(1, math.ceil(math.log(tolerance) / math.log(r)))


def _values(value: str | Column, window: WindowSpec, rows: int) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    # Structs keep null values in the list (collect_list skips bare nulls).
    return F.collect_list(F.struct(v.cast("double").alias("x"))).over(
        window.rowsBetween(-(rows - 1), Window.currentRow))


def _tail(xs: Column, rows: int) -> Column:
    """The last ``rows`` elements of an array (all of them when it is shorter)."""
    return F.slice(xs, F.greatest(F.lit(1), F.size(xs) - F.lit(rows - 1)), rows)


def ema_columns(value: str | Column, window: WindowSpec, spans, adjusted: bool = True,
                tolerance: float = DEFAULT_TOLERANCE, last: int | None = None) -> list[Column]:
    """EMAs of several spans from one collected frame (sized for the longest span).

    With ``last``, each EMA starts afresh that many rows back.
    """
    rows = {s: min(last or frame_rows(s, tolerance), frame_rows(s, tolerance)) for s in spans}
    xs = _values(value, window, max(rows.values()))
    fold = _fold_adjusted if adjusted else _fold_recursive
    return [fold(_tail(xs, rows[s]), s) for s in spans]


def ema_adjusted(value: str | Column, window: WindowSpec, span: float,
                 tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Adjusted EMA of ``value`` along ``window`` (partitioned and ordered, oldest first)."""
    return _fold_adjusted(_values(value, window, frame_rows(span, tolerance)), span)


def _fold_adjusted(xs: Column, span: float) -> Column:
    r = decay(span)
    start = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"))

    def step(acc, e):
        present = e["x"].isNotNull()
        return F.struct(
            (acc["num"] * F.lit(r) + F.when(present, e["x"]).otherwise(F.lit(0.0))).alias("num"),
            (acc["den"] * F.lit(r) + F.when(present, F.lit(1.0)).otherwise(F.lit(0.0))).alias("den"),
        )

    def finish(acc):
        return F.when(acc["den"] > 0, acc["num"] / acc["den"])

    return F.aggregate(xs, start, step, finish)


def ema_recursive(value: str | Column, window: WindowSpec, span: float,
                  tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Recursive (unadjusted) EMA of ``value`` along ``window``, nulls handled as above."""
    return _fold_recursive(_values(value, window, frame_rows(span, tolerance)), span)


def _fold_recursive(xs: Column, span: float) -> Column:
    r = decay(span)
    alpha = 1.0 - r
    start = F.struct(F.lit(None).cast("double").alias("y"), F.lit(1.0).alias("w"))

    def step(acc, e):
        x = e["x"]
        old = acc["w"] * F.lit(r)
        blended = (old * acc["y"] + F.lit(alpha) * x) / (old + F.lit(alpha))
        y = (F.when(x.isNull(), acc["y"])
             .when(acc["y"].isNull(), x)
             .otherwise(blended))
        w = (F.when(x.isNull() & acc["y"].isNotNull(), old)
             .otherwise(F.lit(1.0)))
        return F.struct(y.alias("y"), w.alias("w"))

    return F.aggregate(xs, start, step, lambda acc: acc["y"])


def with_adjusted_emas(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str,
                       names: dict[str, float]) -> DataFrame:
    """Add adjusted EMAs of ``value`` along ``order`` per ``keys``; ``names`` maps new columns to spans.

    A series is cut into blocks in which running sums of x / r^position stay within a double. The sums at the end of a
    block also serve the next one. What lies before both has no weight left.
    """
    size = max(frame_rows(span) for span in names.values())
    at = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    rows = df.withColumn("_at", at).withColumn("_block", F.floor(F.col("_at") / size)).withColumn(
        "_place", F.col("_at") % size)
    x = F.col(value).cast("double")
    so_far = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_block", "_at").rowsBetween(Window.unboundedPreceding, -1)
    sums, before, emas = {}, {}, {}
    for i, (name, span) in enumerate(names.items()):
        weight = F.pow(F.lit(decay(span)), F.col("_place"))
        for part, term in (("num", x), ("den", F.when(x.isNotNull(), 1.0))):
            column = f"_{part}{i}"
            sums[column] = weight * F.coalesce(F.sum(term / weight).over(so_far), F.lit(0.0))
            before[f"{column}_before"] = F.coalesce(F.last(F.when(F.col("_place") == size - 1, F.col(column)),
                                                           ignorenulls=True).over(earlier), F.lit(0.0))
        num, den = (F.col(f"_{part}{i}") + weight * decay(span) * F.col(f"_{part}{i}_before") for part in ("num", "den"))
        emas[name] = F.when(den > 0, num / den)
    return rows.withColumns(sums).withColumns(before).withColumns(emas).drop("_at", "_block", "_place", *sums, *before)

"""Running aggregates per key that do not put a hot key on one task.

A plain ``Window.partitionBy("contract")`` sends every row of the busiest
pool to a single task.  Here rows are first split into *segments*
(``segment = height div segment_size``).  Running values are computed per
``(key, segment)``, each segment's total is reduced to one row, the totals
are carried across segments with a window over the (few) segment rows of
each key, and the carry is joined back on ``(key, segment)``.  The big side
is already partitioned by ``(key, segment)`` after the first window, so the
join only moves the small carry table.

Supported running kinds:

``sum``      running sum (null values count as nothing; null until a value)
``product``  running product of non-null values
``last``     last non-null value so far (forward fill)
``count``    running row count
``first``    first non-null value of the key
``prev``     value of the previous row (lag 1)
"""

from __future__ import annotations

from collections.abc import Sequence

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

DEFAULT_SEGMENT = 100_000


def segment_of(height: Column, segment_size: int = DEFAULT_SEGMENT) -> Column:
    return F.floor(height / F.lit(segment_size)).cast("bigint")


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            specs: Sequence[tuple[str, str, str]], segment_col: str = "segment") -> DataFrame:
    """Add running columns ``(out, kind, source)`` per ``keys`` in ``order``.

    ``df`` must carry ``segment_col``, non-decreasing along ``order`` within
    each key (for example ``height div segment_size``), and ``order`` must be
    unique within a key.
    """
    keys = list(keys)
    seg_keys = keys + [segment_col]
    unbounded = Window.unboundedPreceding
    local_w = Window.partitionBy(*seg_keys).orderBy(*order).rowsBetween(unbounded, 0)
    ordered_w = Window.partitionBy(*seg_keys).orderBy(*order)
    ordinal = _order_struct(order)

    local_cols = []
    totals = []
    for out, kind, source in specs:
        x = F.col(source)
        loc = f"_loc_{out}"
        if kind == "sum":
            local_cols.append(F.sum(x).over(local_w).alias(loc))
            totals.append(F.sum(x).alias(f"_tot_{out}"))
        elif kind == "product":
            local_cols.append(F.product(x).over(local_w).alias(loc))
            totals.append(F.product(x).alias(f"_tot_{out}"))
            local_cols.append(F.count(x).over(local_w).alias(f"_locn_{out}"))
            totals.append(F.count(x).alias(f"_totn_{out}"))
        elif kind == "last":
            local_cols.append(F.last(x, ignorenulls=True).over(local_w).alias(loc))
            totals.append(F.max_by(x, F.when(x.isNotNull(), ordinal)).alias(f"_tot_{out}"))
        elif kind == "count":
            local_cols.append(F.count(F.lit(1)).over(local_w).alias(loc))
            totals.append(F.count(F.lit(1)).alias(f"_tot_{out}"))
        elif kind == "first":
            totals.append(F.min_by(x, F.when(x.isNotNull(), ordinal)).alias(f"_tot_{out}"))
        elif kind == "prev":
            local_cols.append(F.lag(x, 1).over(ordered_w).alias(loc))
            local_cols.append(F.row_number().over(ordered_w).alias(f"_rn_{out}"))
            totals.append(F.max_by(x, ordinal).alias(f"_tot_{out}"))
        else:
            raise ValueError(f"unknown running kind {kind!r}")

    local = df.select("*", *local_cols)
    summary = df.groupBy(*seg_keys).agg(*totals)

    before = Window.partitionBy(*keys).orderBy(segment_col).rowsBetween(unbounded, -1)
    whole = Window.partitionBy(*keys).orderBy(segment_col).rowsBetween(unbounded, Window.unboundedFollowing)
    previous = Window.partitionBy(*keys).orderBy(segment_col)
    carry_cols = []
    for out, kind, _ in specs:
        tot = F.col(f"_tot_{out}")
        if kind == "sum":
            carry_cols.append(F.sum(tot).over(before).alias(f"_car_{out}"))
        elif kind == "product":
            carry_cols.append(F.product(tot).over(before).alias(f"_car_{out}"))
            carry_cols.append(F.sum(F.col(f"_totn_{out}")).over(before).alias(f"_carn_{out}"))
        elif kind == "last":
            carry_cols.append(F.last(tot, ignorenulls=True).over(before).alias(f"_car_{out}"))
        elif kind == "count":
            carry_cols.append(F.sum(tot).over(before).alias(f"_car_{out}"))
        elif kind == "first":
            carry_cols.append(F.first(tot, ignorenulls=True).over(whole).alias(f"_car_{out}"))
        elif kind == "prev":
            carry_cols.append(F.lag(tot, 1).over(previous).alias(f"_car_{out}"))
    carry = summary.select(*seg_keys, *carry_cols)

    joined = local.join(carry, seg_keys, "left")
    finals = []
    drops = []
    for out, kind, _ in specs:
        loc, car = F.col(f"_loc_{out}"), F.col(f"_car_{out}")
        if kind == "sum":
            value = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(car, F.lit(0)) + F.coalesce(loc, F.lit(0)))
            drops += [f"_loc_{out}", f"_car_{out}"]
        elif kind == "product":
            seen = F.coalesce(F.col(f"_locn_{out}"), F.lit(0)) + F.coalesce(F.col(f"_carn_{out}"), F.lit(0))
            value = F.when(seen == 0, F.lit(None)).otherwise(
                F.coalesce(car, F.lit(1.0)) * F.coalesce(loc, F.lit(1.0)))
            drops += [f"_loc_{out}", f"_car_{out}", f"_locn_{out}", f"_carn_{out}"]
        elif kind == "last":
            value = F.coalesce(loc, car)
            drops += [f"_loc_{out}", f"_car_{out}"]
        elif kind == "count":
            value = F.coalesce(car, F.lit(0)) + loc
            drops += [f"_loc_{out}", f"_car_{out}"]
        elif kind == "first":
            value = car
            drops += [f"_car_{out}"]
        else:  # prev
            value = F.when(F.col(f"_rn_{out}") == 1, car).otherwise(loc)
            drops += [f"_loc_{out}", f"_car_{out}", f"_rn_{out}"]
        finals.append(value.alias(out))
    return joined.select("*", *finals).drop(*drops)

"""Give each row the next one in the order of its id, without sorting the table in one task."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from blockframe.llm.shared import partitions


def with_next(df: DataFrame, id: str, columns: dict[str, str]) -> DataFrame:
    """Add ``columns`` (new name: source) of the row with the next smaller ``id``; after the last, the first.

    Rows are cut into ranges of ids at ids that occur; the row that opens a range also closes the range
    before it as a guest.  Null ids come last; rows of equal id are ordered by the source columns.
    """
    n = 2 * partitions(df.sparkSession)
    cuts, most = df.agg(F.percentile_approx(id, [i / n for i in range(1, n)], 100 * n), F.max(id)).first()
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<bigint>")
    own = F.coalesce(F.size(F.filter(cuts, lambda x: x < F.col(id))), F.lit(0))
    place = lambda range_, turn: F.struct(range_.cast("int").alias("range"), F.lit(turn).alias("turn"))
    places = F.array_compact(F.array(
        place(F.when(F.col(id).isNull(), 0).otherwise(own), 0),
        F.when(F.array_contains(cuts, F.col(id)), place(own + 1, 1)),
        F.when(F.col(id).eqNullSafe(F.lit(most)), place(F.lit(0), 2))))
    # longer than any name in the table
    at = "_" * (1 + max(map(len, df.columns)))
    order = Window.partitionBy(f"{at}.range").orderBy(f"{at}.turn", F.col(id).desc_nulls_last(), *columns.values())
    return df.withColumn(at, F.explode(places)).select(
        "*", *[F.lead(source).over(order).alias(name) for name, source in columns.items()]).filter(F.col(f"{at}.turn") == 0).drop(at)

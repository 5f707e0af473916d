"""Deterministic, distributed row ids for rows a run creates.

Condition rows made from topics, and rows made by splitting compound codes,
need new ids when written.  ``number_rows`` gives each row ``start + rank``,
where the rank is dense, unique and repeatable across reruns of the same input
(so a restarted run writes the same ids), without a global sort in one task:

1. rows are spread over a fixed number of hash buckets of their content;
2. a window numbers the rows inside each bucket (one task per bucket);
3. the bucket sizes (one row per bucket, a proven bound) are turned into
   offsets and broadcast back.

Rows identical in every ordering column may swap ranks between runs; with the
default ordering (every column) such rows are identical, so the written rows
are the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def number_rows(df: DataFrame, order: Sequence[str] | None, start: int, id_col: str = "id",
                buckets: int = DEFAULT_BUCKETS, most: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...``.

    ``order`` (default: every column) fixes the numbering within a bucket; rows
    equal in all of it are interchangeable.  With more than ``most`` rows the job fails.
    """
    order = list(order or df.columns)
    keyed = df.withColumn(
        "__bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).cast("int")
    )
    ranked = keyed.withColumn(
        "__rn",
        F.row_number().over(Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first()
                                                                     for c in order])),
    )
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most ``buckets`` rows: the running sum and the broadcast are bounded.
    offsets = sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    out = ranked.join(F.broadcast(offsets), "__bucket", "inner")
    rank = F.col("__offset") + F.col("__rn") - F.lit(1)
    if most is not None:
        rank = F.when(rank < most, rank).otherwise(
            F.raise_error(F.lit(f"more than {most} new rows to number")).cast("long"))
    return out.withColumn(id_col, (F.lit(start) + rank).cast("long")).drop("__bucket", "__rn", "__offset")

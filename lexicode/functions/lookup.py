"""Generic lookup kernels: ordered ``UPDATE .. FROM`` on immutable DataFrames.

Every coding step is one of these:

* ``one_row_per_key`` reduces a dictionary to a single deterministic row per
  key, so a join never multiplies fact rows (the smallest payload wins, NULLs
  last where asked).
* ``lookup_update`` left-joins a fact table to such a dictionary and, for rows
  that matched, overwrites target columns.  All targets of one step are
  assigned in a single ``withColumns``, so each reads the row as it was before
  the step.  A guard folds into the join key (a NULL key never matches), which
  keeps the fact side's partitioning and lets the join stay map-side when the
  dictionary is broadcast.
* ``delete_matching`` is the keyed difference (``left_anti``).

Rows whose key is NULL (out of scope, or no value) never match, but in a
shuffled join they would all hash to one reducer: in an incremental run that
is most of the table.  The join therefore carries one more key column, 0 for
every dictionary row and for fact rows with a key, and a hash of the row's
leading columns (never 0) for fact rows without one, which spreads them over
all partitions without changing any match.

Dictionaries built from the vocabularies have a fixed size that does not grow
with the coded tables.  The join strategy is left to the planner: the static
size estimate is compared with ``spark.sql.autoBroadcastJoinThreshold`` and
adaptive execution re-checks the measured size at run time; above it the join
falls back to a sort-merge join, where adaptive skew handling splits hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAYLOAD = "__payload"
_SALT = "__salt"
_SALT_RANGE = 1 << 16


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra: Sequence[str] = (),
    nulls_last: bool = True,
) -> DataFrame:
    """One row per non-NULL key: the row with the smallest ``order`` tuple.

    With ``nulls_last`` every order field is preceded by its is-NULL flag, so a
    NULL sorts after any value (``min`` of a struct sorts NULL fields first).
    ``extra`` columns ride along, after the order fields.
    """
    fields: list[Column] = []
    for c in order:
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"__null_{c}"))
        fields.append(F.col(c).alias(c))
    fields += [F.col(c).alias(c) for c in extra]
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    return (
        df.filter(has_keys)
        .groupBy(*keys)
        .agg(F.min(F.struct(*fields)).alias("__best"))
        .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in (*order, *extra)])
    )


def lookup_update(
    df: DataFrame,
    dictionary: DataFrame,
    on: Mapping[str, str | Column],
    assign: Mapping[str, str | Column],
    guard: Column | None = None,
    hit_flag: str | None = None,
) -> DataFrame:
    """Overwrite ``assign`` targets of rows whose key matches a dictionary row.

    ``on`` maps dictionary key columns to fact expressions; ``dictionary`` must
    hold at most one row per key.  ``assign`` maps target columns to dictionary
    columns (strings) or to expressions (e.g. a run timestamp).  Rows failing
    ``guard``, rows with a NULL key and rows without a match keep every value;
    a matched row takes the dictionary values even when they are NULL.
    ``hit_flag``, when given, adds a boolean column telling which rows matched.
    """
    fact_keys = {}
    for i, expr in enumerate(on.values()):
        e = _as_col(expr)
        fact_keys[f"__key{i}"] = e if guard is None else F.when(guard, e)
    has_key = F.lit(True)
    for e in fact_keys.values():
        has_key = has_key & e.isNotNull()
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns[:3]]), F.lit(_SALT_RANGE)) + 1
    dict_cols = [F.col(dk).alias(f"__key{i}") for i, dk in enumerate(on)]
    payload_names = [c for c in dictionary.columns if c not in on]
    right = dictionary.select(
        *dict_cols,
        # Always 0, but not a constant, which the optimiser would take out of the join's keys.
        F.pmod(F.xxhash64(*[F.col(dk) for dk in on]), F.lit(1)).cast("int").alias(_SALT),
        F.struct(*[F.col(c) for c in payload_names], F.lit(True).alias("__hit")).alias(_PAYLOAD),
    )
    salt = F.when(has_key, F.lit(0)).otherwise(spread).cast("int").alias(_SALT)
    keyed = df.select("*", *[e.alias(k) for k, e in fact_keys.items()], salt)
    joined = keyed.join(right, on=[*fact_keys, _SALT], how="left")
    hit = F.col(f"{_PAYLOAD}.__hit").isNotNull()

    def value(src: str | Column) -> Column:
        return F.col(f"{_PAYLOAD}.{src}") if isinstance(src, str) else src

    out = [
        F.when(hit, value(assign[c])).otherwise(F.col(c)).alias(c) if c in assign else F.col(c)
        for c in df.columns
    ]
    out += [F.when(hit, value(src)).alias(tgt) for tgt, src in assign.items() if tgt not in df.columns]
    if hit_flag is not None:
        out.append(hit.alias(hit_flag))
    return joined.select(*out)


def key_flag(df: DataFrame, keys: DataFrame, on: Mapping[str, str | Column], flag: str,
             guard: Column | None = None) -> DataFrame:
    """Add boolean ``flag``: the row's key occurs in ``keys`` (distinct rows)."""
    return lookup_update(
        df.withColumn(flag, F.lit(False)),
        keys.select(*on).distinct(),
        on,
        {flag: F.lit(True)},
        guard=guard,
    )


def delete_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``keys`` (``DELETE .. USING``)."""
    return df.join(keys.select(*on).distinct(), on=list(on), how="left_anti")

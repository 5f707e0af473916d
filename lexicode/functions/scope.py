"""Which rows a coding step may change.

* ``UNCODED`` (incremental run): rows whose ``coded_on`` is NULL.  The predicate
  is re-evaluated at each step, so a row stamped by an earlier step of the same
  run drops out of later ones.
* ``ALL`` (full recode): every row.
* ``test_subset(keys, key_col)``: only rows whose study or object key is in a
  key list; the membership flag is computed once per table with a left join to
  the distinct keys and removed again by ``finish``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicode.functions.lookup import key_flag

_FLAG = "__in_scope"


@dataclass(frozen=True)
class Scope:
    kind: str  # "uncoded", "all" or "test"
    keys: DataFrame | None = None
    key_col: str | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        if self.kind != "test":
            return df
        key_col = self.key_col or "sd_sid"
        return key_flag(df, self.keys.select(F.col(key_col)), {key_col: F.col(key_col)}, _FLAG)

    def eligible(self) -> Column:
        if self.kind == "uncoded":
            return F.col("coded_on").isNull()
        if self.kind == "all":
            return F.lit(True)
        return F.col(_FLAG)

    def finish(self, df: DataFrame) -> DataFrame:
        return df.drop(_FLAG) if self.kind == "test" else df

    def on_key(self, key_col: str) -> "Scope":
        """The same scope, with the test key list matched on ``key_col``."""
        return Scope(self.kind, self.keys, key_col) if self.kind == "test" else self

    @property
    def incremental(self) -> bool:
        return self.kind == "uncoded"


UNCODED = Scope("uncoded")
ALL = Scope("all")


def test_subset(keys: DataFrame, key_col: str = "sd_sid") -> Scope:
    """Scope limited to rows whose ``key_col`` is in ``keys[key_col]``."""
    return Scope("test", keys, key_col)


def from_level(level: int) -> Scope | None:
    """Scope of a numeric level: 0 skips the domain, 1 incremental, 2 full."""
    if level == 0:
        return None
    if level == 1:
        return UNCODED
    if level == 2:
        return ALL
    raise ValueError(f"scope must be 0, 1 or 2, not {level!r}")

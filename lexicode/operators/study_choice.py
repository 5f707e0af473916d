"""Few studies that together show every case of coding, as a test set for trial recodes.

A case says what coding does with a row: which table and data source it is from, whether
none, one or several coded rows came of it, and which codes were missing before and after.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = ("coded_on", "organisation_id", "facility_org_id", "city_id", "country_id", "mesh_code", "icd_code")

# Studies that reach the driver at once, each with the cases that it could add.
CANDIDATES = 1000


def row_cases(name: str, given: DataFrame, coded: DataFrame, coded_id: str = "id") -> DataFrame:
    """(sd_sid, shown) for each row of table ``name``; rows without an id have no coded rows."""
    codes = [c for c in CODES if c in given.columns]
    after = coded.where(F.col(coded_id).isNotNull()).groupBy(F.col(coded_id).alias("id")).agg(
        F.least(F.count(F.lit(1)), F.lit(2)).alias("__rows"), *[F.count(c).alias(f"__{c}") for c in codes])
    parts = [F.lit(name), F.coalesce(F.col("data_source_id").cast("string"), F.lit("none")),
             F.coalesce("__rows", F.lit(0)).cast("string")]
    for c in codes:
        parts.append(F.concat(F.col(c).isNull().cast("int").cast("string"),
                              (F.coalesce(f"__{c}", F.lit(0)) == 0).cast("int").cast("string")))
    return given.join(after, "id", "left").select("sd_sid", F.concat_ws("|", *parts).alias("shown"))


def study_cases(studies: DataFrame, cases: list[DataFrame]) -> DataFrame:
    """(sd_sid, cases): the distinct cases of each study, whose number no data volume raises."""
    distinct = reduce(DataFrame.unionByName, [df.distinct() for df in cases])
    return (distinct.join(studies.select("sd_sid").distinct(), "sd_sid", "left_semi")
            .groupBy("sd_sid").agg(F.collect_set("shown").alias("cases")))


def choose_studies(sets: DataFrame, candidates: int = CANDIDATES) -> list[tuple[int, str, int]]:
    """(step, sd_sid, new_cases): always the study that adds most cases, ties to the least sd_sid.

    What a study can add only falls as others are chosen.  So the best ``candidates``
    studies suffice until the best left among them ranks behind the last one taken; then
    the next ones are taken from all studies.
    """
    shown: set[str] = set()
    chosen: list[tuple[int, str, int]] = []
    while True:
        adds = F.array_except("cases", F.array(*[F.lit(c) for c in sorted(shown)]).cast("array<string>"))
        best = (sets.select("sd_sid", adds.alias("adds")).where(F.size("adds") > 0)
                .orderBy(F.size("adds").desc(), "sd_sid").limit(candidates).collect())
        if not best:
            return chosen
        last = (-len(best[-1].adds), best[-1].sd_sid)
        left = {row.sd_sid: set(row.adds) for row in best}
        while left:
            rank, study = min(((-len(adds), study), study) for study, adds in left.items())
            if rank > last or not left[study]:
                break
            new = left.pop(study)
            shown |= new
            chosen.append((len(chosen) + 1, study, len(new)))
            left = {other: adds - new for other, adds in left.items()}

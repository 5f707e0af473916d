"""Cheap summaries of what awaits curation, and match suggestions for curators.

* ``approx_unmatched_name_frequencies``: frequent unmatched organisation names
  per data source with bounded error, from Misra-Gries summaries.  Every task
  keeps at most ``2k`` counters per data source and ships at most ``k``, so
  the shuffle is bounded by ``tasks * sources * k`` rows however long the tail
  of rare names is.  Summed over tasks, a counter undercounts by at most
  ``N / (k + 1)`` (``N`` the source's unmatched rows), and never overcounts.
* ``approx_distinct_unmatched_values``: distinct values per source and domain
  from HyperLogLog sketches, merged across tasks like any partial aggregate.
* ``suggest_org_matches``: a likely organisation for each unmatched name,
  learned by equi-joins on normalised forms of names whose organisation is
  known (aliases and coded rows).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicode.operators import reports, vocab

# Counters kept per data source by each task: the undercount of any name is at
# most N / (MG_COUNTERS + 1) = 0.0005 N less a little.
MG_COUNTERS = 2000
# Names reported: estimated count at least this share of the source's rows.
REPORT_SHARE = 0.0005
# HyperLogLog register count 2**16: relative standard error about 0.4%.
HLL_LG_K = 16


def _unmatched_org_rows(study_organisations: DataFrame) -> DataFrame:
    role = F.col("contrib_type_id")
    return study_organisations.filter(
        F.col("organisation_id").isNull() & F.col("organisation_name").isNotNull()
        & role.isNotNull() & (role != reports.COLLABORATOR_ROLE)
    ).select("data_source_id", F.col("organisation_name").alias("org_name"))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("data_source_id", T.IntegerType(), True),
    T.StructField("org_name", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
])


def _summarise(k: int):
    """Per-task Misra-Gries summary; the function ships to Python workers by value."""

    def reduce(counts: pd.Series) -> pd.Series:
        # Subtract the (k+1)-th largest count from every counter; drop non-positive ones.
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        out = counts - cut
        return out[out > 0]

    def summarise(batches):
        counters: dict[int, pd.Series] = {}
        for pdf in batches:
            for ds, group in pdf.groupby("data_source_id", sort=False):
                vc = group["org_name"].value_counts()
                s = counters.get(ds)
                s = vc if s is None else s.add(vc, fill_value=0)
                if len(s) > 2 * k:
                    s = reduce(s)
                counters[ds] = s
        for ds, s in counters.items():
            s = reduce(s)
            yield pd.DataFrame({
                "data_source_id": ds, "org_name": s.index.astype(object),
                "count": s.to_numpy().astype("int64"),
            })

    return summarise


def approx_unmatched_name_frequencies(study_organisations: DataFrame,
                                      k: int = MG_COUNTERS,
                                      share: float = REPORT_SHARE) -> DataFrame:
    """Names whose estimated count reaches ``share`` of their source's unmatched rows."""
    rows = _unmatched_org_rows(study_organisations)
    # Counters from the Python summaries; the per-source totals from a plain count.
    names = rows.mapInPandas(_summarise(k), SUMMARY_SCHEMA).groupBy(
        "data_source_id", "org_name").agg(F.sum("count").alias("est_count"))
    totals = rows.groupBy("data_source_id").agg(F.count(F.lit(1)).alias("__n"))
    return names.join(totals, "data_source_id").filter(
        F.col("est_count") >= F.lit(share) * F.col("__n")
    ).select("data_source_id", "org_name", F.col("est_count").cast("long"))


def _domain(df: DataFrame, domain: str, value: Column, unmatched: Column) -> DataFrame:
    return df.filter(unmatched).select(
        "data_source_id", F.lit(domain).alias("domain"), value.alias("value")
    )


def approx_distinct_unmatched_values(study_organisations: DataFrame, study_locations: DataFrame,
                                     study_topics: DataFrame,
                                     study_conditions: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL queue values per data source and domain."""
    role = F.col("contrib_type_id")
    parts = [
        _domain(study_organisations, "organisation", F.col("organisation_name"),
                F.col("organisation_id").isNull() & F.col("organisation_name").isNotNull()
                & role.isNotNull() & (role != reports.COLLABORATOR_ROLE)),
        _domain(study_locations, "country", F.col("country_name"), F.col("country_id").isNull()),
        _domain(study_locations, "city", F.col("city_name"), F.col("city_id").isNull()),
        _domain(study_topics, "topic", F.col("original_value"), F.col("mesh_code").isNull()),
        _domain(study_conditions, "condition", F.lower("original_value"),
                F.col("icd_code").isNull()),
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return values.groupBy("data_source_id", "domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "value"), HLL_LG_K)).cast("long").alias("approx_distinct")
    )


# Suggestions ------------------------------------------------------------------

def normalised_name_udf():
    """Pandas UDF: accents stripped, case folded, punctuation to spaces, spaces collapsed."""

    def normalise(s):
        if s is None:
            return None
        decomposed = unicodedata.normalize("NFKD", s)
        plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()
        words = "".join(ch if ch.isalnum() else " " for ch in plain).split()
        return " ".join(words) or None

    def normalised(names: pd.Series) -> pd.Series:
        return names.map(normalise)

    return F.pandas_udf(normalised, T.StringType())


def _token_set(norm: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.split(norm, " "))), " ")


def _learned_names(org_names: DataFrame, study_organisations: DataFrame,
                   data_objects: DataFrame) -> DataFrame:
    """``(name, org_id, weight)`` evidence: usable aliases and rows that carry an id."""
    q = F.col("qualifier_id")
    aliases = org_names.filter(q.isNotNull() & (q != 10)).select(
        F.col("name"), F.col("org_id"), F.lit(1).alias("weight"))
    so = study_organisations.filter(F.col("organisation_id").isNotNull()).select(
        F.col("organisation_name").alias("name"), F.col("organisation_id").alias("org_id"),
        F.lit(1).alias("weight"))
    do = data_objects.filter(F.col("managing_org_id").isNotNull()).select(
        F.col("managing_org").alias("name"), F.col("managing_org_id").alias("org_id"),
        F.lit(1).alias("weight"))
    return aliases.unionByName(so).unionByName(do).filter(F.col("name").isNotNull())


def _keys(norm: Column) -> Column:
    """Both match keys of a normalised name: tier 1 the name, tier 2 its set of words."""
    return F.explode(F.array(
        F.struct(F.lit(1).alias("tier"), norm.alias("key")),
        F.struct(F.lit(2).alias("tier"), _token_set(norm).alias("key")),
    ))


def suggest_org_matches(queue: DataFrame, org_names: DataFrame, organisations: DataFrame,
                        study_organisations: DataFrame, data_objects: DataFrame) -> DataFrame:
    """For each organisation queue row, the best organisation by normalised name.

    Tier 1 matches the normalised name; tier 2, for the rest, the set of its
    words.  Evidence names and queue names each emit both keys, so one
    aggregation builds a dictionary holding one organisation per (tier, key)
    (most supporting rows, ties to the smallest id) and one join probes it;
    no name is paired with more than one candidate per tier, and the Python
    normalisation runs once per name.
    """
    normalised_name = normalised_name_udf()
    evidence = (
        _learned_names(org_names, study_organisations, data_objects)
        .select("org_id", "weight", _keys(normalised_name(F.col("name"))).alias("k"))
        .select("org_id", "weight", "k.tier", "k.key")
        .filter(F.col("key").isNotNull() & (F.col("key") != ""))
    )
    support = evidence.groupBy("tier", "key", "org_id").agg(F.sum("weight").alias("support"))
    best = F.max(F.struct(F.col("support").alias("s"), (-F.col("org_id")).alias("neg_id")))
    dictionary = support.groupBy("tier", "key").agg(best.alias("__b")).select(
        "tier", "key", (-F.col("__b.neg_id")).alias("org_id"), F.col("__b.s").alias("support"))

    probes = queue.select(*queue.columns, _keys(normalised_name(F.col("org_name"))).alias("k")).select(
        *queue.columns, "k.tier", "k.key")
    matched = probes.join(dictionary, ["tier", "key"], "left")
    # Per queue row, the matching tier with the smallest number (99: none).
    pick = F.min(F.struct(
        F.when(F.col("org_id").isNotNull(), F.col("tier")).otherwise(F.lit(99)).alias("t"),
        F.col("org_id").alias("org_id"), F.col("support").cast("long").alias("support"),
    ))
    chosen = matched.groupBy(*queue.columns).agg(pick.alias("__p")).select(
        *queue.columns,
        F.col("__p.org_id").alias("suggested_org_id"),
        F.when(F.col("__p.t") == 1, F.lit("normalised_name"))
        .when(F.col("__p.t") == 2, F.lit("word_set")).alias("method"),
        F.col("__p.support").alias("support"),
    )
    defaults = vocab.organisation_defaults(organisations).select(
        F.col("id").alias("suggested_org_id"), F.col("default_name").alias("suggested_name"))
    return chosen.join(defaults, "suggested_org_id", "left").select(
        *queue.columns, "suggested_org_id", "suggested_name", "method", "support"
    )

"""Help for curators: names to judge together, and likely codes for what coding leaves.

* ``curation_worklist`` groups unmatched organisation names that differ only in case,
  accents, punctuation or spacing.
* ``suggest_cities`` proposes the cities of the same country whose name differs by one
  character.  Two such names are equal, or become equal when one character is left out of
  one or both; the hashes of these shortened names are joined, then the distance is checked.
* ``find_terms`` finds vocabulary terms named inside longer texts, all in one pass over each
  text by an automaton built from the terms.

Each works on distinct values with their counts, so a frequent value is judged once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicode.functions.lookup import one_row_per_key
from lexicode.operators import vocab


def name_key(name: str) -> str:
    """Lower-cased letters and digits without accents; any other characters count as one space."""
    out = []
    for character in unicodedata.normalize("NFD", name.lower()):
        kind = unicodedata.category(character)
        if kind[0] != "M":
            out.append(character if kind[0] == "L" or kind == "Nd" else " ")
    return " ".join("".join(out).split())


@F.pandas_udf(T.StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def curation_worklist(queue: DataFrame, org_names: DataFrame) -> DataFrame:
    """One row for each group of alike names of an organisation queue.

    Names that an alias matches are left out, as coding will find them, and so are names
    without a letter or digit.  top_spelling is the commonest name, the smallest of several.
    """
    aliases = vocab.org_alias_keys(org_names).select(F.col("name").alias("__alias"))
    names = (queue.filter("org_name IS NOT NULL").join(aliases, F.lower("org_name") == F.col("__alias"), "left_anti")
             .groupBy("org_name").agg(F.sum("number_of").alias("rows"),
                                      F.sort_array(F.collect_set("data_source_id")).alias("sources")))
    # Few combinations of sources occur, so gathering them stays small for any group.
    return (names.withColumn("name_key", _name_keys("org_name")).filter("name_key <> ''").groupBy("name_key").agg(
        F.sum("rows").alias("number_of"), F.count("*").alias("n_spellings"),
        F.min(F.struct(-F.col("rows"), "org_name"))["org_name"].alias("top_spelling"),
        F.size(F.array_distinct(F.flatten(F.collect_set("sources")))).cast("long").alias("n_sources")))


def _shortened(name: Column) -> Column:
    """Hashes of a name and of what is left of it without one of its characters."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))))
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))).alias("__short")


def suggest_cities(study_locations: DataFrame, geo_names: DataFrame) -> DataFrame:
    """Cities at a distance of one character at most from each unmatched city name.

    ``study_locations`` is coded; only rows with a country and without a city id count.
    """
    left = (study_locations.filter("city_id IS NULL AND city_name IS NOT NULL AND country_id IS NOT NULL")
            .groupBy("country_id", F.lower("city_name").alias("city_key")).agg(F.count("*").alias("number_of")))
    cities = geo_names.filter("feature = 'city' AND country_id IS NOT NULL")
    known = cities.filter("alt_name IS NOT NULL").select("country_id", "geoname_id", F.lower("alt_name").alias("known")).distinct()
    pairs = (left.select("*", _shortened(F.col("city_key")))
             .join(known.select("*", _shortened(F.col("known"))), ["country_id", "__short"])
             .withColumn("distance", F.levenshtein("city_key", "known", 1)).filter("distance >= 0"))
    names = cities.groupBy("geoname_id").agg(F.min("std_name").alias("suggested_name"))
    return (pairs.groupBy("country_id", "city_key", "geoname_id")
            .agg(F.min("distance").alias("distance"), F.first("number_of").alias("number_of"))
            .join(names, "geoname_id")
            .select("country_id", "city_key", "geoname_id", "suggested_name", "distance", "number_of"))


def _part_of_word(character: str) -> bool:
    kind = unicodedata.category(character)
    return kind[0] in "LM" or kind == "Nd"


def terms_in(text: str, automaton) -> list[str]:
    """The terms that a text names as whole words, without those inside a longer one."""
    found = []
    for last, term in automaton.iter(text):
        start, stop = last + 1 - len(term), last + 1
        if (start == 0 or not _part_of_word(text[start - 1])) and (stop == len(text) or not _part_of_word(text[stop])):
            found.append((start, stop, term))
    out, reached = set(), 0
    for _, stop, term in sorted(found, key=lambda x: (x[0], -x[1])):
        if stop > reached:
            out.add(term)
            reached = stop
    return sorted(out)


def find_terms(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """(text_value, term, code, code_term, number_of) for rows with text_value, null or not.

    ``entries`` has entry, code and term; of several codes the smallest is proposed.  The
    terms, a vocabulary of fixed size, are sent to all tasks.
    """
    terms = one_row_per_key(entries.select(F.lower("entry").alias("entry"), "code", "term").filter("entry <> ''"),
                            ["entry"], ["code", "term"])
    sent = texts.sparkSession.sparkContext.broadcast([row.entry for row in terms.select("entry").collect()])

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in sent.value:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            yield batch.map(lambda text: terms_in(text, automaton) if sent.value else [])

    values = texts.filter("text_value IS NOT NULL").groupBy("text_value").agg(F.count("*").alias("number_of"))
    return (values.select("*", F.explode(found("text_value")).alias("entry")).join(terms, "entry")
            .select("text_value", F.col("entry").alias("term"), "code", F.col("term").alias("code_term"), "number_of"))

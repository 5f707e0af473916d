"""Reading source tables and vocabularies with their declared schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a directory of parquet
files, optionally partitioned by ``data_source_id``).  Reads validate the
physical schema against ``lexicode.schemas.DECLARED`` and select the declared
columns only, so later filters and projections still reach the parquet scan
(``PushedFilters`` / pruned ``ReadSchema``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicode import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Fail unless ``actual`` holds every declared column with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


@dataclass(frozen=True)
class TableSource:
    """The tables of one catalogue folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str, data_source_id: int | None = None) -> DataFrame:
        """Read a table with its declared columns, optionally one data source only."""
        declared = schemas.DECLARED[name]
        try:
            raw = self.spark.read.parquet(self.path(name))
        except Exception as exc:  # the reader raises AnalysisException for a missing path
            raise SchemaMismatch(f"table {name} cannot be read at {self.path(name)}: {exc}") from exc
        check_schema(name, raw.schema, declared)
        df = raw.select(*declared.names)
        if data_source_id is not None:
            df = df.filter(F.col("data_source_id") == F.lit(data_source_id))
        return df

    def tables(self, names, data_source_id: int | None = None) -> dict[str, DataFrame]:
        return {n: self.read(n, data_source_id) for n in names}


@dataclass(frozen=True)
class JdbcTableSource:
    """Tables of one relational database, read in parallel over JDBC.

    A table with a numeric row key is read by ``partitions`` parallel range
    queries on that key, bounded by one ``min``/``max`` query; others are read
    as one query.  A data source filter is pushed into the database query.
    Reads are checked against the declared schemas like parquet reads.
    """

    spark: SparkSession
    url: str
    properties: dict
    partitions: int = 8

    def _bounds(self, name: str) -> tuple[int | None, int | None]:
        row = (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=f'SELECT MIN("id") AS lo, MAX("id") AS hi FROM {name}',
                     **self.properties)
            .load()
            .first()
        )
        return (row[0], row[1]) if row is not None else (None, None)

    def read(self, name: str, data_source_id: int | None = None) -> DataFrame:
        declared = schemas.DECLARED[name]
        reader = self.spark.read.format("jdbc").options(url=self.url, dbtable=name,
                                                        **self.properties)
        if schemas.ROW_KEY.get(name) == "id":
            lo, hi = self._bounds(name)
            if lo is not None:
                reader = reader.options(partitionColumn="id", lowerBound=str(lo),
                                        upperBound=str(hi + 1),
                                        numPartitions=str(self.partitions))
        raw = reader.load()
        check_schema(name, raw.schema, declared)
        df = raw.select(*declared.names)
        if data_source_id is not None:
            df = df.filter(F.col("data_source_id") == F.lit(data_source_id))
        return df

    def tables(self, names, data_source_id: int | None = None) -> dict[str, DataFrame]:
        return {n: self.read(n, data_source_id) for n in names}


@dataclass(frozen=True)
class CombinedSource:
    """Coded tables from one source and vocabularies from another, joined in Spark."""

    tables_source: object
    vocabulary_source: object

    @property
    def spark(self) -> SparkSession:
        return self.vocabulary_source.spark

    def read(self, name: str, data_source_id: int | None = None) -> DataFrame:
        src = self.vocabulary_source if name in schemas.VOCABULARY_TABLES else self.tables_source
        return src.read(name, data_source_id)

    def tables(self, names, data_source_id: int | None = None) -> dict[str, DataFrame]:
        return {n: self.read(n, data_source_id) for n in names}

    def path(self, name: str) -> str:
        return self.tables_source.path(name)


def as_source(spark: SparkSession, tables) -> "TableSource | JdbcTableSource | CombinedSource":
    """A catalogue folder path, or an already built source, as a source."""
    return TableSource(spark, tables) if isinstance(tables, str) else tables


def scan_source_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts and distinct row keys per table and data source.

    One aggregation per table; each is a partial + final hash aggregate, so a
    data source holding most rows does not land in one task before the
    partial step.
    """
    parts = []
    for name, df in tables.items():
        key: Column = F.col(schemas.ROW_KEY[name])
        parts.append(
            df.groupBy("data_source_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
            .select(
                F.lit(name).alias("table_name"), "data_source_id", "row_count", "distinct_keys"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCAN_SOURCE_TABLES_SQL = """
SELECT 'studies' AS table_name, data_source_id, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM studies GROUP BY data_source_id
UNION ALL SELECT 'study_organisations', data_source_id, count(*), count(DISTINCT id) FROM study_organisations GROUP BY data_source_id
UNION ALL SELECT 'study_locations', data_source_id, count(*), count(DISTINCT id) FROM study_locations GROUP BY data_source_id
UNION ALL SELECT 'study_topics', data_source_id, count(*), count(DISTINCT id) FROM study_topics GROUP BY data_source_id
UNION ALL SELECT 'study_conditions', data_source_id, count(*), count(DISTINCT id) FROM study_conditions GROUP BY data_source_id
UNION ALL SELECT 'data_objects', data_source_id, count(*), count(DISTINCT id) FROM data_objects GROUP BY data_source_id
UNION ALL SELECT 'journal_details', data_source_id, count(*), count(DISTINCT sd_oid) FROM journal_details GROUP BY data_source_id
"""

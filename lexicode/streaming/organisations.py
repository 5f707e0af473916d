"""Coding study organisation rows as they arrive, and keeping their review queue current.

Both jobs read ``study_organisations`` as a file stream (new parquet files
appended to the table's folder) and apply the batch operator
``lexicode.operators.organisations.code_study_organisations`` unchanged: the
dictionaries are static DataFrames, so each lookup is a stream-static left
join, broadcast to the micro-batch.  Rows are stamped with the micro-batch
time (``current_timestamp()`` inside a streaming query).

Every micro-batch sends the dictionaries to all executors anew.  So a micro-batch takes up
to ``BATCH_BYTES`` of new files, however small each is, and what is sent stays small
beside the rows coded.

* ``stream_code_study_organisations`` appends coded rows through the parquet
  file sink, whose commit log makes the output exactly-once across restarts.
* ``stream_unmatched_org_counts`` keeps running counts of still-unmatched names
  in the checkpointed state store and publishes the whole queue after every
  micro-batch: each publication is written to a fresh folder and then
  recorded in an append-only publication log, the commit marker readers use.
* ``stream_merge_sponsor_funder_roles`` reads the coded rows as a second stream and
  keeps, for each study and organisation, the first sponsor and funder row in the
  state store.  Groups that a micro-batch changed are appended to a log; as first ids
  only ever fall, the least ids in the log are current, and a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicode import schemas
from lexicode.functions.scope import UNCODED
from lexicode.operators import reports, roles
from lexicode.operators.organisations import OrgVocabulary, code_study_organisations
from lexicode.sources.tables import TableSource

# New files that one micro-batch takes, unless a number of files is given; a larger file comes alone.
BATCH_BYTES = 1 << 30

QUEUE_SCHEMA = T.StructType([
    T.StructField("data_source_id", T.IntegerType(), True),
    T.StructField("source_table", T.StringType(), True),
    T.StructField("org_name", T.StringType(), True),
    T.StructField("number_of", T.LongType(), False),
])
LOG_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
])


def organisation_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """``study_organisations`` rows as a stream of the parquet files landing in ``folder``.

    Only files whose names match ``file_glob`` are read; each micro-batch takes at
    most ``files_per_trigger`` new files, or ``BATCH_BYTES`` of them if that is not given.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(schemas.STUDY_ORGANISATIONS)
        .option("pathGlobFilter", file_glob)
        .option(*most)
        .parquet(folder)
    )


def stream_vocabulary(spark: SparkSession, tables_dir: str) -> OrgVocabulary:
    """The organisation dictionaries, persisted for the life of a stream.

    Every micro-batch joins against them; without persisting, each batch would
    rebuild them from the vocabulary files.  ``release`` them when the stream ends.
    """
    src = TableSource(spark, tables_dir)
    ov = OrgVocabulary.build(src.read("org_names"), src.read("organisations"))
    return OrgVocabulary(ov.alias_keys.persist(), ov.defaults.persist())


def release(ov: OrgVocabulary) -> None:
    ov.alias_keys.unpersist()
    ov.defaults.unpersist()


def coded_stream(spark: SparkSession, tables_dir: str, ov: OrgVocabulary,
                 stream_folder: str | None = None, file_glob: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Coded rows of the stream; by default the table file of the catalogue folder."""
    if stream_folder is None:
        # A pattern, as a plain path would have to be a folder and the table may be one file.
        stream_folder = f"{tables_dir}/study_organisations.parque[t]"
    rows = organisation_stream(spark, stream_folder, file_glob or "*.parquet", files_per_trigger)
    return code_study_organisations(rows, ov, F.current_timestamp(), UNCODED)


def stream_code_study_organisations(spark: SparkSession, tables_dir: str, out_root: str,
                                    stream_folder: str | None = None,
                                    file_glob: str | None = None,
                                    files_per_trigger: int | None = None) -> DataFrame:
    """Code every row that has arrived, append it to ``out_root/coded``; return that table.

    Runs the stream until all available input is processed (a scheduler can
    start it again at any time; the checkpoint carries on where it stopped).
    """
    ov = stream_vocabulary(spark, tables_dir)
    try:
        coded = coded_stream(spark, tables_dir, ov, stream_folder, file_glob, files_per_trigger)
        query = (
            coded.writeStream.format("parquet")
            .option("checkpointLocation", f"{out_root}/checkpoints/coded")
            .option("path", f"{out_root}/coded")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        release(ov)
    return spark.read.schema(schemas.STUDY_ORGANISATIONS).parquet(f"{out_root}/coded")


def _publisher(spark: SparkSession, out_root: str):
    def publish(batch: DataFrame, epoch: int) -> None:
        path = f"{out_root}/queue/epoch={epoch}/attempt={uuid.uuid4().hex}"
        batch.select(*QUEUE_SCHEMA.names).write.mode("errorifexists").parquet(path)
        spark.createDataFrame([(int(epoch), path)], LOG_SCHEMA).write.mode("append").parquet(
            f"{out_root}/queue_log"
        )

    return publish


def current_queue(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published queue: of the last epoch, the publication with the smallest path.

    An epoch replayed after a restart may be published twice, with equal content.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{out_root}/queue_log")
    latest = log.groupBy().agg(
        F.min_by("path", F.struct(-F.col("epoch"), F.col("path"))).alias("p")
    ).first()
    if latest is None or latest["p"] is None:
        return spark.createDataFrame([], QUEUE_SCHEMA)
    return spark.read.schema(QUEUE_SCHEMA).parquet(latest["p"])


def stream_unmatched_org_counts(spark: SparkSession, tables_dir: str, out_root: str,
                                stream_folder: str | None = None,
                                file_glob: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Running organisation queue of the stream; returns the latest published queue."""
    ov = stream_vocabulary(spark, tables_dir)
    try:
        coded = coded_stream(spark, tables_dir, ov, stream_folder, file_glob, files_per_trigger)
        counts = reports.unmatched_study_organisations(coded)
        query = (
            counts.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{out_root}/checkpoints/queue")
            .foreachBatch(_publisher(spark, out_root))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        release(ov)
    return current_queue(spark, out_root)


def merged_roles(spark: SparkSession, out_root: str) -> DataFrame:
    """The coded rows that have arrived, with sponsor and funder roles merged as last published."""
    coded = spark.read.schema(schemas.STUDY_ORGANISATIONS).parquet(f"{out_root}/coded")
    groups = (
        spark.read.parquet(f"{out_root}/role_log")
        .groupBy("sd_sid", "g_org", "g_name")
        .agg(F.min("sponsor_row_id").alias("sponsor_row_id"), F.min("funder_row_id").alias("funder_row_id"))
    )
    return roles.merge_groups(coded, groups)


def stream_merge_sponsor_funder_roles(spark: SparkSession, tables_dir: str, out_root: str,
                                      stream_folder: str | None = None,
                                      file_glob: str | None = None,
                                      files_per_trigger: int | None = None) -> DataFrame:
    """Code every row that has arrived and merge its study's roles; return the merged table.

    The smallest ids of each role decide, whenever they arrive: an earlier row that a
    smaller id replaces gets its own role back or returns to the table.  Studies are read
    when the stream starts, so the rows of a study have to arrive after it.
    """
    stream_code_study_organisations(spark, tables_dir, out_root, stream_folder, file_glob, files_per_trigger)
    studies = TableSource(spark, tables_dir).read("studies")
    arrived = organisation_stream(spark, f"{out_root}/coded", files_per_trigger=files_per_trigger)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.select("sd_sid", "g_org", "g_name", "sponsor_row_id", "funder_row_id").write.mode(
            "append").parquet(f"{out_root}/role_log")

    query = (
        roles.qualifying_groups(arrived, studies).writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoints/roles")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merged_roles(spark, out_root)

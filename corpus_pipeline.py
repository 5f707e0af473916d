"""From crawled documents to training tokens, as stages that are each written and read again.

Every stage takes (spark, docs, sf_dir) and works on all that the one before it kept.  All
but the last return the columns of documents, further columns with any name among them as
they came; the last adds three columns, which replace those of the same name.

Null and empty texts have no letters, so the first stage drops them; later stages, called on
their own, keep them, and they have no tokens.  Of repeated rows and other near copies the one
with the least doc_id stays.  Empty tables give empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm import bpe, decontaminate, language, near_copies, site_lines
from lexicode.llm.batches import unused
from lexicode.session import shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, for want of letters; fill in missing languages."""
    given = {c: unused(docs, f"given_{c}") for c in ("lang_pred", "score") if c in docs.columns}
    judged = language.identify(docs.withColumnsRenamed(given), language.train(docs))
    return (judged.where(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score")
            .withColumnsRenamed({aside: c for c, aside in given.items()}).select(docs.columns))


def remove_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats on too many of its pages."""
    return site_lines.drop_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens, and whether the ids decode to the text."""
    docs = docs.drop("token_ids", "n_tokens", "decodes")
    given = {c: unused(docs, f"given_{c}") for c in ("decoded_text",) if c in docs.columns}
    coded = bpe.encode_and_decode(docs.withColumnsRenamed(given), bpe.default_vocabulary())
    return coded.select(*[F.col(given.get(c, c)).alias(c) for c in docs.columns],
                        "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("site lines", remove_site_lines),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each returns is written in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus/run-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

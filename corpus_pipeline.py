"""From raw documents to packed training windows, in five stages.

Each stage gets the documents that the stage before it kept, and returns them
with the columns it got; the last returns packed pieces. ``run`` writes every
stage's result as Parquet to the work folder and reads it back, so a lost
executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import language_id, mixing, packing, similar_documents, tokens, toxicity
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts
    without a letter. The model learns from the documents' own labels."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from ``labels``."""
    chain = toxicity.learn_toxicity(docs, toxicity.category_labels(read_table(spark, data_dir, "labels")))
    return chain.predict(docs).where(F.col("toxic") <= toxicity.TOXIC_FROM).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their 5-word shingles, keep one.

    Rows are told apart by their id and text together: repeated rows are
    copies, other texts under the same id, or under none, are documents of
    their own. Null texts and texts without words are kept once per id.
    """
    row = F.xxhash64("doc_id", "text")
    groups = similar_documents.link_documents(docs.select(row.alias("doc_id"), "text"), words=5, percent=80)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row"))
    return (docs.withColumn("_row", row).join(copies, "_row", "left_anti")
            .dropDuplicates(["_row"]).select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target.
    Rows of a source that share an id are taken equally often."""
    times = mixing.mix_sources(docs).where(F.col("repetitions") > 0).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "repetitions").distinct()
    taken = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    again = F.explode(F.sequence(F.lit(1), F.col("repetitions")))
    return taken.select(*docs.columns, again.alias("_again")).drop("_again")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into windows of 2048 ids."""
    return packing.pack_texts(docs, tokens.tokenizer_path(packing.VOCABULARY), packing.END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"{work}/{name}")
    return docs

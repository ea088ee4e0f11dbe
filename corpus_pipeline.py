"""Raw documents to token ids, in stages that each keep what the stage before has kept.

The first stage numbers its rows in a column of its own, as a ``doc_id`` may be null or
repeated; the number is fixed once the stage's result is written, and the fourth stage drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, jobs, mixing, near_duplicates, personal_data, quality_model
from tripflow.plans.store import new_work_dir

#: The column that numbers the rows.
ROW = "_corpus_row"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned classifier rejects, and number the others.

    Null and empty texts are judged like any other; repeated rows are judged alike.
    """
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.keep_good(docs, model).withColumn(ROW, F.monotonically_increasing_id())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: that with the smallest id, one without an id only if none has any.

    Repeated rows are one class, and so are all null and empty texts.
    """
    classes = near_duplicates.near_duplicate_classes(docs, id_col=ROW).toDF(ROW, "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = docs.select(ROW, "doc_id").join(classes, ROW).groupBy("class_id").agg(F.min(order)[ROW].alias(ROW))
    return docs.join(first, ROW, "left_semi")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; null and empty texts stay as they are."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a row for each document and pass that the mix takes words from.

    Null and empty texts have no words and go; a null source is a source of its own.
    """
    return mixing.mixed_documents(docs, row_col=ROW).drop(ROW)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with the word vocabulary; null and empty texts have no tokens."""
    return bpe.encode_texts(docs, jobs.word_vocabulary())


STAGES = [
    ("quality_classifier", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mixing", mixed_sources),
    ("bpe_encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result is written and read again."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

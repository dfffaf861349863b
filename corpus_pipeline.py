"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate, tokenize.

Each stage takes the session, the documents that the stage before it kept and the folder of
the input tables.  Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import byte_pairs, decontamination, jaccard_join, repeated_passages, toxicity
from crashlens.session import work_dir
from crashlens.sources.tables import table_path

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below ``TOXIC``; documents without text stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = toxicity.score(docs.withColumnRenamed("toxicity", "_own_toxicity"), toxicity.fit(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC).drop("toxicity").withColumnRenamed("_own_toxicity", "toxicity").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row of smallest id from each group of near copies; rows without words stay.

    Rows are numbered for the comparison, so repeated rows are copies too, and clashing or missing ids don't matter.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    classes = jaccard_join.near_duplicate_classes(numbered.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    members = classes.join(numbered.select("_row", "doc_id"), "_row")
    kept = (members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"), F.count("*").alias("n"))
            .where("n > 1").select("component_id", F.col("first._row").alias("kept")))
    copies = members.join(kept, "component_id").where("_row <> kept").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that a document of smaller id has too; ``n_chars``, where there is one, follows the text."""
    cut = repeated_passages.without_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every remaining document, by the vocabulary in TOKENIZER_DIR."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate tables go to a new folder under ``spark.checkpoint.dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

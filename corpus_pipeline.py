"""From raw documents to a training mix: five stages, each written before the next begins.

A stage takes ``(spark, docs, data folder)`` and returns a DataFrame; all but the last return
the columns of ``documents``, so a stage can be left out or run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.llm.decontaminate import drop_leaked
from mixspark.llm.jaccard_join import keep_one_of_each
from mixspark.llm.language_id import UNKNOWN, label_languages, train_language_model, training_sample
from mixspark.llm.mixing import flattened_weights, mix_sources, source_sizes
from mixspark.llm.queries import DOCS_PER_LANGUAGE
from mixspark.llm.substring_dedup import remove_repeats
from mixspark.session import materialize
from mixspark.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without one, such as empty ones, go."""
    model = train_language_model(training_sample(docs, DOCS_PER_LANGUAGE))
    labelled = label_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return labelled.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80% or more."""
    return keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that stand elsewhere too; documents that hold nothing else go."""
    cut = remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the ``benchmark`` table."""
    return drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources weigh more, in random order."""
    return mix_sources(docs, flattened_weights(source_sizes(docs)))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

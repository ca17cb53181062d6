"""The operators applied to whole tables, with the settings that a corpus run uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.llm.decontaminate import find_leaks
from mixspark.llm.embedding_dedup import link_embeddings
from mixspark.llm.jaccard_join import link_documents
from mixspark.llm.katz import score_texts
from mixspark.llm.language_id import label_languages, train_language_model, training_sample
from mixspark.llm.license_scan import scan_licenses
from mixspark.llm.mixing import flattened_weights, mix_sources, source_sizes
from mixspark.llm.phrases import top_phrases
from mixspark.llm.secret_scan import scan_versions
from mixspark.llm.substring_dedup import remove_repeats
from mixspark.llm.url_filter import judge_urls
from mixspark.plans.workspace import new_workspace
from mixspark.sources.tables import read_table

#: Hosts and path starts to allow or block; the longest that fits a url decides.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

#: Whole labelled texts of each language that the language model learns from, about.
DOCS_PER_LANGUAGE = 300


def fold(column: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of the column as text, modulo ``folds``; 0 for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and whether to keep it for every embedding."""
    linked = link_embeddings(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, changed words included."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(training_sample(docs.where(fold("doc_id", 5) != 0), DOCS_PER_LANGUAGE))
    labelled = label_languages(docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out")), model)
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "lang_runs")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or dropped so that small sources weigh more, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, flattened_weights(source_sizes(docs)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document: by phrase alone (``base``) and with the notices."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["exact"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
        "spans",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near-equal documents for every document."""
    return link_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model that has not seen the held-out seventh."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most closely."""
    return top_phrases(read_table(spark, data_dir, "documents").select("text", "lang"), top=2000)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, found with a new ledger."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, f"{new_workspace(spark, 'secrets')}/ledger")
    kinds = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from changeflow.llm.decontamination import flag_contaminated, split_items
from changeflow.llm.extraction import extract_main_text
from changeflow.llm.fingerprints import measure_edit_sensitivity
from changeflow.llm.language import fit_language_tagger, identify_languages
from changeflow.llm.likelihood import fit_masked_model, score_likelihood
from changeflow.llm.mixing import mix_sources, word_count
from changeflow.llm.repeats import remove_duplicate_spans
from changeflow.llm.sharding import assign_shards
from changeflow.llm.simhash import near_duplicates
from changeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from changeflow.runtime.scratch import materialize
from changeflow.sources.datasets import read

SHARD_COUNT = 40


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are ``held_out`` of training for evaluation."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    tagger = fit_language_tagger(documents.where(~held_out))
    return _with_held_out_flag(identify_languages(documents, tagger), held_out)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report their offsets."""
    return remove_duplicate_spans(read(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    return build_shard_manifest(read(spark, data_dir, "documents"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    documents = read(spark, data_dir, "documents")
    return score_likelihood(documents, fit_masked_model(documents))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    items = split_items(read(spark, data_dir, "benchmark"))
    return flag_contaminated(read(spark, data_dir, "documents"), items)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def multiset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy of it, and report their similarity."""
    edits = measure_edit_sensitivity(read(spark, data_dir, "documents"))
    hashed = edits.withColumn("edited", sha2("edited", 256))
    return hashed.withColumnRenamed("edited", "edited_sha256")


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sampling schedule for a corpus-sized training run with rebalanced sources."""
    documents = read(spark, data_dir, "documents")
    token_counts = materialize(
        documents.select("doc_id", "source", word_count().alias("n_tokens"))
    )
    return mix_sources(token_counts, tokens=col("n_tokens"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of the labels are ``held_out`` of training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, read(spark, data_dir, "labels").where(~held_out)
    )
    return _with_held_out_flag(score_toxicity(documents, model), held_out)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_main_text(read(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def build_shard_manifest(
    documents: DataFrame, shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Return each document's shard assignment, with a checksum for readers to verify its text.

    ``law`` is the balancing criterion, here bytes. ``grown_shard`` is always null because changing
    the shard count repacks from scratch. A null text gets the checksum of an empty string.
    """
    checksum = crc32(coalesce("text", lit("")))
    shards = assign_shards(
        documents, shard_count=shard_count, carry={"text_crc32": checksum}
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_held_out_flag(predictions: DataFrame, held_out: Column) -> DataFrame:
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )

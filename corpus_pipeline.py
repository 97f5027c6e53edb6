"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet and read
back as the next stage's ``docs``, so losing an executor only recomputes part of one stage. Every
stage but the last preserves its input columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from changeflow.llm.decontamination import drop_contaminated, split_items
from changeflow.llm.language import fit_language_tagger, keep_identified
from changeflow.llm.mixing import MixTarget, mix_sources, word_count
from changeflow.llm.queries import build_shard_manifest
from changeflow.llm.simhash import drop_near_duplicates
from changeflow.runtime.scratch import materialize
from changeflow.runtime.session import open_session
from changeflow.sources.datasets import read

# Only downsample large sources: upsampling would reintroduce duplicates after deduplication.
MIX_TARGET = MixTarget(entropy=0.95, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not at least half in one language."""
    return keep_identified(docs, fit_language_tagger(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, split_items(read(spark, sf_dir, "benchmark")))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and drop texts with no words. Null counts as a source."""
    # Nest the input columns in a struct so that columns added by mixing cannot overwrite them.
    nested_df = docs.select("doc_id", "source", struct("*").alias("document"))
    mixed_df = mix_sources(
        nested_df, MIX_TARGET, word_count("document.text"), with_progress=False
    )
    return mixed_df.select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a shard and position, regardless of content, balancing shards by bytes."""
    return build_shard_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", even_out_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the shard manifest."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its manifest."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the manifest")
    args = parser.parse_args()
    run(open_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

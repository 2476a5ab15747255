"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
shared directory, so a downstream failure does not recompute them. Both quality filters are fitted
on the labelled documents in the data directory, which still include the negative examples.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import (
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    queries,
)
from shoptrail.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a certified cutoff for their language."""
    return quality_rules.filter_by_rules(docs, queries.rule_cutoffs(spark, sf_dir))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return quality_classifier.filter_by_score(
        docs, queries.fit_quality_network(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    clusters = near_duplicates.cluster_near_duplicates(docs, count_links=False)
    return near_duplicates.deduplicate_by_cluster(docs, clusters)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Repeated documents keep their `doc_id`."""
    return mixing.resample_documents(
        docs, queries.plan_standard_mix(mixing.measure_documents(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 1024-token sequences."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

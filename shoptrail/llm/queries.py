"""Jobs that run the corpus operators on a data directory with production parameters."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit

from shoptrail.llm import (
    html_extraction,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    tool_calls,
)
from shoptrail.operators.ranking import with_row_index

TOKENIZER_FILE = "byte_bpe_50k.json"
# Weights are assigned round-robin to sources sorted by code point, nulls last.
SOURCE_WEIGHTS = (3, 1, 2)
# Index of the fold excluded from training, followed by the number of folds for each model.
HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
# Vectors whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_ID_STEP = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the held-out fold; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences each document names or quotes, and its first and last mention positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def rule_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the certified quality rule cutoffs for each language."""
    return quality_rules.calibrate_cutoffs(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    return quality_rules.calibrate_and_evaluate(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def fit_quality_network(
    spark: SparkSession, data_dir: str
) -> quality_classifier.ByteNetwork:
    """Fit the quality classifier on the labels outside the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return quality_classifier.fit_classifier(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    return quality_classifier.score_documents(
        documents, fit_quality_network(spark, data_dir)
    ).select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (col("score") >= quality_classifier.ACCEPTED_FROM)
        .cast("int")
        .alias("predicted"),
    )


def plan_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with `SOURCE_WEIGHTS` and at most two copies."""
    sources = with_row_index(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source")], "turn"
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("turn") % len(SOURCE_WEIGHTS)).cast("int")]
    return mixing.plan_mix(
        doc_sizes, sources.withColumn("weight", weight), scale=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    doc_sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    return mixing.count_copies(doc_sizes, plan_standard_mix(doc_sizes)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def _pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_into_segments(documents, tokenizer_file)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign segments to positions in 1024-token sequences, replacing token ids with a checksum."""
    segments = _pieces(documents, tokenizer_dir)
    return packing.pack_segments(
        segments.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of token ids."""
    segments = _pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.assemble_sequences(packing.pack_segments(segments))


def formatted_chats(
    spark: SparkSession,
    data_dir: str,
    tools: Mapping[str, tool_calls.Schema] | None = None,
) -> DataFrame:
    """Format each conversation as canonical JSON, linking and validating its calls to `tools`."""
    return tool_calls.format_chats(
        read_table(spark, data_dir, "conversations"), tools or {}
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each query vector among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    index = neighbours.build_index(embeddings)
    return neighbours.search_index(
        index, queries, neighbours.tune_search_params(index, queries)
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "n_links")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under language models trained without the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.fit_language_model(documents.filter(~is_held_out))
    scores = language_model.score_texts(documents, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])

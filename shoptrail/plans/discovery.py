"""Graph analysis and pattern mining jobs: product centrality, account groups, frequent patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.flows import PURCHASE_FUNNEL
from shoptrail.graphs import accounts
from shoptrail.graphs.absorption import compute_absorption_probability
from shoptrail.graphs.communities import find_communities
from shoptrail.graphs.pagerank import pagerank
from shoptrail.mining import patterns
from shoptrail.mining.similarity import find_similar_sets
from shoptrail.operators import products, trails
from shoptrail.plans.inputs import Shop


def _build_transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.count_product_transitions(Shop(spark, data_dir).actions()).toDF(
        "source", "target", "weight"
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product-to-product click transition graph."""
    return pagerank(_build_transition_graph(spark, data_dir)).withColumnRenamed(
        "node", "product_id"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together, without using the category columns."""
    return find_communities(_build_transition_graph(spark, data_dir)).withColumnRenamed(
        "node", "product_id"
    )


def page_goal_probability(
    spark: SparkSession, data_dir: str, goal: int = PURCHASE_FUNNEL[-1]
) -> DataFrame:
    """Compute the probability of reaching the goal page from each page before exiting."""
    transitions = trails.compute_transition_probabilities(
        Shop(spark, data_dir).actions()
    )
    probabilities = compute_absorption_probability(
        transitions.toDF("state", "next_state", "chance"), goal
    )
    return probabilities.withColumnRenamed("state", "page_id")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by shared sessions, such as households."""
    return accounts.group_users_by_shared_sessions(Shop(spark, data_dir).actions())


def ad_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings: accounts with high click counts for the same ad, city and day."""
    return accounts.find_fraud_rings(Shop(spark, data_dir).ad_clicks())


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine orders for frequent itemsets of up to five categories, as bundle candidates."""
    return patterns.find_frequent_category_sets(Shop(spark, data_dir).actions())


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sessions for frequent sequences of up to seven pages, allowing gaps."""
    return patterns.find_frequent_page_sequences(Shop(spark, data_dir).actions())


def similar_shoppers(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find all account pairs with similar sets of clicked products, such as bots or duplicates."""
    clicks = products.select_clicked_products(Shop(spark, data_dir).actions())
    user_products = clicks.select(
        col("user_id").alias("owner"), col("product_id").alias("item")
    )
    pairs = find_similar_sets(user_products.dropna(), threshold, min_products)
    return pairs.toDF("user_a", "user_b", "shared_products", "similarity")

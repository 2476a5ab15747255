"""Model training and inference jobs. Jobs with a `cutoff` train only on data before that date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models.embeddings import embed_products
from shoptrail.models.forecast import forecast_category_clicks
from shoptrail.models.fraud_scores import score_clickers
from shoptrail.models.next_page import predict_next_pages
from shoptrail.models.order_propensity import score_sessions
from shoptrail.models.recommendations import recommend
from shoptrail.models.segments import segment_shoppers
from shoptrail.models.traffic_anomalies import detect_traffic_spikes
from shoptrail.models.user_return import score_return_propensity
from shoptrail.plans.inputs import MODEL_CUTOFF, Shop


def session_order_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each new session's order probability from its first minute of activity."""
    return score_sessions(Shop(spark, data_dir).actions(), cutoff)


def user_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each user's probability of returning within a week, for win-back targeting."""
    return score_return_propensity(Shop(spark, data_dir).actions(), cutoff)


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the page to prefetch after each two-page sequence, and report the accuracy."""
    return predict_next_pages(Shop(spark, data_dir).actions(), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten products per shopper, excluding products they have already clicked."""
    return recommend(Shop(spark, data_dir).actions().filter(col("date") < cutoff))


def category_click_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return one week of daily click forecasts per category, alongside the actuals."""
    return forecast_category_clicks(Shop(spark, data_dir).actions(), cutoff)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into eight segments by their distribution of clicks across categories."""
    return segment_shoppers(Shop(spark, data_dir).actions())


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings in which products browsed together have similar vectors."""
    return embed_products(Shop(spark, data_dir).actions())


def ad_fraud_scores(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Score each ad-clicking user for fraud, using manual bans as training labels."""
    shop = Shop(spark, data_dir)
    return score_clickers(shop.ad_clicks(), shop.manual_bans(), cutoff)


def ad_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in hourly click counts per ad and area."""
    return detect_traffic_spikes(Shop(spark, data_dir).ad_clicks())

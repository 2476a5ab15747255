"""Source tables and default parameters for the jobs."""

from datetime import date

from pyspark.sql import DataFrame

from shoptrail.operators.actions import conform
from shoptrail.operators.ad_log import parse_clicks
from shoptrail.operators.cohorts import CohortBounds, select_weighted_cohort
from shoptrail.sources.parquet import ParquetTables

STANDARD_COHORT = CohortBounds("2019-07-17", "2019-07-25", start_age=20, end_age=50)
# Models are trained on data before this date and evaluated on data from this date onward.
MODEL_CUTOFF = date(2019, 7, 22)


class Shop(ParquetTables):
    """Reader for the shop's source tables in a data directory."""

    def raw_actions(self) -> DataFrame:
        """Read the raw action log."""
        return self.read("user_visit_action")

    def actions(self) -> DataFrame:
        """Read the action log and conform it to the typed schema."""
        return conform(self.raw_actions())

    def cohort(self, bounds: CohortBounds) -> DataFrame:
        """Return the conformed, weighted actions of the cohort defined by `bounds`."""
        return select_weighted_cohort(self.raw_actions(), self.users(), bounds)

    def users(self) -> DataFrame:
        """Read the user dimension. `user_id` is not guaranteed to be unique."""
        return self.read("user_info")

    def catalogue(self) -> DataFrame:
        """Read the product dimension. `product_id` is not guaranteed to be unique."""
        return self.read("product_info")

    def cities(self) -> DataFrame:
        """Read the city dimension, which maps cities to sales areas."""
        return self.read("city_info")

    def ad_messages(self) -> DataFrame:
        """Read the stored messages from the ad-click topic."""
        return self.read("ads_log")

    def ad_clicks(self) -> DataFrame:
        """Parse the stored ad messages and return the valid clicks."""
        return parse_clicks(self.ad_messages())

    def manual_bans(self) -> DataFrame:
        """Read the manually maintained blacklist as stored at call time."""
        return self.read("manual_bans")

    def stored_counters(self) -> DataFrame:
        """Read the click counters from the legacy system."""
        return self.read("ad_counter_store")

    def conditions(self) -> DataFrame:
        """Read the saved report parameters."""
        return self.read("report_conditions")

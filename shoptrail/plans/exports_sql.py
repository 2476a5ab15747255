"""DuckDB reference queries for the export jobs."""

from shoptrail.plans.inputs_sql import WITH_ACTIONS, WITH_CLICKS
from shoptrail.plans.regions_sql import AREA_CITY_ROLLUP
from shoptrail.plans.reports_sql import ACTION_COHORT

CATALOG_SCAN = "SELECT * FROM user_visit_action"

TABLE_REPLACE = "SELECT * FROM product_info"

COHORT_CHECKPOINT = ACTION_COHORT

JDBC_OVERWRITE = AREA_CITY_ROLLUP

JDBC_TRUNCATE_LOAD = f"{WITH_ACTIONS} SELECT * FROM category_counts"

BLACKLIST_TABLE = f"{WITH_CLICKS} SELECT * FROM blacklist"

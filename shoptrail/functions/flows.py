"""Expressions for page flows and their steps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    lit,
    struct,
    substring_index,
    transform,
    zip_with,
)

from shoptrail.functions.text import as_integer, tokens

# Page ids from the landing page to a completed payment.
PURCHASE_FUNNEL = (1, 2, 3, 4, 5, 6, 7)
STEP_SEPARATOR = "->"


def step_label(page: Column, next_page: Column) -> Column:
    """Format a step as the label `a->b`."""
    return concat(page.cast("string"), lit(STEP_SEPARATOR), next_page.cast("string"))


def step_source(label: Column) -> Column:
    """Extract the source page id from a step label."""
    return as_integer(substring_index(label, STEP_SEPARATOR, 1))


def steps_of(flow: Column) -> Column:
    """Parse a comma-separated flow into distinct adjacent `(page_id, next_page_id)` pairs.

    A non-integer token breaks the flow: `"2,3,cart,5,6"` has the steps 2->3 and 5->6.
    """
    pages = transform(tokens(flow), as_integer)
    pairs = zip_with(
        pages,
        F.slice(pages, 2, array_size(pages)),
        lambda page, next_page: struct(
            page.alias("page_id"), next_page.alias("next_page_id")
        ),
    )
    valid_steps = F.filter(
        pairs, lambda step: step.page_id.isNotNull() & step.next_page_id.isNotNull()
    )
    return array_distinct(valid_steps)

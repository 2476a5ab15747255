"""Article extraction by wrapper induction, with one wrapper learned from all pages of each host.

Pages are reduced to outlines, which store hashes and lengths instead of text. A host's distinct
tree shapes are aligned into one template, and Spark aggregates per-slot statistics over all
distinct pages. These totals determine each outline's article blocks, whose text is extracted in a
second parsing pass. The result matches `wrappers.extract_articles` on the whole host, without any
task holding all of the host's pages in memory.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    median,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm import wrappers
from shoptrail.llm.batches import iter_sorted_groups, split_into_spans
from shoptrail.llm.frames import Batches, broadcast_if_small, map_batches
from shoptrail.llm.html_tree import parse_page
from shoptrail.llm.page_outlines import align_shapes, article_blocks, build_outline
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
# Per-page overhead added to the HTML size, which also caps the number of pages in a group.
PAGE_BYTES = 16 << 10

_OUTLINE_SCHEMA = (
    "host long, page binary, shape string, skeleton string, wording binary, size long, "
    "nodes array<int>, blocks array<struct<node int, holder int, text long, chars int, links int>>"
)
_TEMPLATE_SCHEMA = (
    "host long, shape_id long, slots array<int>, slot int, parent int, tag string"
)
_COUNT_COLUMNS = (
    "occurrences",
    "chars",
    "link_chars",
    "recurring_chars",
    "blocks",
    "recurring_blocks",
)


def extract_main_text(pages: DataFrame, group_bytes: int = 4 << 20) -> DataFrame:
    """Extract each input row's article, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages are parsed in full, even if long or malformed. Null, empty and
    boilerplate-only pages produce an empty string.

    If a URL has no host or a host has only one page, extraction uses that page's markup alone.
    Duplicate pages each produce a row but count once towards the template. Ties between candidate
    regions go to the earlier one. Other columns are ignored, and empty input gives empty output.
    Each task processes about `group_bytes` of pages at a time, which does not affect the result.
    """
    url = make_valid_utf8(col("url").cast("string"))
    html = make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
    host = nullif(regexp_extract(lower("url"), HOST_PATTERN, 1), lit(""))
    keyed_pages = (
        pages.select(col("page_id").cast("long"), url.alias("url"), html.alias("html"))
        .withColumn("page", unhex(md5(concat_ws("/", md5("html"), host))))
        .withColumn("host", xxhash64(coalesce(host.cast("binary"), "page")))
    )

    def parse_outline(row: dict) -> dict:
        return build_outline(parse_page(row["html"]))

    def select_blocks(row: dict) -> dict:
        return {
            "kept": article_blocks(
                row["skeleton"], row["totals"], row["constant"] or []
            )
        }

    def extract_text(row: dict) -> dict:
        blocks = parse_page(row["html"]).blocks
        return {"text": "\n".join(blocks[index].text for index in row["kept"])}

    outlines = _map_pages(
        keyed_pages.drop("page_id", "url"),
        "html",
        group_bytes,
        parse_outline,
        _OUTLINE_SCHEMA,
    )
    id_cols = {
        "row_id": monotonically_increasing_id(),
        "shape_id": xxhash64("host", "shape"),
    }
    page_stats = _with_wrappers(
        materialize(outlines.withColumns(id_cols), "page_outlines")
    )
    selected = _map_pages(
        page_stats,
        "skeleton",
        group_bytes,
        select_blocks,
        "page binary, kept array<int>",
    )
    annotated = keyed_pages.join(materialize(selected, "article_blocks"), "page").drop(
        "host", "page"
    )
    schema = "page_id long, url string, text string"
    articles = _map_pages(annotated, "html", group_bytes, extract_text, schema)
    return articles.withColumn("n_chars", length("text").cast("long"))


def _map_pages(
    df: DataFrame,
    payload_col: str,
    group_bytes: int,
    func: Callable[[dict], dict],
    schema: str,
) -> DataFrame:
    """Merge `func(row)` into each row, in groups of about `group_bytes` of `payload_col`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch[payload_col]).to_numpy() + PAGE_BYTES
            for start, end in split_into_spans(sizes, group_bytes):
                group = batch.slice(start, end - start).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | func(row) for row in group], arrow_schema
                )

    return map_batches(df, process_batches, schema)


def _with_wrappers(outlines: DataFrame) -> DataFrame:
    """Return each distinct `page` with its `skeleton`, slot `totals` and `constant` blocks."""
    templates = _build_templates(outlines)
    shapes = templates.where(col("shape_id").isNotNull()).select(
        "host", "shape_id", "slots"
    )
    aligned = outlines.join(shapes.drop("host"), "shape_id")
    representatives = aligned.join(
        broadcast_if_small(_select_representative_pages(outlines)), "row_id"
    )
    recurring = _find_recurring_texts(representatives)
    totals = _aggregate_slot_totals(representatives, recurring)

    constant_texts = join_lookup(recurring, totals, ["host", "slot"]).where(
        col("everywhere")
        | (col("recurring_blocks") >= wrappers.CONSTANT_SHARE * col("blocks"))
    )
    constant_texts = materialize(
        constant_texts.select("host", "slot", "text"), "constant_texts"
    )
    first_ids = (
        outlines.groupBy("page").agg(F.min("row_id").alias("row_id")).drop("page")
    )
    deduped = aligned.join(
        broadcast_if_small(materialize(first_ids, "distinct_pages")), "row_id"
    )
    constant_blocks = (
        _explode_blocks(deduped, "row_id")
        .join(broadcast_if_small(constant_texts), ["host", "slot", "text"], "semi")
        .groupBy("row_id")
        .agg(collect_list("place").alias("constant"))
    )
    return (
        deduped.join(materialize(constant_blocks, "constant_blocks"), "row_id", "left")
        .join(_collect_shape_totals(shapes, templates, totals), "shape_id")
        .select("page", "skeleton", "totals", "constant")
    )


def _build_templates(outlines: DataFrame) -> DataFrame:
    """Build each host's template as shape rows (`slots`) and slot rows (`parent` and `tag`)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_TEMPLATE_SCHEMA))

    def iter_template_rows(batches: Batches) -> Iterator[dict]:
        for (host,), parts in iter_sorted_groups(batches, ["host"]):
            shapes = (
                (row["shape_id"], row["shape"])
                for part in parts
                for row in part.to_pylist()
            )
            yield from (row | {"host": host} for row in align_shapes(shapes))

    def align_partition(batches: Batches) -> Batches:
        rows = iter_template_rows(batches)
        while batch_rows := list(islice(rows, 1024)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    shapes = outlines.select("host", "shape_id", "shape").distinct().repartition("host")
    # Seed the alignment with the largest tree, since it has slots for most nodes of the others.
    sorted_shapes = shapes.sortWithinPartitions("host", length("shape").desc(), "shape")
    return materialize(
        map_batches(sorted_shapes, align_partition, _TEMPLATE_SCHEMA), "templates"
    )


def _select_representative_pages(outlines: DataFrame) -> DataFrame:
    """Select one `row_id` per host and `wording`, with its `weight` and the host's row count."""
    representatives = outlines.groupBy("host", "wording", "size").agg(
        F.min(struct("page", "row_id")).row_id.alias("row_id")
    )
    host_stats = representatives.groupBy("host").agg(
        count("*").alias("witnesses"), median(nullif("size", lit(0))).alias("usual")
    )
    size = greatest("size", lit(1))
    weight_factor = least(lit(1), wrappers.OUTSIZED_FROM * col("usual") / size)
    weighted = join_lookup(representatives, host_stats, ["host"]).select(
        "row_id",
        "witnesses",
        ceil(wrappers.FULL_WEIGHT * weight_factor).alias("weight"),
    )
    return materialize(weighted, "witnesses")


def _explode_blocks(outlines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per block, with its index (`place`), its `slot` and its `holder` slot."""

    def resolve_slots(block: Column) -> Column:
        slots = col("slots")
        return block.withField("slot", slots[block.node]).withField(
            "holder", slots[block.holder]
        )

    blocks = posexplode(transform("blocks", resolve_slots)).alias("place", "block")
    return outlines.select("host", *columns, blocks).select(
        "host", *columns, "place", "block.*"
    )


def _find_recurring_texts(representatives: DataFrame) -> DataFrame:
    """Find recurring texts per host and slot. `everywhere` flags those on nearly every page."""
    keys = transform(
        "blocks",
        lambda b: struct(col("slots")[b.node].alias("slot"), b.text.alias("text")),
    )
    slot_texts = representatives.select(
        "host", "witnesses", inline(array_distinct(keys))
    )
    n_pages = col("count")
    total = col("witnesses")
    min_pages = lit(wrappers.RECURRING_PAGES)
    recurring = (
        slot_texts.groupBy("host", "witnesses", "slot", "text")
        .count()
        .where(n_pages >= least(min_pages, greatest(lit(2), ceil(total / 2))))
        .withColumn(
            "everywhere",
            n_pages >= greatest(min_pages, wrappers.CONSTANT_SHARE * total),
        )
    )
    return materialize(recurring.drop("witnesses", "count"), "recurring_texts")


def _aggregate_slot_totals(
    representatives: DataFrame, recurring: DataFrame
) -> DataFrame:
    """Aggregate the same weighted totals as `Layout.add_to_slots` for each host and slot."""
    blocks = _explode_blocks(representatives, "weight").join(
        broadcast_if_small(recurring), ["host", "slot", "text"], "left"
    )
    is_recurring = col("everywhere").isNotNull().cast("int")
    prose_chars = col("chars") - col("links")

    def build_stats(slot_col: str, **values: Column) -> Column:
        names = (*_COUNT_COLUMNS, "fresh_prose", "recurring_prose")
        weighted = ((col("weight") * values.get(name, 0)).alias(name) for name in names)
        return struct(col(slot_col).alias("slot"), *weighted)

    block_stats = build_stats(
        "slot",
        blocks=lit(1),
        chars=col("chars"),
        link_chars=col("links"),
        recurring_blocks=is_recurring,
        recurring_chars=is_recurring * col("chars"),
    )
    container_stats = build_stats(
        "holder",
        fresh_prose=(1 - is_recurring) * prose_chars,
        recurring_prose=is_recurring * prose_chars,
    )
    node_stats = build_stats("slot", occurrences=lit(1))
    slots = explode(transform("nodes", lambda node: col("slots")[node])).alias("slot")
    elements = representatives.select("host", "weight", slots).select(
        "host", inline(array(node_stats))
    )
    contributions = blocks.select(
        "host", inline(array(block_stats, container_stats))
    ).unionByName(elements)
    weighted_prose = F.sum("fresh_prose") + wrappers.RECURRING_WEIGHT * F.sum(
        "recurring_prose"
    )
    totals = contributions.groupBy("host", "slot").agg(
        weighted_prose.alias("held_prose"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    return materialize(totals, "slot_totals")


def _collect_shape_totals(
    shapes: DataFrame, templates: DataFrame, totals: DataFrame
) -> DataFrame:
    """Collect slot `totals` in node order for each `shape_id`. Totals are null for boilerplate."""
    is_short_field = col("tag").isin(*wrappers.FIELD_TAGS) & (
        col("chars") < wrappers.SHORT_FIELD_CHARS * col("blocks")
    )
    field_flags = (
        templates.where(col("slot").isNotNull())
        .join(totals, ["host", "slot"], "left")
        .groupBy("host", "parent")
        .agg(((count("*") > 1) & bool_or(is_short_field)).alias("has_fields"))
        .withColumnRenamed("parent", "slot")
    )
    node_totals = struct(
        "node", struct("held_prose", "has_fields", *_COUNT_COLUMNS).alias("totals")
    )
    shape_totals = (
        shapes.select("host", "shape_id", posexplode("slots").alias("node", "slot"))
        .join(
            totals.join(field_flags, ["host", "slot"], "left"), ["host", "slot"], "left"
        )
        .groupBy("shape_id")
        .agg(sort_array(collect_list(node_totals)).totals.alias("totals"))
    )
    return materialize(shape_totals, "shape_totals")

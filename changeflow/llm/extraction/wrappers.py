"""Induce a wrapper for each host from all its pages and use it to extract their main text.

1. Parse each page once and materialize the result.
2. Merge each host's most frequent layouts into one tree, whose nodes are its *slots*. Align all of
   the host's layouts with that tree, assigning additional path-based slots to unmatched nodes.
3. Count how often each text occurs in each slot across all pages. Constant texts form the
   template; the rest determine the slot's weight.
4. Locate each page's article by its highest-weighted slot and remove the template text.
"""

import json
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from changeflow.llm.common.tasks import map_chunks, sanitize_text
from changeflow.llm.extraction.layout import BLOCKS_TYPE, read_page, shape_from
from changeflow.llm.extraction.matching import merge, slots_of
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats
from changeflow.runtime.sizes import Sized

# Limits the size of the tree each layout is matched against. Nodes outside it are still counted.
MAX_MERGED_LAYOUTS = 8
# Template text must occur on this fraction of the pages with text in its slot, and on a minimum
# number of pages. Articles occasionally repeat a line, so the minimum is higher for prose.
CONSTANT_TEXT_RATIO = 0.8
MIN_PAGES = 2
MIN_PAGES_FOR_PROSE = 4
# A slot's weight is its average varying text length plus its text length on the page. Weights under
# a main heading are boosted; others must reach a fraction of the host's maximum to be candidates.
HEADING_BOOST = 5
MIN_WEIGHT_RATIO = 0.4

_PLACEMENT_FIELDS = ("node", "prose", "headed")
_LAYOUT_KEY = ("host", "layout_id")
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with one block per line.

    Character references are decoded and whitespace is collapsed. Null or empty ``html`` produces
    empty text. For a page with no host, or a host's only page, extraction uses its markup alone.
    Duplicate pages count once when learning rules, but each gets an output row. Other columns are
    ignored.
    """
    parsed = materialize(_parse_pages(pages), codec="zstd")
    alignments = materialize_with_stats(_align_layouts(parsed))
    distinct_pages = (
        parsed.select(*_LAYOUT_KEY, "sightings").where(isnotnull("host")).distinct()
    )
    rules = materialize_with_stats(
        _learn_slot_rules(
            join_many_to_one(distinct_pages, alignments, _LAYOUT_KEY, "inner")
        )
    )
    layout_rules = materialize_with_stats(_attach_layout_rules(alignments.rows, rules))
    pages_with_rules = join_many_to_one(parsed, layout_rules, _LAYOUT_KEY)
    return pages_with_rules.select(
        "page_id", "url", _extract_article_text().alias("text")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``layout``, ``blocks`` and ``sightings`` (block summaries without text)."""

    def parse_chunk(chunk: pa.RecordBatch) -> dict:
        layouts, blocks = zip(*map(read_page, chunk["html"].to_pylist()))
        return dict(
            page_id=chunk["page_id"], url=chunk["url"], layout=layouts, blocks=blocks
        )

    def summarize_block(block: Column) -> Column:
        digest = xxhash64(block.text).alias("digest")
        size = length(block.text).alias("size")
        return struct(
            *(block[name].alias(name) for name in _PLACEMENT_FIELDS), digest, size
        )

    id_columns = col("page_id").cast("bigint"), col("url").cast("string")
    sanitized_pages = pages.select(*id_columns, sanitize_text("html"))
    schema = f"page_id bigint, url string, layout string, blocks {BLOCKS_TYPE}"
    return map_chunks(
        sanitized_pages, parse_chunk, schema, sized_by="html"
    ).withColumns(
        {
            "host": nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")),
            "layout_id": xxhash64("layout"),
            "sightings": transform("blocks", summarize_block),
        }
    )


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Align layouts with their host's wrapper. Return ``slots`` per ``host`` and ``layout_id``."""

    def induce_wrappers(chunk: pa.RecordBatch) -> dict:
        shapes_per_host = (
            map(shape_from, lines.split("\n")) for lines in chunk["layouts"].to_pylist()
        )
        return {
            "host": chunk["host"],
            "tree": [json.dumps(reduce(merge, shapes)) for shapes in shapes_per_host],
        }

    def assign_slots(chunk: pa.RecordBatch) -> dict:
        trees = map(lru_cache(shape_from), chunk["tree"].to_pylist())
        slots = map(slots_of, map(shape_from, chunk["layout"].to_pylist()), trees)
        return {
            "host": chunk["host"],
            "layout_id": chunk["layout_id"],
            "slots": list(slots),
        }

    layouts = materialize(
        parsed.where(isnotnull("host")).groupBy(*_LAYOUT_KEY, "layout").count()
    )
    rank = row_number().over(
        Window.partitionBy("host").orderBy(desc("count"), "layout")
    )
    top_layouts = layouts.withColumn("rank", rank).where(
        col("rank") <= MAX_MERGED_LAYOUTS
    )
    sorted_layouts = sort_array(collect_list(struct("rank", "layout")))["layout"]
    host_layouts = top_layouts.groupBy("host").agg(
        array_join(sorted_layouts, "\n").alias("layouts")
    )
    trees = materialize_with_stats(
        map_chunks(
            host_layouts,
            induce_wrappers,
            "host string, tree string",
            sized_by="layouts",
        )
    )
    layouts_with_trees = join_many_to_one(layouts, trees, ["host"], "inner")
    schema = "host string, layout_id bigint, slots array<bigint>"
    return map_chunks(layouts_with_trees, assign_slots, schema, sized_by="tree")


def _learn_slot_rules(pages: DataFrame) -> DataFrame:
    """Compute a ``rule`` (weight and template) for each ``host`` and ``slot`` that has text."""

    def get_slot(node: Column) -> Column:
        return get("slots", node)

    pages = materialize(pages)
    filled_slot = explode(array_distinct(transform("sightings.node", get_slot))).alias(
        "slot"
    )
    pages_by_slot = pages.select("host", filled_slot).groupBy("host", "slot")
    occurrences = pages.select("host", "slots", inline(array_distinct("sightings")))
    text_stats = occurrences.groupBy(
        "host", get_slot(col("node")).alias("slot"), "digest", "size", "prose"
    )
    text_stats = join_many_to_one(
        text_stats.agg(count("*").alias("pages"), bool_or("headed").alias("headed")),
        materialize_with_stats(pages_by_slot.agg(count("*").alias("fills"))),
        ["host", "slot"],
        "inner",
    )

    min_pages = when(col("prose"), MIN_PAGES_FOR_PROSE).otherwise(MIN_PAGES)
    is_constant = col("pages") >= greatest(
        min_pages, CONSTANT_TEXT_RATIO * col("fills")
    )
    size_per_page = col("size") * col("pages") / col("fills")
    slot_stats = text_stats.groupBy("host", "slot").agg(
        F.sum(when(is_constant, 0).otherwise(size_per_page)).alias("varying"),
        F.sum(when(is_constant, size_per_page).otherwise(0)).alias("constant"),
        collect_list(when(is_constant, col("digest"))).alias("template"),
        bool_or("headed").alias("headed"),
    )
    # Many constant blocks under a heading, or among varying blocks, indicate a republished article.
    varying = col("varying")
    constant = col("constant")
    is_republished = (
        (constant > varying)
        & (F.size("template") > 2)
        & (col("headed") | (varying > 0))
    )
    rule = struct(
        when(is_republished, varying + constant).otherwise(varying).alias("weight"),
        when(~is_republished, col("template")).alias("template"),
    )
    return slot_stats.select("host", "slot", rule.alias("rule"))


def _attach_layout_rules(layouts: DataFrame, rules: Sized) -> DataFrame:
    """Add each layout's slot ``rules`` and ``top``, the maximum weight in its host's tree.

    The number of slots per host is unbounded, so a host's rules are never collected into one row.
    """
    layout_slots = layouts.select(*_LAYOUT_KEY, explode("slots").alias("slot"))
    grouped_rules = join_many_to_one(
        layout_slots, rules, ["host", "slot"], "inner"
    ).groupBy(*_LAYOUT_KEY)
    layout_rules = grouped_rules.agg(
        map_from_entries(collect_list(struct("slot", "rule"))).alias("rules")
    )
    tree_rules = rules.rows.where(col("slot") >= 0)
    max_weights = materialize_with_stats(
        tree_rules.groupBy("host").agg(F.max("rule.weight").alias("top"))
    )
    joined = layouts.join(layout_rules.hint("merge"), list(_LAYOUT_KEY))
    return join_many_to_one(joined, max_weights, ["host"], sized_by=layouts)


def _extract_article_text() -> Column:
    """Build the article text expression from ``blocks``, ``slots``, ``rules`` and ``top``.

    The last three columns are null for pages without a host.
    """

    def get_rule(block: Column) -> Column:
        return try_element_at("rules", get("slots", block.node))

    def is_content(block: Column) -> Column:
        is_template = array_contains(get_rule(block).template, xxhash64(block.text))
        return ~coalesce(is_template, lit(False))

    def score_candidate(block: Column) -> Column:
        weight = coalesce(get_rule(block).weight, block.node_size) + block.node_size
        # Slots outside the tree have no minimum weight: rarer templates may have shorter articles.
        max_weight = when(get("slots", block.node) >= 0, col("top"))
        is_below_threshold = coalesce(
            weight < MIN_WEIGHT_RATIO * max_weight, lit(False)
        )
        score = when(block.headed, HEADING_BOOST * weight).when(
            ~is_below_threshold, weight
        )
        span = struct(score, block["first"].alias("first"), block["last"].alias("last"))
        return when(isnotnull(score) & is_content(block), span)

    def with_title(article: Column) -> Column:
        """Attach the title: the last ``h1`` up to the article's end, even one before its start."""
        last_node = coalesce(article["last"], lit(2**31 - 1))
        headings = F.filter(
            "blocks", lambda block: block.title & (block.node <= last_node)
        )
        return struct(article.alias("span"), array_max(headings.node).alias("title"))

    def build_text(article: Column) -> Column:
        def is_article_block(block: Column) -> Column:
            is_inside = block.node.between(article.span["first"], article.span["last"])
            is_title = block.node == article.title
            return (is_inside & is_title) | ((is_inside | is_title) & is_content(block))

        return array_join(F.filter("blocks", is_article_block)["text"], "\n")

    # Wrap the best candidate in a one-element array so it is computed per page, not per block.
    best_candidate = array(array_max(transform("blocks", score_candidate)))
    return transform(transform(best_candidate, with_title), build_text)[0]

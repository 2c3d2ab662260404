"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged: elements with the same path become one node. A node's
presentation importance is the entropy of its child sequences (styles), and its content importance
is 1 minus the entropy of each of its texts across pages. Templates repeat both layout and text, so
their subtrees have low importance and are pruned from every page.

The merge is a Spark aggregation over path hashes, so it tolerates skew across hosts. Importance is
propagated by joins, and each page receives only its own pruned nodes, so no task holds a full tree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from saldo.functions import zero_if_null
from saldo.llm.page_roles import Role, assign_roles, is_inline_noise
from saldo.llm.page_tree import TEXT_BLOCK_TAGS, Block, Element, parse_page
from saldo.llm.tasks import map_batches, iter_text_slices
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize, materialize_with

# The paper's attenuation factor: the more styles a node has, the less weight its children get.
_ATTENUATION = 0.9
_LINK_DENSITY_THRESHOLD = 0.7
_DIGITS_PATTERN = re.compile(r"\d+")
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# A page's feature at a node is a style if chars is 0, otherwise a text of that length.
_FEATURE_COLUMNS = ("node", "parent", "depth", "feature", "chars")
_NODE_KEY = ["host", "node"]


def extract_main_text(
    pages: DataFrame, tree: DataFrame | None = None, trust_markup: bool = True
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    ``tree`` comes from ``build_site_style_tree`` and is built from ``pages`` by default. Its noisy
    subtrees are removed. With ``trust_markup``, link lists and elements marked up as menus, ads or
    comments are also removed, while plain paragraphs in a declared article are always kept. Blocks
    are joined in document order with single spaces.

    Null or empty HTML yields empty text, and pages are parsed in full regardless of length or
    depth. A page with no host, or whose host has too few pages, is cleaned using only its markup.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input yields
    empty output.
    """
    tree = build_site_style_tree(pages) if tree is None else tree
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html"
    )
    df = df.withColumns({"host": _host_hash(), "digest": F.unhex(F.sha2("html", 256))})

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, htmls in iter_text_slices(batch["html"]):
                texts = [
                    _extract_page_text(
                        html, set(pruned_nodes.as_py() or ()), trust_markup
                    )
                    for html, pruned_nodes in zip(
                        htmls, batch["cuts"][row_slice], strict=True
                    )
                ]
                yield batch[row_slice].select(["page_id", "url"]).append_column(
                    "text", pa.array(texts)
                )

    with_pruned_nodes = lookup_join(
        df, _find_pruned_nodes(df, tree), ["host", "digest"]
    )
    return map_batches(
        with_pruned_nodes, extract_texts, "page_id long, url string, text string"
    )


def build_site_style_tree(
    pages: DataFrame, threshold: float = 0.5, min_pages: int = 3
) -> DataFrame:
    """Return each host's recurring nodes with their ``importance`` and a ``cut`` flag for pruning.

    A node is recurring if it appears on at least ``min_pages`` pages, regardless of the host's page
    count. Rarer nodes aren't template content and are kept or pruned with their parent. A subtree
    is pruned if none of its nodes reaches the threshold. If that holds for an entire site, its
    pages are duplicates and nothing is pruned.
    """
    with_host = pages.select(_host_hash().alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    schema = ", ".join(f"{name} long" for name in ("host", *_FEATURE_COLUMNS, "pages"))
    features = (
        map_batches(with_host, _count_features, schema)
        .groupBy("host", *_FEATURE_COLUMNS)
        .sum("pages")
    )

    page_count = F.col("sum(pages)")
    chars = F.col("chars")
    nodes = materialize(
        features.groupBy("host", "node", "parent", "depth")
        .agg(
            F.sum(F.when(chars == 0, page_count)).alias("pages"),
            F.count_if(chars == 0).alias("styles"),
            F.sum(F.when(chars == 0, page_count * F.log(page_count))).alias(
                "style_repeats"
            ),
            F.sum(page_count * chars).alias("chars"),
            F.sum(page_count * chars * F.log(page_count)).alias("text_repeats"),
        )
        .filter(F.col("pages") >= max(min_pages, 2))
    )
    hosts = nodes.filter("depth = 0").select("host")
    max_entropy = F.log("pages")
    recurring_nodes = (
        lookup_join(nodes, hosts, ["host"], "inner")
        .withColumn(
            "presentation", 1 - F.col("style_repeats") / F.col("pages") / max_entropy
        )
        .withColumn("content", 1 - F.try_divide("text_repeats", chars) / max_entropy)
    )
    return _score_nodes(recurring_nodes, threshold)


def _host_hash() -> Column:
    hostname = F.regexp_extract(F.lower(F.col("url").cast("string")), _HOST_PATTERN, 1)
    return F.when(hostname != "", F.xxhash64(hostname))


def _score_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Compute composite importance bottom-up, treating a node's own text as one of its children.

    A node inherits from the mean of its children, weighted by page count. Its importance is thus a
    local term plus a fixed fraction of each child's, so it can be computed as a subtree sum.
    """
    pages = F.col("pages")
    content = F.col("content")
    weight = F.col("weight")
    child_totals = nodes.groupBy("host", F.col("parent").alias("node")).agg(
        F.sum(pages).alias("below")
    )
    attenuation = F.pow(F.lit(_ATTENUATION), "styles")
    text_importance = F.when(weight == 0, 1.0).otherwise(
        zero_if_null(content) * pages / weight
    )
    nodes = materialize(
        nodes.join(child_totals, _NODE_KEY, "left")
        .withColumn(
            "weight",
            zero_if_null(F.col("below"))
            + zero_if_null(F.when(content.isNotNull(), pages)),
        )
        .withColumn(
            "importance",
            (1 - attenuation) * F.col("presentation") + attenuation * text_importance,
        )
        .withColumn("per_page", F.try_divide(attenuation, weight))
        .select(
            *_NODE_KEY, "parent", "pages", "content", "weight", "importance", "per_page"
        )
    )
    parents = nodes.selectExpr("host", "node AS parent", "per_page")
    edges = lookup_join(nodes.drop("per_page"), parents, ["host", "parent"], "inner")
    ancestor_tables = _build_ancestor_tables(
        edges.selectExpr(*_NODE_KEY, "parent AS ancestor", "pages * per_page AS share")
    )
    nodes = _aggregate_subtrees(
        nodes,
        ancestor_tables,
        "importance",
        F.sum,
        F.col("importance") * F.col("share"),
    )

    is_important = (F.greatest("importance", content) >= threshold) | (weight == 0)
    nodes = nodes.select(
        *_NODE_KEY, "parent", "pages", "importance", is_important.alias("matters")
    )
    nodes = _aggregate_subtrees(
        nodes, ancestor_tables, "matters", F.bool_or, F.col("matters")
    )
    # Flag only the top node of a noisy subtree. The root has no parent, so it is never flagged.
    retained_parents = nodes.filter("matters").selectExpr(
        "host", "node AS parent", "matters AS parent_stays"
    )
    should_prune = ~F.col("matters") & F.col("parent_stays").isNotNull()
    return lookup_join(nodes, retained_parents, ["host", "parent"]).select(
        *_NODE_KEY, "parent", "pages", "importance", should_prune.alias("cut")
    )


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Return each node's ``ancestor`` 1, 2, 4, ... levels up and the ``share`` propagated to it.

    Pointer jumping needs only about a dozen iterations for a tree thousands of levels deep.
    """
    ancestor_tables = []
    while True:
        edges, metrics = materialize_with(edges, count=F.count("*"))
        if not metrics["count"]:
            return ancestor_tables
        ancestor_tables.append(edges)
        next_hops = edges.selectExpr(
            "host", "node AS ancestor", "ancestor AS next", "share AS onward"
        )
        edges = lookup_join(edges, next_hops, ["host", "ancestor"], "inner")
        edges = edges.selectExpr(
            *_NODE_KEY, "next AS ancestor", "share * onward AS share"
        )


def _aggregate_subtrees(
    nodes: DataFrame,
    ancestor_tables: Sequence[DataFrame],
    column: str,
    agg_func: Callable[[str], Column],
    contribution: Column,
) -> DataFrame:
    """Return the nodes with ``column`` aggregated over each node's entire subtree."""
    values = nodes.select(*_NODE_KEY, column)
    for ancestors in ancestor_tables:
        propagated = values.join(ancestors, _NODE_KEY).select(
            "host", "ancestor", contribution
        )
        values = materialize(
            values.union(propagated)
            .groupBy(_NODE_KEY)
            .agg(agg_func(column).alias(column))
        )
    return materialize(nodes.drop(column).join(values, _NODE_KEY))


def _find_pruned_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the nodes to prune from each page, keyed by ``host`` and ``digest``."""

    def list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, htmls in iter_text_slices(batch["html"]):
                paths = [
                    list(set(_compute_element_paths(parse_page(html)[0])[1]))
                    for html in htmls
                ]
                nodes = pa.array(paths, pa.list_(pa.int64()))
                yield batch[row_slice].select(["host", "digest"]).append_column(
                    "nodes", nodes
                )

    with_host = pages.select("host", "digest", "html").filter("host IS NOT NULL")
    node_lists = map_batches(
        with_host, list_nodes, "host long, digest binary, nodes array<long>"
    )
    page_nodes = materialize(node_lists).select(
        "host", "digest", F.explode("nodes").alias("node")
    )
    pruned_nodes = lookup_join(
        page_nodes, tree.filter("cut").select(_NODE_KEY), _NODE_KEY, "inner"
    )
    return materialize(
        pruned_nodes.groupBy("host", "digest").agg(F.collect_set("node").alias("cuts"))
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, htmls in iter_text_slices(batch["html"]):
            counts: Counter[tuple[int, ...]] = Counter()
            for host, html in zip(
                batch["host"][row_slice].to_pylist(), htmls, strict=True
            ):
                counts.update(_extract_page_features(host, html))
            if counts:
                columns = *np.array(list(counts), np.int64).T, list(counts.values())
                yield pa.record_batch(
                    list(columns), names=["host", *_FEATURE_COLUMNS, "pages"]
                )


def _extract_page_features(host: int, html: str) -> set[tuple[int, ...]]:
    elements, blocks = parse_page(html)
    labels, nodes = _compute_element_paths(elements)
    positions = [(host, nodes[0], -1, 0)]
    for element, node in zip(elements[1:], nodes[1:], strict=True):
        positions.append(
            (host, node, nodes[element.parent], positions[element.parent][3] + 1)
        )

    # Only subtrees containing text are included. Styles collapse consecutive duplicate labels.
    child_labels: dict[int, list[str]] = {block.element: [] for block in blocks}
    for i in reversed(range(1, len(elements))):
        if i in child_labels:
            child_labels.setdefault(elements[i].parent, []).append(labels[i])
    styles = {
        i: " ".join(label for label, _ in groupby(children))
        for i, children in child_labels.items()
    }
    features = {(*positions[i], _hash(style), 0) for i, style in styles.items()}
    for block in blocks:
        # Normalize digits so that counters and dates don't make template text look unique.
        text = _DIGITS_PATTERN.sub("0", block.text)
        features.add((*positions[block.element], _hash(text), len(text)))
    return features


def _extract_page_text(
    html: str, pruned_nodes: Collection[int], trust_markup: bool
) -> str:
    elements, blocks = parse_page(html, is_inline_noise if trust_markup else None)
    labels, nodes = _compute_element_paths(elements)
    roles = (
        assign_roles(elements, blocks)
        if trust_markup
        else [Role.UNDECLARED] * len(elements)
    )
    is_removed = [False] * len(elements)
    for i, element in enumerate(elements):
        is_prose = roles[i] is Role.ARTICLE and (
            labels[i] == element.tag or roles[element.parent] is not Role.ARTICLE
        )
        is_noise = roles[i] is Role.NOISE or (nodes[i] in pruned_nodes and not is_prose)
        is_removed[i] = is_noise or is_removed[element.parent]

    def is_menu(block: Block) -> bool:
        return (
            block.linked > _LINK_DENSITY_THRESHOLD
            and roles[block.element] is Role.UNDECLARED
        )

    retained = (block for block in blocks if not is_removed[block.element])
    return " ".join(
        block.text for block in retained if not (trust_markup and is_menu(block))
    )


def _compute_element_paths(elements: Sequence[Element]) -> tuple[list[str], list[int]]:
    """Return each element's label and path hash.

    Sibling containers with the same label are distinguished by position. Paragraphs and list items
    aren't, because their count varies from page to page.
    """
    labels, nodes = ["body"], [0]
    sibling_counts: Counter[tuple[int, str]] = Counter()
    for element in elements[1:]:
        segment = label = element.tag
        if name := element.attributes.get("class") or element.attributes.get("id"):
            segment = label = f"{label}.{_DIGITS_PATTERN.sub('', name)}"
        if element.tag not in TEXT_BLOCK_TAGS:
            sibling_counts[element.parent, label] += 1
            segment = f"{label} {sibling_counts[element.parent, label]}"
        labels.append(label)
        nodes.append(_hash(segment, nodes[element.parent]))
    return labels, nodes


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1

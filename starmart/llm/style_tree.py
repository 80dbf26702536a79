"""Extract the main text of web pages using a per-site style tree.

The DOM trees of a host's pages are merged: containers with the same position and style become one
node. Layout and text that repeat across a site have low entropy and therefore low importance, and
those branches are pruned from every page. Based on Yi, Liu and Li, "Eliminating noisy information
in web pages for data mining" (KDD 2003).

Entropy cannot detect comments or rotating ads, which differ on every page, or any noise on a
single-page site. Text is therefore down-weighted if it is link text, is marked up as boilerplate,
or lies outside the marked main content.

The tree is a table of nodes built by aggregation, so no task ever holds an entire site. Each page
lists each node once, with its parent, so its cost is linear in its size regardless of depth.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    log,
    struct,
    try_divide,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from starmart.lake.scratch import keeping_last_step
from starmart.llm.columns import text_or_empty
from starmart.llm.markup import Block, Element, parse_blocks, signed_hash
from starmart.llm.rows import apply_row_udf, checkpoint_rows
from starmart.llm.urls import extract_host
from starmart.operators.joins import lookup_join

_BOILERPLATE_WEIGHT = 0.001
_OUTSIDE_CONTENT_WEIGHT = 0.01
_LINK_DENSITY_THRESHOLD = 0.6

_PAGE_SCHEMA = """struct<
    texts array<string>, leaf_of_text array<bigint>, layout bigint, content bigint,
    leaves array<struct<leaf bigint, chars bigint, credit double>>, credible array<bigint>,
    nodes array<bigint>, parents array<bigint>,
    styles array<struct<node bigint, style bigint>>,
    features array<struct<leaf bigint, feature bigint, chars bigint, credit double>>
>"""
_BRANCH_TOTALS_SCHEMA = "array<struct<node bigint, information double, chars bigint>>"


@dataclass(frozen=True)
class PruningConfig:
    """Pruning settings. A branch is removed if its importance (0 to 1) is below `threshold`.

    `content_share` is the fraction of a container's importance that comes from its descendant
    text. The rest comes from the entropy of its own presentation styles.
    """

    threshold: float = 0.3
    content_share: float = 0.9


def extract_main_text(
    pages_df: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return `page_id`, `url` and the `text` of the retained blocks, separated by blank lines.

    The branch containing a page's main text is always retained, unless all its text is boilerplate.
    Ties for the main text go to the earlier one. Null or empty `html` yields an empty text, and
    long pages are not truncated. Pages without a host are evaluated independently. Duplicate pages
    count once in the tree. Returns one row per input row, including duplicates and rows with a
    null id. Other columns are ignored.
    """
    page = apply_row_udf(
        _parse_page, _PAGE_SCHEMA, text_or_empty("html"), extract_host("url")
    ).alias("page")
    parsed_df = checkpoint_rows(
        pages_df.select("page_id", "url", page).select("page_id", "url", "page.*")
    )
    with keeping_last_step():
        importance_df = compute_node_importance(parsed_df, config.content_share)
        noisy_df = checkpoint_rows(
            importance_df.filter(col("importance") < config.threshold).select("node")
        )
        retained_df = checkpoint_rows(_select_retained_leaves(parsed_df, noisy_df))

    def is_retained(_: Column, index: Column) -> Column:
        return array_contains("kept_leaves", get("leaf_of_text", index))

    text = concat_ws("\n\n", F.filter("texts", is_retained)).alias("text")
    return lookup_join(parsed_df, retained_df, ["layout"]).select(
        "page_id", "url", text
    )


def compute_node_importance(parsed_df: DataFrame, content_share: float) -> DataFrame:
    """Compute the `importance` of every `node`, both containers and text leaves.

    Style and text entropy both use the number of pages containing the node as the log base. They
    are 0 if all those pages agree, and 1 if they all differ or there is only one page.
    """
    # Pages with the same layout and content may still differ in boilerplate, so pick one of them.
    representative = F.min(
        struct("features", "styles", "leaves", "nodes", "parents")
    ).alias("page")
    distinct_df = checkpoint_rows(
        parsed_df.groupBy("content").agg(representative).select("content", "page.*")
    )

    def compute_entropy(weighted_log_count: Column, n_pages: Column) -> Column:
        return 1 - zeroifnull(try_divide(weighted_log_count, log(n_pages)))

    styles_df = distinct_df.select(inline("styles")).groupBy("node", "style").count()
    mean_log_count = F.sum(col("count") * log("count")) / F.sum("count")
    style_entropy = compute_entropy(mean_log_count, F.sum("count")).alias("variety")
    style_entropy_df = styles_df.groupBy("node").agg(style_entropy)

    features_df = distinct_df.select(inline("features")).groupBy("leaf", "feature")
    features_df = features_df.agg(
        count("*").alias("count"), F.sum("chars").alias("chars")
    )
    repetition = (F.sum(col("chars") * log("count")) / F.sum("chars")).alias(
        "repetition"
    )
    leaves_df = distinct_df.select("content", inline("leaves"))
    leaf_entropy_df = checkpoint_rows(
        features_df.groupBy("leaf")
        .agg(repetition)
        .join(leaves_df.groupBy("leaf").count(), "leaf")
        .select(
            "leaf", compute_entropy(col("repetition"), col("count")).alias("entropy")
        )
    )

    information = (col("credit") * col("entropy")).alias("information")
    weighted_leaves = collect_list(struct("leaf", information, "chars")).alias(
        "weighed"
    )
    content_scores_df = (
        lookup_join(leaves_df, leaf_entropy_df, ["leaf"])
        .groupBy("content")
        .agg(weighted_leaves)
        .join(distinct_df.select("content", "nodes", "parents"), "content")
        .select(
            inline(
                apply_row_udf(
                    _compute_branch_totals,
                    _BRANCH_TOTALS_SCHEMA,
                    "nodes",
                    "parents",
                    "weighed",
                )
            )
        )
        .groupBy("node")
        .agg((F.sum("information") / F.sum("chars")).alias("content"))
    )
    composite = content_share * col("content") + (1 - content_share) * col("variety")
    importance = coalesce(composite, "content").alias("importance")
    return content_scores_df.join(style_entropy_df, "node", "left").select(
        "node", importance
    )


def _select_retained_leaves(parsed_df: DataFrame, noisy_df: DataFrame) -> DataFrame:
    """Return each `layout`'s leaves after pruning noisy nodes not on the path to its main text."""
    tree_cols = ["nodes", "parents", "leaves", "credible"]
    layouts_df = parsed_df.withColumn("leaves", col("leaves.leaf")).select(
        "layout", *tree_cols
    )
    layouts_df = checkpoint_rows(layouts_df.distinct())
    nodes_df = layouts_df.select("layout", explode("nodes").alias("node"))
    matched_df = lookup_join(nodes_df, noisy_df, ["node"], "inner")
    noisy_by_layout_df = matched_df.groupBy("layout").agg(
        collect_list("node").alias("noisy")
    )
    retained_leaves = apply_row_udf(_prune, "array<bigint>", *tree_cols, "noisy").alias(
        "kept_leaves"
    )
    return layouts_df.join(noisy_by_layout_df, "layout", "left").select(
        "layout", retained_leaves
    )


def _compute_branch_totals(
    nodes: list[int], parents: list[int | None], leaves: list[dict]
) -> list[tuple]:
    """Return each node of a page with the total information and character count of its subtree."""
    information = defaultdict(
        float, {leaf["leaf"]: leaf["information"] for leaf in leaves}
    )
    chars = defaultdict(int, {leaf["leaf"]: leaf["chars"] for leaf in leaves})
    for node, parent in zip(reversed(nodes), reversed(parents), strict=True):
        information[parent] += information[node]
        chars[parent] += chars[node]
    return [(node, information[node], chars[node]) for node in nodes]


def _prune(
    nodes: list[int],
    parents: list[int | None],
    leaves: list[int],
    credible: list[int],
    noisy: list[int] | None,
) -> list[int]:
    """Return the retained leaves. The main text is the first `credible` leaf, preferably not noisy."""
    parent_by_node = dict(zip(nodes, parents, strict=True))
    pruned = set(noisy or ())
    protected_node = min(credible, key=lambda leaf: leaf in pruned, default=None)
    while protected_node is not None:
        pruned.discard(protected_node)
        protected_node = parent_by_node[protected_node]
    for node, parent in parent_by_node.items():
        if parent in pruned:
            pruned.add(node)
    return [leaf for leaf in leaves if leaf not in pruned]


def _parse_page(html: str, host: str) -> dict:
    """Parse a page into a `_PAGE_SCHEMA` record. A leaf is the text directly inside a container.

    Pages with the same `layout` have the same leaves, in descending order of weighted character
    count (`credit`). `nodes` lists the containers and leaves, with parents before children.
    """
    blocks = parse_blocks(html, host or html)
    blocks_by_leaf: dict[int, list[Block]] = defaultdict(list)
    char_counts: dict[int, Counter[int]] = defaultdict(Counter)
    for block in blocks:
        blocks_by_leaf[~block.element.node].append(block)
        char_counts[~block.element.node][_hash_block_text(block.text)] += len(
            block.text
        )

    weights = _compute_leaf_weights(blocks_by_leaf)
    leaves = sorted(
        blocks_by_leaf, key=lambda leaf: -weights[leaf] * char_counts[leaf].total()
    )
    content_leaves = [leaf for leaf in leaves if weights[leaf] == 1]
    containers = _with_ancestors(blocks_by_leaf[leaf][0].element for leaf in leaves)
    parent_by_node = {
        element.node: element.parent and element.parent.node for element in containers
    }
    parent_by_node |= {leaf: ~leaf for leaf in leaves}
    return {
        "texts": [block.text for block in blocks],
        "leaf_of_text": [~block.element.node for block in blocks],
        "layout": signed_hash(repr((leaves, content_leaves))),
        "content": signed_hash(
            repr(
                [
                    (leaf, weights[leaf] == 1 and char_counts[leaf])
                    for leaf in char_counts
                ]
            )
        ),
        "leaves": [
            (leaf, char_counts[leaf].total(), char_counts[leaf].total() * weights[leaf])
            for leaf in leaves
        ],
        "credible": content_leaves,
        "nodes": list(parent_by_node),
        "parents": list(parent_by_node.values()),
        "styles": [
            (element.node, signed_hash(repr(dict(element.children))))
            for element in containers
        ],
        "features": [
            (leaf, feature, chars, chars * weights[leaf])
            for leaf, features in char_counts.items()
            for feature, chars in features.items()
        ],
    }


def _with_ancestors(elements: Iterable[Element]) -> list[Element]:
    """Return the elements and their ancestors, deduplicated, with parents before children."""
    visited: dict[int, Element] = {}
    for element in elements:
        path = []
        while element and element.node not in visited:
            path.append(element)
            element = element.parent
        visited.update((ancestor.node, ancestor) for ancestor in reversed(path))
    return list(visited.values())


def _compute_leaf_weights(blocks_by_leaf: dict[int, list[Block]]) -> dict[int, float]:
    """Return each leaf's per-character importance weight, based only on its markup."""
    elements = {
        leaf: blocks[0].element
        for leaf, blocks in blocks_by_leaf.items()
        if not _has_high_link_density(blocks)
    }
    candidates = {
        leaf for leaf, element in elements.items() if not element.in_furniture
    }
    # If everything is inside boilerplate, treat it as a wrapper, such as a page-wide form.
    candidates = candidates or {
        leaf
        for leaf, element in elements.items()
        if element.children["p"] and not element.is_furniture
    }
    marked_content = {leaf for leaf in candidates if elements[leaf].in_content}
    weights = dict.fromkeys(blocks_by_leaf, _BOILERPLATE_WEIGHT) | dict.fromkeys(
        candidates, _OUTSIDE_CONTENT_WEIGHT
    )
    return weights | dict.fromkeys(marked_content or candidates, 1.0)


def _has_high_link_density(blocks: list[Block]) -> bool:
    return (
        sum(
            block.linked_chars - _LINK_DENSITY_THRESHOLD * len(block.text)
            for block in blocks
        )
        > 0
    )


def _hash_block_text(text: str) -> int:
    """Hash the text without its digits, so blocks that differ only in dates or counters match."""
    return xxh3_64_intdigest(text.encode().translate(None, b"0123456789")) >> 1

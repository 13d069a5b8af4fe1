"""Classify URLs with manual rules, falling back to a learned tree of path templates. Uses SQL functions only.

Each host's tree is built one path segment at a time. Numbers and ids are normalized to wildcards first. A branch keeps
its literal segment only if its labels differ significantly from its siblings'; all other branches and their subtrees
merge into `*`. A template is blocked if its smoothed bad URL rate is high. The tree is built from counts per path
shape, so even a heavily skewed host costs only as much as its distinct shapes. Depth is limited by the label count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.frames import json_literal, prepare_lookup, materialize
from nightrate.session import checkpoint_dataframe

# Eight or more hex digits including at least one decimal digit, as in hashes and UUIDs.
_ID_PATTERN = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{8,}+(?:-[0-9A-Fa-f]{4,}+)*+(?![0-9A-Za-z])"

_NODE_KEY = ["host", "template"]


class Rule(NamedTuple):
    """An 'allow' or 'block' rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for splitting branches and blocking templates.

    A separate branch needs at least `min_labels` labelled URLs, and a bad URL rate that differs from its siblings' by
    at least `min_gap` and at least `min_z` standard errors. A template's purity is its bad URL rate, smoothed with
    `smoothing` pseudo-counts at the host's rate, which is smoothed towards the global rate in the same way. A template
    is blocked if its purity is at least `block_purity`.
    """

    min_labels: int = 5
    min_gap: float = 0.15
    min_z: float = 2.5
    smoothing: float = 5.0
    block_purity: float = 0.6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify rows with columns `page_id`, `url` and `bad` (a boolean label, null if unknown).

    Returns `page_id`, `host`, `path`, the matching `rule` (its host and path), the `verdict`, and the URL's `template`
    and its `purity`. The longest matching rule applies, with ties broken by list order. Rules override the tree.

    A URL that is null or has no `://` gets an empty host and path. Long URLs are not truncated. Each input row produces
    one output row, so empty input returns no rows, and duplicate rows are counted each time. Without labels, only rules
    can block a URL. Other input columns are dropped.
    """
    host, path = split_url(F.col("url"))
    urls = checkpoint_dataframe(
        pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    )
    urls = urls.withColumn("shape", _path_shape(F.col("path")))
    templates = _with_purity(_build_template_trees(urls, settings), settings.smoothing)
    rule = _longest_matching_rule(rules)
    tree_verdict = F.when(F.col("purity") >= settings.block_purity, "block").otherwise(
        "allow"
    )
    return urls.join(prepare_lookup(templates), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.concat(rule["host"], rule["path"]).alias("rule"),
        F.coalesce(rule["verdict"], tree_verdict).alias("verdict"),
        "template",
        "purity",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, excluding the query and fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    return F.get(
        F.filter(
            json_literal(
                sorted_rules, "array<struct<verdict string, host string, path string>>"
            ),
            matches_url,
        ),
        0,
    )


def _path_shape(path: Column) -> Column:
    normalized = F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.split(normalized, "/")
    return F.slice(segments, 2, F.size(segments))


def _sum_label_counts(
    df: DataFrame, keys: Sequence[str], prefix: str = "n"
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(f"n_{kind}").alias(f"{prefix}_{kind}") for kind in ("labelled", "bad")]
    )


def _build_template_trees(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the label counts and `template` for each host and path shape.

    `rest` holds the segments not yet added to the template. A shape leaves the loop once `rest` is empty.
    """
    counts = urls.groupBy("host", "shape").agg(
        F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")
    )
    shapes = checkpoint_dataframe(
        counts.withColumns({"template": F.lit(""), "rest": F.col("shape")})
    )
    finished = []
    while not (pending := shapes.filter(F.size("rest") > 0)).isEmpty():
        finished.append(shapes.filter(F.size("rest") == 0))
        at_branch_points = materialize(
            _consume_common_segments(pending, settings.min_labels)
        )
        shapes = materialize(_consume_branch_segment(at_branch_points, settings))
    return reduce(DataFrame.unionByName, finished, shapes).drop("rest")


def _consume_common_segments(shapes: DataFrame, min_labels: int) -> DataFrame:
    """Consume all segments that need no sibling comparison at once, to avoid one pass per segment on long paths.

    The common prefix of a node's labelled URLs stays literal. If a node has too few labels, all segments become `*`.
    """
    min_max_exprs = [F.min("rest").alias("first"), F.max("rest").alias("last")]
    nodes = (
        shapes.filter("n_labelled > 0")
        .groupBy(*_NODE_KEY)
        .agg(F.sum("n_labelled").alias("n_labelled"), *min_max_exprs)
    )
    prefix = _common_prefix("first", "last").alias("trunk")
    prefixes = nodes.filter(F.col("n_labelled") >= min_labels).select(
        *_NODE_KEY, prefix
    )
    wildcards = F.array_repeat(F.lit("*"), F.size("rest"))
    segments = F.when(F.isnull("trunk"), wildcards).otherwise(
        _common_prefix("rest", "trunk")
    )
    return _extend_template(
        shapes.join(prepare_lookup(prefixes), _NODE_KEY, "left"), segments
    ).drop("trunk")


def _consume_branch_segment(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Consume one segment, keeping it literal if its branch differs from its siblings and using `*` otherwise."""
    shapes = shapes.withColumn("segment", F.get("rest", 0))
    branch_key = [*_NODE_KEY, "segment"]
    pending = shapes.filter(F.col("segment").isNotNull())
    eligible_branches = checkpoint_dataframe(
        _sum_label_counts(pending, branch_key).filter(
            F.col("n_labelled") >= settings.min_labels
        )
    )
    with_node_counts = eligible_branches.join(
        prepare_lookup(_sum_label_counts(pending, _NODE_KEY, "node")), _NODE_KEY
    )
    literal_branches = with_node_counts.filter(_differs_from_siblings(settings)).select(
        *branch_key, F.col("segment").alias("name")
    )
    next_segment = F.when(F.col("segment").isNotNull(), F.coalesce("name", F.lit("*")))
    return _extend_template(
        shapes.join(prepare_lookup(literal_branches), branch_key, "left"),
        F.array(next_segment),
    ).drop("segment", "name")


def _extend_template(shapes: DataFrame, segments: Column) -> DataFrame:
    remaining = F.slice("rest", F.size(segments) + 1, F.size("rest"))
    return shapes.withColumns(
        {"template": F.concat_ws("/", "template", segments), "rest": remaining}
    )


def _common_prefix(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.slice(
        left_col,
        1,
        (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int"),
    )


def _differs_from_siblings(settings: TreeSettings) -> Column:
    """Compare a branch with its pooled siblings using a two-proportion z-test. Always true if it has no siblings."""
    n_sibling_labels = F.col("node_labelled") - F.col("n_labelled")
    rate_diff = F.abs(
        F.col("n_bad") / F.col("n_labelled")
        - F.try_divide(F.col("node_bad") - F.col("n_bad"), n_sibling_labels)
    )
    pooled_rate = F.try_divide("node_bad", "node_labelled")
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("n_labelled") + F.try_divide(F.lit(1), n_sibling_labels))
    )
    return (n_sibling_labels == 0) | (
        rate_diff >= F.greatest(F.lit(settings.min_gap), settings.min_z * std_error)
    )


def _with_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    n_labelled, n_bad = _sum_label_counts(shapes, []).first()
    global_rate = n_bad / n_labelled if n_labelled else 0.0
    host_rate = (F.col("host_bad") + smoothing * global_rate) / (
        F.col("host_labelled") + smoothing
    )
    purity = (F.col("own_bad") + smoothing * host_rate) / (
        F.col("own_labelled") + smoothing
    )
    return (
        shapes.join(
            prepare_lookup(_sum_label_counts(shapes, ["host", "template"], "own")),
            ["host", "template"],
        )
        .join(prepare_lookup(_sum_label_counts(shapes, ["host"], "host")), "host")
        .select("host", "shape", "template", purity.alias("purity"))
    )

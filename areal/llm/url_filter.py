"""Allow or block URLs using explicit rules, falling back to a per-host tree of path templates.

The tree is built one branch point at a time, for all hosts at once and with no depth limit. Nodes
are rows of aggregated counts, so the pages can be arbitrarily skewed across hosts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    try_divide,
    when,
)

from areal.functions.columns import named_struct
from areal.functions.text import ascii_lower
from areal.llm.stages import stored
from areal.operators.lookup import join_lookup

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_PURITY_BANDS = 4


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and blocking path templates.

    - If a node has at least `min_variants` children with fewer than `min_urls` URLs each, those
      children merge into the wildcard `*`.
    - Children with at least `min_labels` labels whose bad-label rates are within `z` standard
      errors of their pooled rate merge into `{first..last}`.
    - A template is blocked if its bad-label rate reaches `max_purity`, after smoothing with
      `prior_weight` pseudo-counts at a rate of `prior`.
    """

    min_urls: int = 3
    min_variants: int = 8
    min_labels: int = 5
    z: float = 1.96
    prior: float = 0.1
    prior_weight: float = 4.0
    max_purity: float = 0.6


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    `rules` has a `host`, a `path` and a `verdict` of allow or block. A rule matches by path prefix
    on its host and any subdomain. The longest rule takes precedence, with ties broken by the longer
    host and then in favor of block. Rules containing a null are ignored.

    Pages with no matching rule get their template's verdict. A page is labelled bad if `is_bad` is
    true or its rule blocks it, and is unlabelled if `is_bad` is null and no rule matches. A
    template without labels is allowed. A URL that is null or lacks `://` has an empty host and
    path. Duplicate rows are counted separately.
    """
    parsed_pages = pages.select(
        "page_id",
        ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        (lit(None) if is_bad is None else is_bad).cast("boolean").alias("label"),
    )
    pages_with_rules, _ = stored(
        _with_matching_rule(parsed_pages, rules).withColumn(
            "shape", _normalize_path_segments()
        )
    )
    label = greatest("label", col("verdict") == "block")
    shape_counts = pages_with_rules.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    template_verdict = when(col("purity") >= settings.max_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("verdict", template_verdict).alias("verdict")
    return join_lookup(
        pages_with_rules, _infer_templates(shape_counts, settings), ["host", "shape"]
    ).select("page_id", "host", "path", "rule", verdict, "template", "purity")


def url_contains_any_word(words: Sequence[str]) -> Column:
    """Return whether the URL has a whole-word match in `words`, a weak label for `classify_urls`."""
    return col("url").rlike(
        f"(?i)(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])"
    )


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group_index)


def _with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority matching `rule` and its `verdict`.

    For each distinct host and path prefix, the path is truncated to the lengths used by the host's
    rules and matched with an equi-join. The work per page does not grow with the host's rule count.
    """
    rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .toDF("suffix", "prefix", "verdict")
    )
    prefix_length = length("prefix")
    rule_name = concat("suffix", "prefix")
    max_host_depth, max_prefix_length = rules.agg(
        F.max(size(split("suffix", r"\."))), F.max(prefix_length)
    ).first()
    suffixes = array(
        *(substring_index("host", ".", -n - 1) for n in range(max_host_depth or 1))
    )
    keyed_pages = pages.withColumn("head", substring("path", 1, max_prefix_length or 0))
    lookup_keys = keyed_pages.select("host", "head").distinct()
    lookup_keys = lookup_keys.withColumn("suffix", explode(array_distinct(suffixes)))

    prefix_lengths = (
        rules.select("suffix", prefix_length.alias("length"))
        .distinct()
        .hint("rebalance")
    )
    probes = lookup_keys.join(prefix_lengths, "suffix").filter(
        col("length") <= length("head")
    )
    probes = probes.withColumn("prefix", left("head", "length"))
    matches = probes.join(rules.distinct().hint("rebalance"), ["suffix", "prefix"])
    priority = named_struct(
        size=length(rule_name), host=length("suffix"), verdict="verdict", rule=rule_name
    )
    best_matches = matches.groupBy("host", "head").agg(F.max(priority).alias("winner"))
    pages_with_rules = join_lookup(keyed_pages, best_matches, ["host", "head"])
    return pages_with_rules.select(*pages.columns, "winner.rule", "winner.verdict")


def _normalize_path_segments() -> Column:
    """Split the path into segments, replacing long hex runs with `{id}` and numbers with `{n}`."""
    without_ids = regexp_replace("path", "[0-9a-fA-F-]{16,}", "{id}")
    return array_remove(split(regexp_replace(without_ids, "[0-9]+", "{n}"), "/"), "")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _infer_templates(shape_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and its smoothed `purity` for each `host` and `shape`."""
    keys = ["host", "template", "segment"]
    nodes, _ = stored(
        shape_counts.withColumns({"template": lit(""), "rest": col("shape")})
    )
    while not nodes.filter(size("rest") > 0).isEmpty():
        with_segment = nodes.withColumn("segment", get("rest", 0))
        branches = (
            with_segment.filter(isnotnull("segment")).groupBy(*keys).agg(*_sum_counts())
        )
        extended = join_lookup(
            with_segment,
            _merge_branches(branches, settings).select(*keys, "merged"),
            keys,
        )
        extended, _ = stored(
            _extend_template(extended, array("merged")).select(*nodes.columns)
        )
        nodes, _ = stored(_advance_to_next_branch(extended, settings))

    weight = settings.prior_weight
    purity = (F.sum("bad") + settings.prior * weight) / (F.sum("labelled") + weight)
    purities = nodes.groupBy("host", "template").agg(purity.alias("purity"))
    return join_lookup(nodes, purities, ["host", "template"]).drop(
        "rest", *_COUNT_COLUMNS
    )


def _extend_template(nodes: DataFrame, segments: Column) -> DataFrame:
    """Append `segments` to `template` and drop the same number of leading segments from `rest`."""
    remaining = F.slice("rest", size(segments) + 1, size("rest"))
    return nodes.withColumns(
        {"template": concat_ws("/", "template", segments), "rest": remaining}
    )


def _advance_to_next_branch(nodes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append unmergeable segments to the template in one step, so depth adds no iterations.

    These are the segments before a node's paths diverge, or all remaining segments if the node has
    too few URLs for a merge.
    """
    keys = ["host", "template"]
    segments = nodes.select(*keys, "urls", posexplode("rest").alias("fork", "segment"))
    paths_diverge = (F.min("segment") != F.max("segment")) | lit(
        settings.min_variants <= 1
    )
    has_enough_urls = F.sum("urls") >= min(settings.min_variants, 2 * settings.min_urls)
    levels = segments.groupBy(*keys, "fork").agg(
        (paths_diverge & has_enough_urls).alias("may_merge")
    )
    branch_points = (
        levels.filter("may_merge").groupBy(*keys).agg(F.min("fork").alias("fork"))
    )
    literal_segments = F.slice("rest", 1, coalesce("fork", size("rest")))
    return _extend_template(
        join_lookup(nodes, branch_points, keys), literal_segments
    ).select(*nodes.columns)


def _merge_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each branch's `merged` name: a wildcard, a range or the original segment."""
    is_rare = col("urls") < settings.min_urls
    has_enough_labels = col("labelled") >= settings.min_labels
    purity_band = F.round(try_divide("bad", "labelled") * (_PURITY_BANDS - 1))
    keys = ["host", "template", "family"]
    branches = branches.withColumn(
        "family", when(is_rare, -1).when(has_enough_labels, purity_band).otherwise(-2)
    )
    segment_range = format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias(
        "span"
    )
    group_stats = branches.groupBy(*keys).agg(
        count("*").alias("members"), segment_range, *_sum_counts("all_")
    )

    pooled_rate = try_divide("all_bad", "all_labelled")
    expected_bad = col("labelled") * pooled_rate
    is_similar = (col("bad") - expected_bad) ** 2 <= settings.z**2 * expected_bad * (
        1 - pooled_rate
    )
    merged = (
        when(is_rare & (col("members") >= settings.min_variants), "*")
        .when(
            ~is_rare & has_enough_labels & is_similar & (col("members") > 1),
            col("span"),
        )
        .otherwise(col("segment"))
    )
    return join_lookup(branches, group_stats, keys).withColumn("merged", merged)

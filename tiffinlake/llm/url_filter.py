"""URL filtering with explicit rules and a learned tree of path templates per host.

Digits and identifiers in a path are first replaced with wildcards. The tree is then built level by
level: sibling branches that are rare or have statistically similar labels are merged, combining
their subtrees and label counts. A template whose labelled URLs are nearly all bad is blocked,
including its unlabelled URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column
from tiffinlake.operators.joins import lookup
from tiffinlake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, drug, adult and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COUNTS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for the path template tree.

    A branch with fewer than `min_support` URLs is rare. A branch is similar to its siblings if its
    bad-label rate is within `max_deviations` standard deviations of their pooled rate. Beyond
    `max_depth` levels, the rest of a path is treated as one segment. A template's purity is its
    fraction of bad labels after adding a pseudocount of `smoothing` to each class. Templates with
    a purity of at least `reject_from` are blocked.
    """

    min_support: int = 5
    max_deviations: float = 2.0
    max_depth: int = 6
    smoothing: float = 1.0
    reject_from: float = 0.8


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, without query or fragment; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def looks_like_spam(url: ColumnOrName, html: ColumnOrName) -> Column:
    """Flag pages with a spam keyword in the host or a low ratio of letters in the visible text.

    Serves as a weak label for unlabelled crawls. Returns null if the HTML is null and the host has
    no spam keyword.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|\s+"
    visible_text = F.regexp_replace(html, markup_pattern, "")
    letters = F.regexp_replace(visible_text, r"[^\p{L}\p{M}]+", "")
    is_spam_host = url_host(url).rlike(f"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return is_spam_host | (4 * F.length(letters) <= 3 * F.length(visible_text))


def classify_urls(
    pages: DataFrame,
    is_bad: ColumnOrName,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `shape`, `template` and `purity` to every row.

    The longest matching rule sets the verdict, with ties broken by rule order. Other URLs get the
    verdict of their template. The tree is trained on the rule verdicts and, where no rule matches,
    on the boolean `is_bad`, which is null for unlabelled rows. Templates without labels are
    allowed. Null and malformed URLs have an empty host and path, and share one template. Duplicate
    rows are all counted.
    """
    host, path = url_host(url_col), url_path(url_col)
    parsed = pages.withColumns({"host": host, "path": path})
    rule = _longest_matching_rule(rules)
    labelled = pages.select(host, path, as_column(is_bad)).toDF(
        "host", "path", "is_bad"
    )
    labelled = labelled.withColumn(
        "is_bad", F.coalesce(rule["verdict"] == BLOCK, "is_bad")
    )

    with_rules = parsed.drop("template", "purity").withColumns(
        {"rule": rule["name"], "verdict": rule["verdict"], "shape": _path_shape("path")}
    )
    template_verdict = F.when(F.col("purity") >= tree.reject_from, BLOCK).otherwise(
        ALLOW
    )
    with_templates = lookup(
        with_rules, learn_templates(labelled, tree), ["host", "shape"]
    )
    return with_templates.withColumn("verdict", F.coalesce("verdict", template_verdict))


def learn_templates(
    labelled: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Learn the `template` and `purity` per `host` and `shape` from `host`, `path` and `is_bad`.

    URLs are pre-aggregated by shape, and each level uses only aggregations and joins, so no task
    holds the whole tree of a large host.
    """
    leaves = materialize(
        labelled.groupBy("host", _path_shape("path").alias("shape"))
        .agg(F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
        .toDF("host", "shape", *_COUNTS)
        .withColumn("template", F.lit(""))
    )
    segments = F.split("shape", "/", tree.max_depth + 1)
    for depth in range(1, leaves.select(F.max(F.size(segments))).first()[0] or 0):
        leaves = materialize(
            _extend_templates(
                leaves.withColumn("segment", F.get(segments, depth)), tree
            )
        )

    purity = (F.sum("bad") + tree.smoothing) / (F.sum("labelled") + 2 * tree.smoothing)
    templates = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return materialize(lookup(leaves.drop(*_COUNTS), templates, ["host", "template"]))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def _path_shape(path_col: str) -> Column:
    masked_path = F.regexp_replace(path_col, r"[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}")
    return F.regexp_replace(masked_path, r"[0-9]+", "{n}")


def _extend_templates(leaves: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Append each leaf's `segment` to its template, or a wildcard if its branch is merged.

    Rare branches are pooled regardless of label, since grouping individual URLs by label would make
    any template look pure. Branches with enough labels are pooled by majority label.
    """
    node_keys = ["host", "template"]
    majority_label = F.when(2 * F.col("bad") > F.col("labelled"), "{bad}").otherwise(
        "{good}"
    )
    wildcard = F.when(F.col("urls") < tree.min_support, "{*}").when(
        F.col("labelled") >= tree.min_support, majority_label
    )
    branches = materialize(
        leaves.dropna(subset=["segment"])
        .groupBy(*node_keys, "segment")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        .withColumn("wildcard", wildcard)
        .dropna(subset=["wildcard"])
    )
    pooled_stats = branches.groupBy(*node_keys, "wildcard").agg(
        F.count("*").alias("branches"),
        F.zeroifnull(F.try_divide(F.sum("bad"), F.sum("labelled"))).alias("rate"),
    )
    expected_bad = F.col("labelled") * F.col("rate")
    tolerance = tree.max_deviations * F.sqrt(expected_bad * (1 - F.col("rate"))) + 1
    merged = (
        lookup(branches, pooled_stats, [*node_keys, "wildcard"])
        .where(
            (F.col("branches") > 1) & (F.abs(F.col("bad") - expected_bad) <= tolerance)
        )
        .select(*node_keys, "segment", "wildcard")
    )
    extended = F.concat_ws("/", "template", F.coalesce("wildcard", "segment"))
    with_wildcards = lookup(leaves, merged, [*node_keys, "segment"])
    return with_wildcards.withColumn("template", extended).drop("segment", "wildcard")

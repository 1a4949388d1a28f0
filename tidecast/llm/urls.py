"""Filter URLs by explicit rules and host reputation, using only built-in Spark functions.

Reputation is estimated with empirical Bayes. The bad-page rate of each public suffix, registered domain and host has a
beta prior centred on the leave-one-out rate of its parent. The prior weight is estimated per level from the
between-group variance. Hosts with few labels shrink towards their parent, while those with many rely on their own data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import quoted
from tidecast.llm.word_windows import lower_ascii
from tidecast.operators.lookup import join_lookup
from tidecast.sources.storage import materialise_as_parquet

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "site")

# Common two-label public suffixes. Every top-level domain also counts as a suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

LIGHTEST_PRIOR, HEAVIEST_PRIOR = 2.0, 200.0

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# The cube-root approximation fails for smaller shape parameters. Clamping to this value only lowers the bound.
_MIN_BETA_SHAPE = 0.15
_OUTPUT_COLUMNS = ("host", "path", "rule", "bad_share", "bad_share_bound", "verdict")


class Reputation(NamedTuple):
    """Beta posteriors of the bad-page rate, each given as a ``mean`` and a ``weight`` (effective page count).

    ``tables`` holds the posteriors of the labelled groups at each level, and ``overall`` that of all labelled pages.
    """

    overall: tuple[float, float]
    prior_weights: Mapping[str, float]
    tables: Mapping[str, DataFrame]
    suffixes: Sequence[str]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def fit_reputation(
    labels_df: DataFrame, suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> Reputation:
    """Fit reputations from ``url`` and boolean ``is_bad``. Duplicates count; rows with no label or host are skipped."""
    labelled = labels_df.where(F.col("is_bad").isNotNull()).select(
        url_host(F.col("url")).alias("host"), "is_bad"
    )
    labelled = _with_levels(labelled, suffixes).where(F.col("site") != "")
    counts = materialise_as_parquet(
        labelled.groupBy(*LEVELS).agg(
            F.count_if("is_bad").alias("bad"), F.count("*").alias("n")
        )
    )
    total_bad, total_pages = (
        total or 0 for total in counts.agg(F.sum("bad"), F.sum("n")).first()
    )
    overall = ((total_bad + 0.5) / (total_pages + 1), total_pages + 1.0)

    n_bad = F.col("bad")
    n = F.col("n")
    prior_weights = {}
    tables = {}
    for depth, level in enumerate(LEVELS):
        groups = counts.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum(n_bad).alias("bad"), F.sum(n).alias("n")
        )
        if depth:
            groups = join_lookup(groups, tables[LEVELS[depth - 1]], [LEVELS[depth - 1]])
        else:
            groups = groups.withColumns(
                {"mean": F.lit(overall[0]), "weight": F.lit(overall[1])}
            )
        # Exclude a group's own pages from its prior to avoid counting them once per level.
        groups = groups.withColumn(
            "prior", (F.col("mean") * F.col("weight") - n_bad) / (F.col("weight") - n)
        )
        weight = prior_weights[level] = _estimate_prior_weight(groups)
        mean = (weight * F.col("prior") + n_bad) / (weight + n)
        tables[level] = materialise_as_parquet(
            groups.select(level, mean.alias("mean"), (weight + n).alias("weight"))
        )
    return Reputation(overall, prior_weights, tables, tuple(suffixes))


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``bad_share``, ``bad_share_bound`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``ALLOW`` or ``BLOCK``. A rule matches by path prefix on its host and all
    subdomains. The longest match applies, with ties broken by rule order. If no rule matches, a page is blocked when
    its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``. An unlabelled host falls back to its
    domain, its suffix or the overall rate. A null or malformed URL has an empty host. Existing columns with the same
    names as the output columns are replaced.
    """
    url, rules = F.col("url"), rules or {}
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    df = pages.select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    df = _with_levels(df, reputation.suffixes)
    df = df.withColumns(
        {
            "bad_share": F.lit(reputation.overall[0]),
            "evidence": F.lit(reputation.overall[1]),
        }
    )
    for level in LEVELS:
        fallback_weight = F.least("evidence", F.lit(reputation.prior_weights[level]))
        posterior = {
            "bad_share": F.coalesce("mean", "bad_share"),
            "evidence": F.coalesce("weight", fallback_weight),
        }
        df = (
            join_lookup(df, reputation.tables[level], [level])
            .withColumns(posterior)
            .drop("mean", "weight")
        )

    bad_rate = F.col("bad_share")
    evidence = F.col("evidence")
    lower_bound = beta_lower_bound(
        bad_rate * evidence, (1 - bad_rate) * evidence, confidence
    )
    df = df.withColumns(
        {"rule": _match_longest_rule(rules), "bad_share_bound": lower_bound}
    )
    rule = F.col("rule")
    block_rules = [name for name, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.when(
        rule.isNull(), F.col("bad_share_bound") > max_bad_rate
    ).otherwise(rule.isin(block_rules))
    df = df.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    passthrough_cols = (
        F.col(f"row.{quoted(name)}")
        for name in pages.columns
        if name.lower() not in _OUTPUT_COLUMNS
    )
    return df.select(*passthrough_cols, *_OUTPUT_COLUMNS)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, using Paulson's (1942) cube-root approximation."""
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(_MIN_BETA_SHAPE))
    u = 1 / (9 * F.greatest(alpha, F.lit(1e-9)))
    v = 1 / (9 * beta)
    spread = F.sqrt((1 - u) ** 2 * v + (1 - v) ** 2 * u - z * z * u * v)
    odds = (
        alpha
        / beta
        * (((1 - u) ** 2 - z * z * u) / ((1 - u) * (1 - v) + z * spread)) ** 3
    )
    return F.when(1 - u > z * F.sqrt(u), odds / (1 + odds)).otherwise(0.0)


def _with_levels(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot), its registered ``domain`` and its ``suffix``."""
    site = F.col("site")
    n_labels = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = F.when(
            F.substring_index(site, ".", -n).isin(*suffixes), n
        ).otherwise(n_labels)
    is_ip_address = site.rlike(r"^[0-9.]*$|^\[")

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return df.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                take_last_labels(n_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(take_last_labels(n_labels)),
        }
    )


def _estimate_prior_weight(groups: DataFrame) -> float:
    """Estimate a level's prior weight by the method of moments, pooled over its groups.

    Uses ``Var(true rate) = prior * (1 - prior) / (weight + 1)``. A group's squared deviation from its prior, minus its
    sampling variance, estimates that variance. Larger groups get more weight, but the weight saturates so that a single
    large host cannot dominate the estimate.
    """
    n = F.col("n")
    bad_rate = F.col("bad") / F.col("n")
    prior = F.col("prior")
    excess_var = (bad_rate - prior) ** 2 - bad_rate * (1 - bad_rate) / (n - 1)
    reliability = (n - 1) / (n + HEAVIEST_PRIOR)
    agg_exprs = F.sum(reliability * excess_var), F.sum(
        reliability * prior * (1 - prior)
    )
    between_var, total_var = groups.where(n > 1).agg(*agg_exprs).first()
    if not between_var or between_var <= 0:
        return HEAVIEST_PRIOR
    return min(max(total_var / between_var - 1, LIGHTEST_PRIOR), HEAVIEST_PRIOR)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        matches_host = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        match_exprs.append(
            F.when(matches_host & F.col("path").startswith(slash + path), rule)
        )
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))

"""URL filtering by explicit rules, falling back to link-graph scores when no rule matches.

Trust propagates along links from trusted hosts (Gyongyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them
(Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Everything runs in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.llm.columns import ascii_lower, join_lookup_table, unique_column_name
from wavebook.operators.scaling import broadcast_if_small
from wavebook.workspace import checkpoint, checkpoint_with_partitioning

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-5
MIN_DISTRUST = 1e-3
DISTRUST_RATIO = 2.0

# To limit skew, larger adjacency lists are split into parts of about this many links.
PART_LINKS = 4096

_CONVERGENCE_CHECK_INTERVAL = 4
_NODE_KEY = ["verdict", "site"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\\\s]+)"""
)


class UrlRule(NamedTuple):
    """A rule matching URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    distrust_ratio: float = DISTRUST_RATIO,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    The host follows the first ``://`` in ``url``, with ASCII letters lowercased. The longest
    matching rule takes precedence; ties go to the longer host, then to block rules. If no rule
    matches, a host is blocked when its distrust is at least ``min_distrust`` and exceeds
    ``distrust_ratio`` times its trust. This also applies to seeds, so a block seed with enough
    trust is allowed. ``seeds`` has columns ``site``, ``verdict`` and an optional ``weight`` (1 if
    absent), and defaults to the output of ``seeds_from_rules``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null ``html`` has
    no links. Duplicate pages are preserved, but links between two hosts are deduplicated.
    """
    host = ascii_lower(_extract_url_part(1))
    path = _extract_url_part(2)
    seeds = seeds_from_rules(pages, rules) if seeds is None else seeds
    scores = propagate_trust(
        checkpoint(extract_host_links(pages).dropna()), seeds, damping, tolerance
    )
    trust = F.col("trust")
    distrust = F.col("distrust")
    is_blocked = (
        (distrust >= min_distrust) & (distrust > distrust_ratio * trust)
    ).alias("blocked")
    temp_column = unique_column_name(pages, "_standing")
    reputations = scores.select(
        "site", F.struct("trust", "distrust", is_blocked).alias(temp_column)
    )

    reputation = F.col(temp_column)
    rule = _match_longest_rule(host, path, rules)
    graph_verdict = F.when(reputation["blocked"], BLOCK).otherwise(ALLOW)
    columns = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], graph_verdict),
        "trust": F.coalesce(reputation["trust"], F.lit(0.0)),
        "distrust": F.coalesce(reputation["distrust"], F.lit(0.0)),
    }
    scored = join_lookup_table(
        pages, broadcast_if_small(reputations), {"site": _normalize_host(host)}
    )
    return scored.withColumns(columns).drop(temp_column)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct (``site``, ``target``) links between sites.

    A site is a host without its user info, port and trailing dot. ``target`` is null for same-site
    links and for pages with no links.
    """
    site = _normalize_host(ascii_lower(_extract_url_part(1)))
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        site.alias("site"), F.explode_outer(linked_hosts).alias("target")
    )
    target = _normalize_host(ascii_lower(F.col("target")))
    external_target = F.when((target != F.col("site")) & (target != ""), target)
    return (
        links.filter("site != ''")
        .select("site", external_target.alias("target"))
        .distinct()
    )


def seeds_from_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Build one seed per ``site`` and ``verdict``.

    ``weight`` is the fraction of the site's pages to which the rules assign that verdict.
    """
    host = ascii_lower(_extract_url_part(1))
    verdict = _match_longest_rule(host, _extract_url_part(2), rules)["verdict"]
    classified = pages.select(
        _normalize_host(host).alias("site"), verdict.alias("verdict")
    )
    fractions = (
        F.expr(f"avg(int(verdict <=> '{name}')) AS {name}") for name in (ALLOW, BLOCK)
    )
    return (
        classified.groupBy("site")
        .agg(*fractions)
        .unpivot("site", None, "verdict", "weight")
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``site`` reached from the seeds.

    Both are personalised PageRank scores, with ``distrust`` computed on the reversed graph. Each
    seed's restart mass is ``1 - damping`` times its weight, so scores and thresholds do not shrink
    as the graph grows. A site accumulates its residual and pushes it once it reaches ``tolerance``
    (Andersen et al., "Local Graph Partitioning using PageRank Vectors", 2006).

    The links are shuffled once; subsequent joins shuffle only the active nodes. Duplicate seeds
    count once, and seeds without a site or a positive weight are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Expected a damping from 0 to below 1 and a positive tolerance"
        )
    graph = _AdjacencyLists.of(links)
    weight = F.col("weight").cast("double") if "weight" in seeds.columns else F.lit(1.0)
    is_valid = (F.col("site") != "") & (weight > 0) & (weight < float("inf"))
    restart_mass = (1 - damping) * F.max(weight)
    by_node = seeds.filter(F.col("verdict").isin(ALLOW, BLOCK) & is_valid).groupBy(
        *_NODE_KEY
    )
    state = checkpoint(
        by_node.agg(restart_mass.alias("score"), restart_mass.alias("held"))
    )
    while not state.filter(F.col("held") >= tolerance).isEmpty():
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            state = checkpoint(graph.step(state, damping, tolerance))

    def sum_scores(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0))

    return state.groupBy("site").agg(
        sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
    )


class _AdjacencyLists(NamedTuple):
    """Partitioned adjacency lists for propagating trust and distrust.

    ``hubs`` holds the high-degree sites whose lists are split across multiple ``parts``.
    """

    parts: DataFrame
    hubs: DataFrame

    @classmethod
    def of(cls, links: DataFrame) -> Self:
        both_directions = f"stack(2, '{ALLOW}', site, target, '{BLOCK}', target, site)"
        edges = links.selectExpr(f"{both_directions} AS (verdict, site, target)")
        degrees = edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
        hubs = broadcast_if_small(degrees.filter(F.col("degree") > PART_LINKS))
        n_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parts = (
            _with_part_counts(edges, hubs)
            .withColumn("part", F.expr("pmod(xxhash64(target), n_parts)"))
            .repartition(n_partitions, *_NODE_KEY, "part")
            .groupBy(*_NODE_KEY, "part")
            .agg(
                F.expr("array_agg(target) targets"),
                F.expr("nvl(max(degree), count(*)) degree"),
            )
        )
        return cls(checkpoint_with_partitioning(parts), hubs)

    def step(self, state: DataFrame, damping: float, tolerance: float) -> DataFrame:
        """Push residuals of at least ``tolerance``; return each site's new ``score`` and ``held``."""
        is_active = F.col("held") >= tolerance
        active_nodes = _with_part_counts(state.filter(is_active), self.hubs).selectExpr(
            *_NODE_KEY, "held", "explode(sequence(0, n_parts - 1)) AS part"
        )
        delta = damping * F.col("held") / F.col("degree")
        messages = self.parts.join(
            active_nodes.hint("shuffle_hash"), [*_NODE_KEY, "part"]
        ).select(
            "verdict",
            F.explode("targets").alias("site"),
            delta.alias("score"),
            delta.alias("held"),
        )
        state_after_push = state.withColumn(
            "held", F.when(is_active, 0.0).otherwise(F.col("held"))
        )
        merged = state_after_push.unionByName(messages).groupBy(*_NODE_KEY)
        return merged.agg(F.sum("score").alias("score"), F.sum("held").alias("held"))


def _with_part_counts(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    with_degree = join_lookup_table(
        rows, hubs, {name: F.col(name) for name in _NODE_KEY}
    )
    return with_degree.withColumn(
        "n_parts", F.expr(f"ceil(nvl(degree, 1) / {PART_LINKS})")
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url"), F.lit("")), _HOST_AND_PATH_PATTERN, group
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}")

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        result = F.struct(name.alias("name"), verdict.alias("verdict"))
        return F.when(host_matches & path.startswith(rule.path), result)

    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )

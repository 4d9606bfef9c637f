"""Allow or block pages by URL, including the aliases of a blocked URL.

A blocklist is easy to evade with a mirror or a short link. So URLs connected by redirects or
canonical links, in either direction and over any number of hops, are treated as one page, and a
verdict on one of them propagates to those that no rule matches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from coverlake.actions import create_summary_df
from coverlake.llm.urls import (
    extract_alias_links,
    ascii_lower,
    extract_host,
    normalise_url,
    extract_path,
    resolve_url,
)
from coverlake.networks.components import connected_components
from coverlake.operators.joins import lookup_join, union_by_name
from coverlake.operators.partitioning import repartition_for_parallelism
from coverlake.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
ADDRESS_COLUMNS = ("host", "path", "node")


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Rules from entries such as ``{"example.org/es/": "block"}``."""
    parsed_rules = (
        (*rule.partition("/"), verdict) for rule, verdict in verdicts.items()
    )
    rules = [
        {"host": host, "path": slash + rest, "verdict": verdict}
        for host, slash, rest, verdict in parsed_rules
    ]
    return create_summary_df(
        spark, rules, "host: string, path: string, verdict: string"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply any number of ``rules`` to each row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the page's. The longest rule wins, and allow wins a tie. A page with no matching rule
    is allowed if a rule allows one of its aliases, else blocked if a rule blocks one, else allowed.
    Aliases come from the pages' canonical links and refresh tags and from a crawler's ``redirects``
    (``url``, ``target_url``); they need not appear in ``pages``.

    Returns ``page_id``, ``url``, ``host``, ``path``, the page's own ``rule``, the ``verdict``, its
    ``alias_group`` and, if the verdict came from an alias, the ``inherited_rule``. A null url, or
    one without ``://``, has an empty host and path and can only inherit a rule. Null html has no
    links, and a rule with a null field matches nothing. Every row is evaluated, including very long
    rows, duplicates and rows without an id. Other columns are ignored, empty ``pages`` returns no
    rows, and empty ``rules`` allows everything.
    """
    node = coalesce(
        normalise_url(col("url")), F.hex(xxhash64("page_id", "url", "html"))
    )
    targets = transform(
        extract_alias_links(col("html")), lambda link: resolve_url(col("url"), link)
    )
    parsed_pages = repartition_for_parallelism(
        pages.select("page_id", "url", "html")
    ).select(
        "page_id", "url", *_address_columns(col("url"), node), targets.alias("targets")
    )
    parsed_pages = materialise(parsed_pages, "page-addresses")

    links = parsed_pages.select("url", "node", explode("targets").alias("target_url"))
    if redirects is not None:
        redirect_links = redirects.select(
            "url", "target_url", normalise_url(col("url")).alias("node")
        )
        links = union_by_name(links, redirect_links)
    link_urls = links.select(explode(array("url", "target_url")).alias("url"))
    addresses = union_by_name(
        parsed_pages.select(*ADDRESS_COLUMNS),
        link_urls.select(*_address_columns(col("url"))),
    )
    rule_matches = materialise(
        _find_best_matching_rules(addresses, rules), "ruled-addresses"
    )

    edges = links.select(
        col("node").alias("a"), normalise_url(col("target_url")).alias("b")
    )
    components = connected_components(edges.dropna())

    def with_alias_group(df: DataFrame) -> DataFrame:
        with_roots = lookup_join(df, components, ["node"], "left")
        return with_roots.withColumn("alias_group", coalesce("root", "node"))

    allow_first = struct(col("verdict") != ALLOW, "rule", "verdict")
    group_verdicts = (
        with_alias_group(rule_matches)
        .groupBy("alias_group")
        .agg(F.min(allow_first).alias("shared"))
    )
    with_own_rule = lookup_join(parsed_pages, rule_matches, ADDRESS_COLUMNS, "left")
    with_verdicts = lookup_join(
        with_alias_group(with_own_rule), group_verdicts, ["alias_group"], "left"
    )
    return with_verdicts.select(
        *["page_id", "url", "host", "path", "rule"],
        coalesce("verdict", "shared.verdict", lit(ALLOW)).alias("verdict"),
        "alias_group",
        when(isnull("rule"), col("shared.rule")).alias("inherited_rule"),
    )


def _address_columns(url: Column, node: Column | None = None) -> list[Column]:
    node = normalise_url(url) if node is None else node
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        node.alias("node"),
    ]


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct address that matches a rule.

    Each address is joined on its parent domains, then on its path prefixes at only the lengths that
    domain's rules use. A domain with a million rules thus costs only a few lookups per address.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    )
    rules = materialise(rules.dropna().filter("domain != ''").distinct(), "url-rules")
    max_labels, n_invalid_verdicts = rules.agg(
        F.max(size(split("domain", r"\."))),
        count_if(~col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if n_invalid_verdicts:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")

    parent_domains = (
        substring_index("host", ".", -n_labels)
        for n_labels in range(1, (max_labels or 1) + 1)
    )
    domains = addresses.withColumn(
        "domain", explode(array_distinct(array(*parent_domains)))
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    prefixes = lookup_join(domains, prefix_lengths, ["domain"]).withColumn(
        "prefix", left("path", "length")
    )
    matches = lookup_join(prefixes, rules, ["domain", "prefix"])

    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy(*ADDRESS_COLUMNS).agg(
        F.max(precedence).alias("winner")
    )
    return best_matches.select(*ADDRESS_COLUMNS, "winner.rule", "winner.verdict")

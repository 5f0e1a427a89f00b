"""URL allow and block rules that propagate to a page's aliases.

Redirects and canonical links indicate that two URLs serve the same page, so each connected component of the
link graph is a set of aliases. A rule that matches a page directly takes precedence. Otherwise the page is
blocked if any of its aliases is blocked and none is explicitly allowed.
"""

import html
import string
from collections.abc import Sequence
from functools import reduce
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.llm.batches import apply_arrow_udf, whole_text
from caregraph.operators.components import connected_components
from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import with_column_no_inline, unpivot_values
from caregraph.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:base|link|meta)\s[^>]*))"
)
_BASE_TAG_PATTERN = r"""(?is)^base.*[\s"']href\s*="""
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.regexp_extract(whole_text(url), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(whole_text(url), r"://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column | str) -> Column:
    """Strip parts that do not identify the page: scheme, user info, default port, trailing host dot and fragment.

    Returns null if the URL has no host.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^.*@|\.?(?::(?:80|443)?)?\z", "")
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    query = F.regexp_extract(whole_text(url), r"://[^?#]*(\?[^#]+)?", 1)
    return F.concat(F.lit("://"), F.nullif(host, F.lit("")), path, query)


class UrlRules:
    """A rule table of ``host``, ``path`` and ``verdict`` (allow or block), for any number of hosts.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest match
    wins, and allow rules win ties. A rule without a path matches all paths. Rules with no host or an unknown
    verdict are ignored. All rules for one host must fit in a single row.
    """

    def __init__(self, rules: DataFrame):
        host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
        valid_rules = rules.filter(
            (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
        )
        valid_rules = valid_rules.select(
            host.alias("host"), whole_text("path").alias("path"), "verdict"
        )
        rule_name = F.concat("host", "path")
        ranked_rule = F.struct(
            F.length(rule_name).alias("length"),
            (F.col("verdict") == ALLOW).alias("allows"),
            rule_name.alias("name"),
            "path",
        )
        rules_by_host = valid_rules.groupBy(F.col("host").alias("domain")).agg(
            F.collect_set(ranked_rule).alias("offered")
        )
        self._by_host = materialize(rules_by_host, "url-rules")
        depths = self._by_host.select(F.size(F.split("domain", r"\."))).distinct()
        self._depths = sorted(depth for (depth,) in depths.collect())

    @classmethod
    def of(
        cls, spark: SparkSession, rules: Sequence[tuple[str, str, str]]
    ) -> "UrlRules":
        """Create a rule table from (host, path, verdict) tuples."""
        schema = pa.schema(dict.fromkeys(["host", "path", "verdict"], pa.string()))
        rows = [dict(zip(schema.names, rule, strict=True)) for rule in rules]
        return cls(spark.createDataFrame(pa.Table.from_pylist(rows, schema)))

    def match(self, df: DataFrame, url_col: str, output_col: str) -> DataFrame:
        """Add the best matching rule for ``url_col`` as ``output_col``, a struct including ``name`` and ``allows``.

        Runs one lookup join per distinct domain depth (number of labels) among the rule hosts.
        """
        null_rule = F.lit(None).cast(
            self._by_host.schema["offered"].dataType.elementType
        )
        matching_rules = F.filter(
            "offered", lambda rule: F.startswith(url_path(url_col), rule["path"])
        )

        def match_at_depth(matched: DataFrame, depth: int) -> DataFrame:
            keyed = matched.withColumn(
                "domain", F.substring_index(url_host(url_col), ".", -depth)
            )
            candidates = lookup_join(keyed, self._by_host, "domain", "left")
            return candidates.withColumn(
                output_col, F.greatest(output_col, F.array_max(matching_rules))
            ).drop("domain", "offered")

        return reduce(
            match_at_depth, self._depths, df.withColumn(output_col, null_rule)
        )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link and meta refresh redirect in ``html``.

    As in a browser, relative links resolve against the page's first ``<base href>``, falling back to its URL.
    """
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_TAG_PATTERN), 1), "")
    references = F.filter(
        F.transform("tags", _extract_link_target), lambda reference: reference != ""
    )
    pages_with_tags = with_column_no_inline(pages, "tags", tags).select("url", "tags")
    pages_with_links = with_column_no_inline(
        pages_with_tags, "references", references
    ).filter(F.size("references") > 0)

    base = _extract_attribute(
        F.get(F.filter("tags", lambda tag: tag.rlike(_BASE_TAG_PATTERN)), 0), "href"
    )
    links = pages_with_links.withColumn("base", base).select(
        "url", "base", F.explode("references").alias("reference")
    )
    target = apply_arrow_udf(
        _resolve_urls, "string", *map(whole_text, ["url", "base", "reference"])
    )
    return links.select("url", target.alias("target"))


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the directly matched ``rule`` or null, ``verdict`` and ``alias_rule``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. ``redirects`` optionally supplies
    the ``url`` and ``target`` of redirects logged by a crawler. Rules also apply to linked URLs that were never
    fetched. ``alias_rule`` names the rule that determined the verdict, and is only set for pages with no
    direct match. Empty input produces empty output.

    Pages are allowed by default. A page whose URL is null or has no host is allowed and has no aliases. Null
    HTML has no links. Each input row produces one output row, including duplicates and rows with a null id.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))

    df = pages.select("page_id", "url", normalize_url("url").alias("address"))
    df = rules.match(rules.match(df, "url", "own"), "address", "of_address")
    df = lookup_join(df, _resolve_alias_rules(links, rules), "address", "left")
    effective_rule = F.coalesce("own", "of_address", "of_aliases")
    return df.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.col("own.name").alias("rule"),
        F.when(~effective_rule["allows"], BLOCK).otherwise(ALLOW).alias("verdict"),
        F.when(F.col("own").isNull(), effective_rule["name"]).alias("alias_rule"),
    )


def _resolve_alias_rules(links: DataFrame, rules: UrlRules) -> DataFrame:
    """Return each linked ``address`` with its component's effective rule, ``of_aliases``, where one exists."""
    materialized_links = materialize(links, "links")
    edges = materialized_links.select(
        normalize_url("url").alias("one"), normalize_url("target").alias("other")
    ).filter("one <> other")
    addresses = unpivot_values(edges, [], ["one", "other"], "address").distinct()
    components = materialize(
        connected_components(addresses, edges).withColumnRenamed("node", "address"),
        "aliases",
    )
    matched = rules.match(components, "address", "rule").filter("rule IS NOT NULL")
    component_rules = matched.groupBy("component").agg(
        F.max_by("rule", F.struct("rule.allows", "rule")).alias("of_aliases")
    )
    return materialize(
        lookup_join(components, component_rules, "component").select(
            "address", "of_aliases"
        ),
        "alias-rules",
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?is)[\s"']{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1
    )
    return F.regexp_replace(value, r"""^["']""", "")


def _extract_link_target(tag: Column) -> Column:
    """Extract the unresolved target of a canonical link or meta refresh redirect; null for any other tag."""
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    reference = F.when(is_canonical, _extract_attribute(tag, "href"))
    return reference.when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )


def _resolve_urls(
    urls: pa.StringArray, bases: pa.StringArray, references: pa.StringArray
) -> pa.StringArray:
    def to_absolute_url(base_url: str, reference: str) -> str | None:
        try:
            return urljoin(base_url, html.unescape(reference).strip())
        except ValueError:
            return None

    def resolve_target(url: str, base_href: str, reference: str) -> str | None:
        base_url = to_absolute_url(url, base_href)
        is_valid_base = base_url and not base_url.lower().startswith(
            ("data:", "javascript:")
        )
        return to_absolute_url(base_url if is_valid_base else url, reference)

    return pa.array(
        map(
            resolve_target, urls.to_pylist(), bases.to_pylist(), references.to_pylist()
        ),
        pa.string(),
    )

"""Allow and block rules for pages, where a block also reaches the aliases of a blocked address.

Redirects and canonical links say that two addresses serve the same content. Their connected
components are the aliases, crawled or not. Only built-in functions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    isnull,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from quotelake.llm.components import connected_components
from quotelake.llm.frames import (
    left_join_lookup,
    checkpoint_and_cleanup,
    broadcast_if_small,
    make_temp_column_name,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)^<link\b.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?i)^<meta\b.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""
_TRACKING_PARAM_PATTERN = r"[?&](?:utm_\w+|fbclid|gclid|ref)=[^&]*"
# A domain with more rules than this has them joined by path instead of listed beside each page.
_MAX_INLINE_RULES = 32


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits, ``verdict`` and ``blocked_alias``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its
    host and all subdomains if the page's path starts with its own. The longest fitting rule wins;
    at equal length that of the longer host, and then an allow. ``links`` holds two urls per row,
    from ``declared_links``, ``implied_links`` or a crawler's redirect log.

    A page without a rule is blocked if any alias is, and ``blocked_alias`` then names the first
    such address. So an explicit allow always stands, but protects no other address. Addresses are
    compared without scheme and fragment.

    A null url, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Repeated pages are judged alike. Rules without host or known verdict, and links with a null
    end, are ignored; a rule without path fits every path. Any of the tables may be empty.
    """
    rules = _prepare_rules(rules)
    ends = {name: _normalise_url(col(name)) for name in ("one", "other")}
    edges = checkpoint_and_cleanup(links.toDF(*ends).withColumns(ends).dropna())
    nodes = edges.select(explode(array(*ends)).alias("node")).distinct()
    aliases = nodes.join(connected_components(edges), "node", "left")
    aliases = checkpoint_and_cleanup(
        aliases.withColumn("root", coalesce("root", "node"))
    )
    blocked = (
        _match_rules(aliases, rules, concat(lit("://"), "node"))
        .filter(col("verdict") == "block")
        .groupBy("root")
        .agg(F.min("node").alias("blocked_alias"))
    )
    reached = checkpoint_and_cleanup(
        aliases.join(checkpoint_and_cleanup(blocked), "root").select(
            "node", "blocked_alias"
        )
    )
    judged = left_join_lookup(
        _match_rules(pages, rules, col(url)), reached, node=_normalise_url(col(url))
    )
    alias = when(isnull("rule"), col("blocked_alias"))
    verdict = coalesce("verdict", when(alias.isNotNull(), "block"), lit("allow"))
    return judged.withColumns({"verdict": verdict, "blocked_alias": alias})


def extract_declared_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """The ``url`` of a page and each ``target`` of its canonical links and refresh redirects.

    Relative targets are resolved. Tags in comments and scripts do not count, and a page without
    url or markup declares nothing.
    """
    markup = col(html).cast("string")
    tag = translate("tag", "\r\n", "  ")
    tags = regexp_extract_all(
        regexp_replace(markup, _COMMENT_OR_SCRIPT_PATTERN, ""),
        lit(r"(?i)<(?:link|meta)\b[^<>]*+>"),
        0,
    )
    target = when(
        tag.rlike(_CANONICAL_LINK_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
    ).when(
        tag.rlike(_META_REFRESH_PATTERN),
        regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
    )
    return (
        pages.filter(col(url).contains("://") & markup.rlike("(?i)canonical|refresh"))
        .select(col(url).alias("url"), explode(tags).alias("tag"))
        .select("url", replace(target, lit("&amp;"), lit("&")).alias("target"))
        .filter(col("target") != "")
        .withColumn("target", _resolve_url(col("url"), col("target")))
        .dropna()
    )


def infer_canonical_links(pages: DataFrame, *, url: str = "url") -> DataFrame:
    """Each ``url`` with the plain ``target`` to which servers redirect such a spelling by custom.

    The target has no user, default port, final dot or ``www.`` and ``m.`` in its host, no dot
    segments, index file or doubled slash in its path, and no tracking parameters. Urls that are
    plain already, or have no host, give no link.
    """
    own = col(url)
    host = regexp_replace(
        _ascii_lower(_extract_url_part(own, 1)), r"^.*@|\.?(:80|:443)?$", ""
    )
    host = regexp_replace(host, r"^(www|m)\.(?=.*\.)", "")
    path = _remove_dot_segments(
        regexp_replace(_default_to_root_path(_extract_url_part(own, 2)), "//+", "/")
    )
    path = regexp_replace(path, r"/index\.(html?|php)$", "/")
    query = regexp_replace(
        regexp_replace(_extract_url_part(own, 3), _TRACKING_PARAM_PATTERN, ""),
        "^&",
        "?",
    )
    target = concat(substring_index(own, "://", 1), lit("://"), host, path, query)
    links = pages.filter(_extract_url_part(own, 1) != "").select(
        own.alias("url"), target.alias("target")
    )
    return links.filter(col("target") != substring_index("url", "#", 1))


def _extract_url_part(url: Column, number: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, number
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _default_to_root_path(path: Column) -> Column:
    return when(path == "", "/").otherwise(path)


def _normalise_url(url: Column) -> Column:
    """Host, path and query; null without a host."""
    host = nullif(_ascii_lower(_extract_url_part(url, 1)), lit(""))
    return concat(
        host,
        _default_to_root_path(_extract_url_part(url, 2)),
        _extract_url_part(url, 3),
    )


def _resolve_url(base: Column, link: Column) -> Column:
    """The url that a link means on the page at ``base``; null for ``mailto:`` and its like."""
    scheme = substring_index(base, "://", 1)
    base_path = _default_to_root_path(_extract_url_part(base, 2))
    own_path, rest = (regexp_extract(link, "^([^?#]*)(.*)", group) for group in (1, 2))
    path = (
        when(own_path == "", base_path)
        .when(own_path.startswith("/"), own_path)
        .otherwise(concat(regexp_extract(base_path, "^.*/", 0), own_path))
    )
    query = when(link.startswith("#"), _extract_url_part(base, 3)).otherwise("")
    local = concat(
        scheme,
        lit("://"),
        _extract_url_part(base, 1),
        _remove_dot_segments(path),
        query,
        rest,
    )
    return (
        when(link.rlike(r"^[A-Za-z][\w+.-]*://"), link)
        .when(link.startswith("//"), concat(scheme, lit(":"), link))
        .when(~link.rlike(r"^[A-Za-z][\w+.-]*:"), local)
    )


def _remove_dot_segments(path: Column) -> Column:
    """Follow the ``.`` and ``..`` segments of a path that starts with a slash."""

    def follow(reached: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(reached, "/[^/]*$", ""))
            .when(segment == ".", reached)
            .otherwise(concat(reached, lit("/"), segment))
        )

    ended = regexp_replace(path, r"(/\.\.?)$", "$1/")
    followed = aggregate(split(substr(ended, lit(2)), "/"), lit(""), follow)
    return when(path.contains("/."), followed).otherwise(path)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Each rule as its host, a struct that sorts by precedence, and whether the host has many."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    ranks = (-length(name), -length(host))
    rule = struct(*ranks, "verdict", path.alias("path"), name.alias("name"))
    known = rules.filter((host != "") & col("verdict").isin("allow", "block"))
    known = known.select(host.alias("domain"), rule.alias("rule"))
    crowded = known.groupBy("domain").agg(
        (count("*") > _MAX_INLINE_RULES).alias("crowded")
    )
    marked = left_join_lookup(
        known, broadcast_if_small(crowded.filter("crowded")), domain=col("domain")
    )
    return checkpoint_and_cleanup(marked.fillna(False, "crowded"))


def _match_rules(rows: DataFrame, rules: DataFrame, url: Column) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` where a rule fits.

    Rules are matched once per distinct host, so a host with many pages weighs no more than others.
    Those of crowded domains are looked up by path, so no row ever holds a long list of rules.
    """
    rows = rows.withColumns(
        {
            "host": _ascii_lower(_extract_url_part(url, 1)),
            "path": _extract_url_part(url, 2),
        }
    )
    deepest = F.max(size(split("domain", r"\.")))
    depth, any_crowded = rules.agg(deepest, F.max("crowded")).first()
    domains = [
        substring_index("host", ".", -labels) for labels in range(1, (depth or 1) + 1)
    ]
    domain = explode(array_distinct(array(*domains)))
    listed = make_temp_column_name("rules")
    looked_up = make_temp_column_name("rule")
    by_host = (
        rows.select("host")
        .distinct()
        .withColumn("domain", domain)
        .join(rules.filter("NOT crowded"), "domain")
        .groupBy("host")
        .agg(sort_array(collect_set("rule")).alias(listed))
    )
    matched = left_join_lookup(rows, broadcast_if_small(by_host), host=col("host"))
    best = get(F.filter(listed, lambda rule: col("path").startswith(rule["path"])), 0)
    if any_crowded:
        places = rows.select("host", "path", domain.alias("domain"))
        by_path = _match_longest_path_prefix(places, rules.filter("crowded")).toDF(
            "host", "path", looked_up
        )
        matched = left_join_lookup(
            matched, broadcast_if_small(by_path), host=col("host"), path=col("path")
        )
        best = least(best, looked_up)
    judged = matched.withColumns({"rule": best["name"], "verdict": best["verdict"]})
    return judged.drop(listed, looked_up)


def _match_longest_path_prefix(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule for each ``host`` and ``path``, which are given once for each ``domain``.

    A path is cut at the lengths that the domain's rules have, and the pieces are joined with those.
    """
    rules = rules.select("domain", col("rule.path").alias("prefix"), "rule")
    winners = checkpoint_and_cleanup(
        rules.groupBy("domain", "prefix").agg(F.min("rule").alias("rule"))
    )
    lengths = broadcast_if_small(
        winners.select("domain", length("prefix").alias("length")).distinct()
    )
    return (
        places.join(lengths, "domain")
        .filter(col("length") <= length("path"))
        .withColumn("prefix", left("path", "length"))
        .join(winners, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.min("rule"))
    )

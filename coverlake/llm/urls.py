"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|\z)"
# Also match comments and scripts so that any tags inside them are skipped.
HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PATTERN, group), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no ``://``."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters. Return null if the URL has no host."""
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    path = regexp_replace(extract_path(url), r"^\z", "/")
    host = nullif(extract_host(url), lit(""))
    return concat(host, path, lit("?"), array_join(query_params, "&"))


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(
            r"""(?is)^link(?=\s).*\srel\s*=\s*(["'][\w\s]*)?\bcanonical\b"""
        )
        is_refresh = tag.rlike(
            r"""(?is)^meta(?=\s).*\shttp-equiv\s*=\s*["']?refresh\b"""
        )
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*'?([^']*)""", 1
        )
        target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(target), lit("&amp;"), lit("&"))

    targets = transform(
        regexp_extract_all(html, lit(HEAD_TAG_PATTERN), 1), extract_target
    )
    return F.filter(targets, lambda target: target != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value_pattern = r"""["']?((?<=")[^"]*|(?<=')[^']*|[^\s"']*)"""
    return regexp_extract(tag, rf"(?i)\s{name}\s*=\s*{value_pattern}", 1)


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    suffix = substr(link, length(link_path) + 1)
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .otherwise(
            concat(
                lit("https://"),
                extract_host(base_url),
                _remove_dot_segments(path),
                suffix,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .otherwise(concat(acc, lit("/"), segment))
        )

    resolved_path = aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)
    return when(path.contains("/."), resolved_path).otherwise(path)

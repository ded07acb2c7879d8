"""Column expressions for parsing, normalizing and resolving URLs, and for extracting alias URLs from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source without affecting page content.
_TRACKING_PARAM = r"^(utm_[a-z]+|gclid|fbclid|msclkid)="
_CANONICAL_TAG = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_ATTRIBUTE_VALUE = r"""\s*=\s*["']?([^"'\s>]*)"""


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if no ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _part(url, 2)


def host_and_parents(host: Column) -> Column:
    """Return the host and its parent domains, e.g. ``[a.b.c, b.c, c]``, omitting names over the DNS length limit."""
    return F.regexp_extract_all(host, F.lit(r"(?s)(?:^|(?<=\.))(?=(.{1,255})\z)"), 1)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that conventionally equivalent variants compare equal. Return null if it has no host.

    Strips the scheme, a leading ``www.`` or ``m.``, a default port, a trailing slash or index page, tracking
    parameters and the fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^(www|m)\.(?=.*\.)|:(80|443)\z", "")
    path = F.regexp_replace(extract_path(url), r"/(index\.(html?|php))?\z", "")
    query_params = F.filter(
        F.split(_part(url, 3), "&"), lambda param: ~param.rlike(_TRACKING_PARAM)
    )
    return F.when(
        host != "", F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    return F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve ``link`` against ``base_url``. Return null for empty, fragment-only or opaque (e.g. ``mailto:``) links."""
    origin = F.concat(F.lit("http://"), extract_host(base_url))
    path = extract_path(base_url)
    directory = F.regexp_extract(path, r"(?s)^(.*)/", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link.rlike(r"^(\z|#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .otherwise(
            F.concat(
                origin, _remove_dot_segments(F.concat(directory, F.lit("/"), link))
            )
        )
    )


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved targets of the first canonical link and first meta refresh, ignoring HTML comments."""
    markup = F.regexp_replace(html, r"(?s)<!--.*?(-->|\z)", "")
    canonical = F.regexp_extract(
        F.regexp_extract(markup, _CANONICAL_TAG, 0), rf"(?i)\shref{_ATTRIBUTE_VALUE}", 1
    )
    refresh = F.regexp_extract(
        F.regexp_extract(markup, _REFRESH_TAG, 0), rf"(?i)\burl{_ATTRIBUTE_VALUE}", 1
    )
    links = F.array(
        *(F.replace(link, F.lit("&amp;"), F.lit("&")) for link in (canonical, refresh))
    )
    return F.filter(links, lambda link: link != "")

"""URL helpers: host and path extraction as column expressions, resolution and
normalisation as small per-value Python functions."""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit, urlunsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" [userinfo "@"] host, then the rest up to the fragment
_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^@/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)(?::[^/?#]*)?([^#]*)"


def url_host(url: Column) -> Column:
    """Host of an absolute URL as written, or null when the URL has no scheme or host."""
    host = F.regexp_extract(url, _URL_PARTS, 2)
    return F.when(url.rlike(_URL_PARTS) & (host != ""), host)


def url_path_query(url: Column) -> Column:
    """Path plus query of an absolute URL (no fragment); '' when both are empty."""
    return F.when(url.rlike(_URL_PARTS), F.regexp_extract(url, _URL_PARTS, 3))


# RFC 3986 appendix B: scheme, authority, path, query, fragment
_RFC3986 = r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def normalized_url(url: Column) -> Column:
    """Identity of a URL for crawling, as a column expression: fragment dropped, scheme and
    host (the authority after any ``user@``) lower-cased, query parameters sorted by their
    ``name=value`` text; path and port kept.  Same rule as :func:`normalize_url`."""
    scheme = F.regexp_extract(url, _RFC3986, 1)
    authority = F.regexp_extract(url, _RFC3986, 2)
    has_authority = url.rlike(r"^(?:[^:/?#]+:)?//")
    path = F.regexp_extract(url, _RFC3986, 3)
    query = F.regexp_extract(url, _RFC3986, 4)
    host_part = F.when(
        F.instr(authority, "@") > 0,
        F.concat(F.regexp_extract(authority, r"^(.*)@([^@]*)$", 1), F.lit("@"),
                 F.lower(F.regexp_extract(authority, r"^(.*)@([^@]*)$", 2))),
    ).otherwise(F.lower(authority))
    sorted_query = F.array_join(F.array_sort(F.split(query, "&", -1)), "&")
    return F.when(
        url.isNotNull(),
        F.concat(
            F.when(scheme != "", F.concat(F.lower(scheme), F.lit(":"))).otherwise(F.lit("")),
            F.when(has_authority, F.concat(F.lit("//"), host_part)).otherwise(F.lit("")),
            path,
            F.when(query != "", F.concat(F.lit("?"), sorted_query)).otherwise(F.lit("")),
        ),
    )


def in_domains(host: Column, domains) -> Column:
    """True when the lower-cased host equals one of ``domains`` or is a subdomain of one."""
    h = F.lower(host)
    cond = F.lit(False)
    for d in domains:
        d = d.lower()
        cond = cond | (h == F.lit(d)) | h.endswith(F.lit("." + d))
    return F.coalesce(cond & h.isNotNull(), F.lit(False))


def normalize_url(url: str | None) -> str | None:
    """Identity of a URL for crawling: fragment dropped, scheme and host lower-cased and
    query parameters sorted by their ``name=value`` text.  Path and port are kept."""
    if url is None:
        return None
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    netloc = parts.netloc
    if "@" in netloc:
        user, _, hostport = netloc.rpartition("@")
        netloc = user + "@" + hostport.lower()
    else:
        netloc = netloc.lower()
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return urlunsplit((parts.scheme.lower(), netloc, parts.path, query, ""))


def resolve_url(base: str, href: str) -> str | None:
    """``href`` resolved against the page address ``base`` (relative paths, ``../``, absolute)."""
    try:
        return urljoin(base, href)
    except ValueError:
        return None

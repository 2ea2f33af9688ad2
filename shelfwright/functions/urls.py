"""URL rules as Spark expressions: hosts, page kinds and link keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StoreLayout:
    """Where the store keeps its pages (the default profile)."""

    host: str = "store.gamemart.test"
    listing_path: str = "/search/"
    listing_filter: str = "topsellers"
    detail_prefix: str = "/app/"


DEFAULT_LAYOUT = StoreLayout()


def _parse(url: Column, part: str, key: str | None = None) -> Column:
    # java.net.URI rejects raw spaces; encode them so such links still parse.
    safe = F.replace(url, F.lit(" "), F.lit("%20"))
    if key is None:
        return F.try_parse_url(safe, F.lit(part))
    return F.try_parse_url(safe, F.lit(part), F.lit(key))


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL; NULL when it does not parse."""
    return F.lower(_parse(url, "HOST"))


def url_path(url: Column) -> Column:
    return _parse(url, "PATH")


def listing_page_no(url: Column, layout: StoreLayout = DEFAULT_LAYOUT) -> Column:
    """Page number of a top-sellers listing URL, NULL for any other URL."""
    page = _parse(url, "QUERY", "page")
    is_listing = (
        (url_host(url) == layout.host)
        & (url_path(url) == layout.listing_path)
        & (_parse(url, "QUERY", "filter") == layout.listing_filter)
        & page.rlike(r"^[0-9]+\z")
    )
    number = page.try_cast("int")
    return F.when(is_listing & (number > 0), number)


def is_detail_url(url: Column, layout: StoreLayout = DEFAULT_LAYOUT) -> Column:
    """True for a game detail page URL on the store host."""
    return F.coalesce(
        (url_host(url) == layout.host) & url_path(url).startswith(layout.detail_prefix),
        F.lit(False),
    )


def page_kind(url: Column, layout: StoreLayout = DEFAULT_LAYOUT) -> Column:
    """'listing', 'detail' or 'other'."""
    return (
        F.when(listing_page_no(url, layout).isNotNull(), F.lit("listing"))
        .when(is_detail_url(url, layout), F.lit("detail"))
        .otherwise(F.lit("other"))
    )


def host_in_domain(url: Column, domain: Column) -> Column:
    """True when the URL's host is ``domain`` or one of its subdomains."""
    host = url_host(url)
    d = F.lower(domain)
    return F.coalesce((host == d) | host.endswith(F.concat(F.lit("."), d)), F.lit(False))


def url_key(link: Column) -> Column:
    """Normalised link for following each page once.

    The fragment is removed, scheme and host are lower-cased and the query
    arguments are sorted by name, then value; the path and the values stay as
    written. Links that differ only in those respects share a key.
    """
    no_fragment = F.substring_index(link, "#", 1)
    authority = F.regexp_extract(no_fragment, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?]*)", 1)
    rest = F.substr(no_fragment, F.length(authority) + 1)
    qpos = F.instr(rest, "?")
    path = F.when(qpos > 0, F.substr(rest, F.lit(1), qpos - 1)).otherwise(rest)
    query = F.substr(rest, qpos + 1)
    args = F.transform(
        F.split(query, "&"),
        lambda a: F.struct(
            F.substring_index(a, "=", 1).alias("k"),
            F.when(F.instr(a, "=") > 0, F.substr(a, F.instr(a, "=") + 1)).otherwise(F.lit("")).alias("v"),
            a.alias("raw"),
        ),
    )
    sorted_query = F.array_join(F.transform(F.array_sort(args), lambda s: s["raw"]), "&")
    return F.concat(
        F.lower(authority),
        path,
        F.when(qpos > 0, F.concat(F.lit("?"), sorted_query)).otherwise(F.lit("")),
    )

"""Domains of links, and lists of domains too long to broadcast.

A host lies in a domain when it equals it or is one of its subdomains. Testing every
link against every listed domain would be a cross join. Instead each distinct host is
spelled out as the few domains it lies in, and those meet the list in an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def link_host(link: Column) -> Column:
    """Lower-cased host of an absolute link, without port; NULL for links without one, such as ``mailto:``."""
    return F.nullif(F.lower(F.regexp_extract(link, _AUTHORITY, 1)), F.lit(""))


def domains_of(host: Column, min_labels: int = 1) -> Column:
    """The host itself and its parent domains of at least ``min_labels`` labels; of an address in numbers only itself."""
    labels = F.split(host, r"\.")
    count = F.size(labels)
    parents = F.transform(F.sequence(F.lit(1), count - min_labels + 1), lambda i: F.array_join(F.slice(labels, i, count), "."))
    is_alone = host.rlike(r"^\[|^[0-9.]+$") | (count <= min_labels)
    return F.when(is_alone, F.array(host)).otherwise(parents)


def hosts_in_domains(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Distinct values of ``host`` that lie in any ``domain`` of a list of any length, whatever its case."""
    listed = domains.select(F.lower("domain").alias("domain")).distinct()
    spelled = hosts.select("host").distinct().select("host", F.explode(domains_of(F.col("host"))).alias("domain"))
    return spelled.join(listed, "domain", "left_semi").select("host").distinct()


def keep_links_in_domains(rows: DataFrame, link: str, domains: DataFrame) -> DataFrame:
    """Rows whose ``link`` lies in any listed ``domain``; links without a host are dropped."""
    hosted = rows.withColumn("_host", link_host(F.col(link)))
    kept = hosts_in_domains(hosted.select(F.col("_host").alias("host")), domains)
    return hosted.join(kept.withColumnRenamed("host", "_host"), "_host", "left_semi").drop("_host")


def linked_domains(links: DataFrame, followed: DataFrame) -> DataFrame:
    """Per domain with a link at or below it: links, pages and hosts, and whether it lies in a ``followed`` domain.

    ``links`` has ``page_id`` and ``link``. They are counted per page and host before
    anything is spelled out, so a host that every page links to meets few rows.
    """
    per_page = links.select("page_id", link_host(F.col("link")).alias("host")).filter("host is not null").groupBy(
        "page_id", "host"
    ).agg(F.count(F.lit(1)).alias("n"))
    domain = F.explode(domains_of(F.col("host"), 2)).alias("domain")
    totals = per_page.groupBy("host").agg(F.sum("n").alias("n")).select(domain, "n").groupBy("domain").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_hosts")
    )
    pages = per_page.select(domain, "page_id").distinct().groupBy("domain").agg(F.count(F.lit(1)).alias("n_pages"))
    inside = hosts_in_domains(totals.select(F.col("domain").alias("host")), followed).select(
        F.col("host").alias("domain"), F.lit(True).alias("followed")
    )
    return totals.join(pages, "domain").join(inside, "domain", "left").select(
        "domain", "n_links", "n_pages", "n_hosts", F.coalesce("followed", F.lit(False)).alias("followed")
    )

"""Connected components of a graph held as an edge DataFrame.

Alternating large-star and small-star rounds. A large-star round links every
larger neighbour of a vertex to the vertex's smallest neighbour; a small-star
round does the same for the smaller neighbours. Every round shortens all
paths at once, so a long chain settles in a number of rounds that grows with
the logarithm of its length, and the loop ends when a round changes nothing:
each component is then a star around its smallest vertex.

Smallest neighbours come from a plain ``min`` aggregation, which is combined
inside each task before any shuffle, and the star centres are joined back with
an ordinary shuffle join whose hot keys adaptive execution can split. No task
ever holds the neighbours of a hub. Every round is written to the checkpoint
folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.session import materialize


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex that is not the smallest of its component.

    ``edges`` has ``src`` and ``dst`` (undirected). Self-links and rows with a
    null end are ignored. Vertices missing from the result are either the
    smallest vertex of their component or have no links at all.
    """
    links = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    state = _signature(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)))
        settled, state = state, _signature(links)
        if settled == state:
            break
    return links.select(F.col("u").alias("id"), F.col("v").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; ``component`` is the smallest id in its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    return (
        vertices.select("id")
        .distinct()
        .join(component_stars(edges), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.min("v").alias("_low")).select("u", F.least("_low", "u").alias("_low"))
    larger = links.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return larger.join(centre, "u").select(F.col("v").alias("u"), F.col("_low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    centre = links.groupBy("u").agg(F.min("v").alias("_low"))
    moved = links.join(centre, "u").filter(F.col("v") != F.col("_low"))
    return centre.select("u", F.col("_low").alias("v")).unionByName(
        moved.select(F.col("v").alias("u"), F.col("_low").alias("v"))
    ).distinct()


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free hash of all links, to see whether a round changed any."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]

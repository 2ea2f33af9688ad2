"""Near-duplicate text detection: shingles, MinHash signatures and LSH banding.

Documents with exactly the same shingle set are grouped first (a hash
aggregation), so copies never flood the candidate search; only one
representative per distinct set (its smallest id) takes part in banding.
Candidate pairs from shared bands get their exact Jaccard index, so reported
similarities are exact, and pairs below the threshold are dropped.

The output stays linear in the number of documents: each copy is paired with
its group's representative (similarity 1), and the many members of a bucket are
compared with a few of them instead of each other (see ``similar_pairs``). Near
duplicates are connected through these links, but not every pair of a large
group is listed, which would be quadratic in the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.integrity import union_all
from shelfwright.session import materialize

#: Buckets with no more members than this are compared pair by pair.
SMALL_BUCKET = 8

# Word characters: letters and decimal digits, any script.
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, k: int = 3, min_words: int = 10) -> DataFrame:
    """(id, shingles): distinct k-word shingles of lower-cased texts with at least ``min_words`` words."""
    words = F.filter(F.split(F.lower(F.col(text_col)), _NON_WORD), lambda w: F.length(w) > 0)
    with_words = docs.select(F.col(id_col).alias("id"), words.alias("_w")).filter(F.size("_w") >= min_words)
    idx = F.sequence(F.lit(0), F.size("_w") - k)
    shingles = F.transform(idx, lambda i: F.array_join(F.slice(F.col("_w"), i + 1, k), " "))
    return with_words.select("id", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def minhash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """(id, band, bucket) for every band of each set's MinHash signature."""
    n = bands * rows
    exploded = sets.select("id", F.explode("shingles").alias("_s")).withColumn("_h", F.xxhash64("_s"))
    mins = exploded.groupBy("id").agg(*[F.min(F.xxhash64(F.lit(i), F.col("_h"))).alias(f"m{i}") for i in range(n)])
    per_band = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"m{b * rows + j}") for j in range(rows)]).alias("bucket"))
            for b in range(bands)
        ]
    )
    return mins.select("id", F.inline(per_band))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def similar_pairs(banded: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(doc_a, doc_b, similarity) links between sets that share a bucket.

    ``banded`` has ``band``, ``bucket`` and ``id``, ``sets`` the ``id`` and ``shingles``.
    Small buckets are compared whole. In a large one, every member is compared with a
    representative and leaves the bucket once it is so similar that its distance is at
    most half of what ``threshold`` allows. Anything else as close to it is then linked to
    that representative as well, by the triangle inequality of the Jaccard distance. So
    all sets at a similarity of (1 + threshold) / 2 or more stay connected. The rest of the
    bucket goes on with twice as many representatives, until nothing is left.
    """
    bucket, close = ["band", "bucket"], (1 + threshold) / 2

    def compare(pairs: DataFrame) -> DataFrame:
        sides = [sets.select(F.col("id").alias(f"doc_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
        both = pairs.select("doc_a", "doc_b").distinct().join(sides[0], "doc_a").join(sides[1], "doc_b")
        return both.select("doc_a", "doc_b", jaccard(F.col("set_a"), F.col("set_b")).alias("similarity")).filter(
            F.col("similarity") >= threshold
        )

    found, members, n_chosen = [], banded, 1
    while True:
        sizes = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        members = materialize(members.join(sizes, bucket))
        small = members.filter(F.col("size") <= SMALL_BUCKET).drop("size")
        others = small.withColumnRenamed("id", "doc_b")
        found.append(compare(small.withColumnRenamed("id", "doc_a").join(others, bucket).filter("doc_a < doc_b")))
        members = members.filter(F.col("size") > SMALL_BUCKET).drop("size")
        if members.isEmpty():
            return union_all(found).distinct()
        chosen = members.groupBy(*bucket, F.pmod(F.xxhash64("id"), F.lit(n_chosen))).agg(F.min("id").alias("chosen"))
        met = materialize(
            members.join(chosen.select(*bucket, "chosen"), bucket).withColumns(
                {"doc_a": F.least("id", "chosen"), "doc_b": F.greatest("id", "chosen")}
            )
        )
        links = materialize(compare(met.filter("doc_a < doc_b")))
        found.append(links)
        near = met.join(links.filter(F.col("similarity") >= close).select("doc_a", "doc_b"), ["doc_a", "doc_b"], "left_semi")
        settled = near.unionByName(met.filter("id = chosen")).select(*bucket, "id").distinct()
        members, n_chosen = members.join(settled, [*bucket, "id"], "left_anti"), 2 * n_chosen


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    k: int = 3,
    min_words: int = 10,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """Links (doc_a < doc_b) between documents whose shingle sets have Jaccard index >= ``threshold``.

    With 20 bands of 5 rows a pair at similarity 0.9 shares a band with
    probability above 1 - 1e-7; one at 0.3 does so about 5% of the time, and
    such candidates are removed by the exact check.
    """
    # Shingle sets, representatives and bands are each written once: every
    # later step reads them more than once (self-joins on the same input).
    sets = materialize(
        shingle_sets(docs, id_col, text_col, k, min_words).withColumn(
            "_fp", F.sha2(F.array_join("shingles", "\u0001"), 256)
        )
    )
    members = sets.select("_fp", "id")
    reps = materialize(
        sets.groupBy("_fp").agg(F.min("id").alias("rep"), F.min_by("shingles", "id").alias("shingles"))
    )
    # Copies: each document is linked to its group's representative.
    copies = (
        members.join(reps.select("_fp", "rep"), "_fp")
        .filter(F.col("id") != F.col("rep"))
        .select(F.col("rep").alias("doc_a"), F.col("id").alias("doc_b"), F.lit(1.0).alias("similarity"))
    )
    banded = materialize(minhash_bands(reps.select(F.col("rep").alias("id"), "shingles"), bands, rows))
    near = similar_pairs(banded, reps.select(F.col("rep").alias("id"), "shingles"), threshold)
    return copies.unionByName(near)

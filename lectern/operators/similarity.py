"""Near-duplicate descriptions by MinHash locality-sensitive hashing.

Shingles are runs of three consecutive lower-cased words.  Each id gets a
signature of ``bands * rows`` minimum hashes (Broder, 1997); ids that agree on
all rows of any band become candidate pairs (Indyk and Motwani, 1998), and each
candidate's exact Jaccard similarity is then computed from the two shingle
sets.  With 16 bands of 8 rows a pair at similarity 0.9 is a candidate with
probability above 0.999, one at 0.5 with probability about 0.06.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import materialize

BANDS, ROWS = 16, 8
MIN_SIMILARITY = 0.8


def shingle_sets(details: DataFrame) -> DataFrame:
    """``(id, s)``: the sorted distinct 64-bit hashes of each id's word 3-grams.

    The descriptions of an id are brought together first, since they are far smaller than their hashes.
    """
    words = F.filter(F.split(F.lower(F.col("description")), r"\s+"), lambda w: w != "")
    grams = F.transform(F.sequence(F.lit(1), F.size("_w") - 2),
                        lambda i: F.concat_ws(" ", F.slice("_w", i, 3)))
    return (details.where(F.col("description").isNotNull())
            .groupBy("id").agg(F.collect_set("description").alias("_d"))
            .select("id", F.explode("_d").alias("description"))
            .select("id", words.alias("_w"))
            .where(F.size("_w") >= 3)
            .select("id", F.explode(grams).alias("_g"))
            .groupBy("id").agg(F.sort_array(F.collect_set(F.xxhash64("_g"))).alias("s")))


def near_duplicates(details: DataFrame, bands: int = BANDS, rows: int = ROWS,
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(id_a, id_b, similarity)`` for candidate pairs at or above ``min_similarity``.

    Ids with the same shingles count as one text until the end, so that a
    description copied many times is compared once; its ids are paired in the
    last step only, since every pair is part of the result.  Only signatures are stored; the
    shingles of candidates are taken from their descriptions again.
    """
    k = bands * rows
    sig = (shingle_sets(details).select("id", F.xxhash64("s").alias("text"), F.explode("s").alias("h")).groupBy("id", "text")
           .agg(*[F.min(F.xxhash64(F.lit(j), "h")).alias(f"m{j}") for j in range(k)]))
    band_keys = F.array(*[F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]) for b in range(bands)])
    ids = materialize(sig.select("id", "text", band_keys.alias("keys")), "signatures")
    texts = materialize(ids.groupBy("text").agg(F.min(F.struct("id", "keys")).alias("_f")).select("text", "_f.*"), "distinct_texts")
    buckets = texts.select("text", F.posexplode("keys").alias("band", "key"))
    pairs = (buckets.withColumnRenamed("text", "a").join(buckets.withColumnRenamed("text", "b"), ["band", "key"])
             .where(F.col("a") < F.col("b")).select("a", "b").distinct())
    pairs = materialize(pairs, "candidate_pairs")
    needed = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("text")).distinct(), "text").select("id", "text")
    sets = materialize(shingle_sets(details.join(needed, "id", "left_semi")).join(needed, "id").select("text", "s"), "candidate_sets")
    scored = (pairs.join(sets.select(F.col("text").alias("a"), F.col("s").alias("sa")), "a")
              .join(sets.select(F.col("text").alias("b"), F.col("s").alias("sb")), "b"))
    sim = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    close = scored.select("a", "b", sim.cast("double").alias("similarity")).where(F.col("similarity") >= min_similarity)
    same = texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity"))
    found = (close.unionByName(same).join(ids.select(F.col("text").alias("a"), F.col("id").alias("x")), "a")
             .join(ids.select(F.col("text").alias("b"), F.col("id").alias("y")), "b")
             .where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y"))))
    return found.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")

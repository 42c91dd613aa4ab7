"""Finds documents that hold benchmark items.

Documents and items are read as lower-case runs of letters and digits, in
shingles of five words.  Wherever a document has a shingle of an item, the window
of the item's length that lines up with it is taken.  (A window without any
shingle of an item has similarity 0, so nothing is lost.)  Each window gets a
64-bit SimHash.  The fingerprints are cut into four blocks of 16 bits; if two
differ in at most 19 bits, at least one block differs in at most 4.  Items are stored
under every value within 2 bits of each block, and windows look up every value within
2 bits of theirs: two values within 4 bits of each other always meet half-way.  Each such candidate is then judged by its
exact similarity: shingles weigh as often as they occur, and the shared weight is
divided by the joint weight.  Exact copies are always found; at similarity 0.8 fewer
than 1 in 1,000 altered copies lie beyond the radius and are missed.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import small_or_not
from lectern.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
# Bits that items and windows each go towards the other in a block.
BLOCKS, BLOCK_BITS, HALF_WAY = 4, 16, 2
RADIUS = BLOCKS * (2 * HALF_WAY + 1) - 1
# Item shingles that are broadcast at once (three numbers each); a larger benchmark is handled in parts.
BROADCAST_SHINGLES = 500_000

# The majority of each bit over the shingles in ``s``.
SIMHASH = """aggregate(sequence(0, 63), 0L, (f, b) -> f |
    CASE WHEN 2 * size(filter(s, h -> (shiftright(h, b) & 1L) = 1L)) > size(s) THEN shiftleft(1L, b) ELSE 0L END)"""
# Sorted shingles made distinct by numbering their repeats, so that set operations respect how often each occurs.
NUMBERED = "transform(s, (h, i) -> xxhash64(h, i - array_position(s, h)))"


def shingles(text):
    """The hashed shingles of a text in order; none for null or fewer words than a shingle."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    starts = F.when(F.size("tokens") >= SHINGLE, F.sequence(F.lit(1), F.size("tokens") - SHINGLE + 1))
    hashed = F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                         lambda i: F.xxhash64(F.slice("tokens", i, SHINGLE)))
    return tokens, hashed


def _shingled(df: DataFrame, key: str) -> DataFrame:
    tokens, hashed = shingles(F.col("text"))
    return df.select(key, tokens.alias("tokens")).select(key, hashed.alias("hashes"))


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, start, s)``: the distinct item-sized windows that share a shingle with an item."""
    places = items.select("n", F.posexplode("hashes").alias("offset", "hash")).distinct()
    # The outer form, since for the other one Spark also filters on the array, and builds it twice for that.
    found = (docs.select("doc_id", "hashes", F.posexplode_outer("hashes").alias("pos", "hash"))
             .join(F.broadcast(places), "hash"))
    start = F.greatest(F.col("pos") - F.col("offset"), F.lit(0))
    stop = F.least(F.col("pos") - F.col("offset") + F.col("n"), F.size("hashes"))
    return found.select("doc_id", start.alias("start"), 
                        F.sort_array(F.slice("hashes", start + 1, stop - start)).alias("s")).distinct()


def _lookups(prints: DataFrame, fp: str) -> DataFrame:
    """``prints`` with every ``block`` of the fingerprint and each ``value`` within reach of it."""
    near = [sum(1 << b for b in bits) for k in range(HALF_WAY + 1) for bits in combinations(range(BLOCK_BITS), k)]
    near = F.split(F.lit(",".join(map(str, near))), ",").cast("array<int>")
    block = lambda b: F.shiftrightunsigned(fp, b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
    blocks = F.array(*[F.struct(F.lit(b).alias("block"), block(b).alias("middle")) for b in range(BLOCKS)])
    return (prints.select("*", F.inline(blocks)).select("*", F.explode(near).alias("flip"))
            .withColumn("value", F.col("middle").bitwiseXOR(F.col("flip"))).drop("middle", "flip"))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word)`` for every document that holds an item.

    ``start_word`` counts from 0 and marks the most similar place, the first one
    if places tie.  Items and documents that are null, empty or shorter than five
    words match nothing.  Repeated rows are reported once.
    """
    items = _shingled(benchmark.where(F.col("item_id").isNotNull()), "item_id").where(F.size("hashes") > 0)
    items = materialize(items.distinct().withColumn("n", F.size("hashes")), "benchmark_shingles")
    total = items.agg(F.sum("n")).first()[0] or 0
    parts = -(-total // BROADCAST_SHINGLES)
    hashed = _shingled(docs, "doc_id")
    windows = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        found = _windows(hashed, own)
        windows = found if windows is None else windows.unionByName(found)
    if windows is None:
        windows = hashed.select("doc_id", F.lit(0).alias("start"), F.col("hashes").alias("s")).limit(0)

    fingerprint, numbered = F.expr(SIMHASH), F.expr(NUMBERED)
    items = materialize(items.select("item_id", F.sort_array("hashes").alias("s"))
                        .select("item_id", fingerprint.alias("item_fp"), numbered.alias("item")), "benchmark_fingerprints")
    windows = materialize(windows.select("doc_id", "start", fingerprint.alias("fp"), numbered.alias("window"),
                                         F.monotonically_increasing_id().alias("place")), "windows")
    index = materialize(_lookups(items.select("item_id", "item_fp"), "item_fp"), "benchmark_index")
    # Only numbers take part in the lookup; the shingles join those that it finds.
    found = (_lookups(windows.select("place", "fp"), "fp").join(small_or_not(index), ["block", "value"])
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS).select("place", "item_id").distinct())
    shared = F.size(F.array_intersect("window", "item"))
    likeness = shared / (F.size("window") + F.size("item") - shared)
    return (found.join(windows, "place").join(items.select("item_id", "item"), "item_id")
            .select("doc_id", "item_id", "start", likeness.alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    found = materialize(contaminated(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct(), "leaked")
    return docs.join(found, docs["doc_id"] == found["leaked"], "left_anti")

"""Groups of documents whose SimHash fingerprints differ in a few bits.

Every text gets a 64-bit fingerprint of its word shingles.  Equal fingerprints
are one row from then on, so exact copies cost nothing.  Fingerprints within
``radius`` bits are found by the generalised pigeonhole principle: the 64 bits
are divided into blocks, each with its own threshold, and if the thresholds add
up to ``radius - blocks + 1``, two fingerprints within ``radius`` bits are within
the threshold on at least one block.  Correlated bits share a block, and dynamic
programming chooses the thresholds for which the fewest candidates are expected;
a block may also be left out.  Both follow from how often each pair of bits is
set together, counted over all fingerprints.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.graph import linked_groups
from lectern.session import materialize

BITS = 64
# Fingerprints in one bucket that are compared with each other; larger buckets go through midpoints.
PAIRWISE_BUCKET = 64
# Cost of one stored signature row, in units of one compared pair.
SIGNATURE_COST = 4.0
# Shingles whose bits are counted at once, so that a very long text needs no more memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number: each bit is the majority over its shingles.

    A-Z count as lower case.  A text of fewer words than a shingle is one
    shingle; a text without words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:min(start + CHUNK, n) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * counts > n, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``."""
    def score(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": [fingerprint(t, shingle) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, fp bigint")


def bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""
    def count(batches):
        total, n = np.zeros((BITS, BITS), dtype=np.int64), 0
        for batch in batches:
            raw = batch["fp"].to_numpy(dtype="<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            n += len(batch)
        a, b = np.indices(total.shape)
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "n": total.ravel()})
        yield pd.DataFrame({"a": [-1], "b": [-1], "n": [n]})

    rows = (prints.select("fp").mapInPandas(count, "a int, b int, n bigint")
            .groupBy("a", "b").agg(F.sum("n").alias("n")).collect())  # 4,097 rows at most
    total, pairs = 0, np.zeros((BITS, BITS))
    for a, b, n in rows:
        if a < 0:
            total = n
        else:
            pairs[a, b] = n
    return total, pairs


def correlated_blocks(together: np.ndarray, count: int) -> list[list[int]]:
    """Divide the bits into ``count`` blocks, each grown by the bit most correlated with it."""
    single = np.diag(together)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-12))
    related = np.abs(together - np.outer(single, single)) / np.outer(spread, spread)
    left, blocks = set(range(BITS)), []
    for i in range(count):
        size = len(left) // (count - i)
        block = [max(sorted(left), key=lambda b: sum(related[b, o] for o in left if o != b))]
        left.discard(block[0])
        while len(block) < size:
            block.append(max(sorted(left), key=lambda b: max(related[b, o] for o in block)))
            left.discard(block[-1])
        blocks.append(block)
    return blocks


def expected_shares(block: list[int], together: np.ndarray, radius: int) -> list[float]:
    """The expected share of pairs that differ in at most 0, 1, ... ``radius`` bits of a block.

    Each bit depends on the earlier bit of the block that foretells it best.
    """
    single = np.diag(together)
    agree = single ** 2 + (1 - single) ** 2
    odds = np.zeros(radius + 1)
    odds[0] = 1.0
    for i, bit in enumerate(block):
        chance = agree[bit]
        for other in block[:i]:
            both, only_a, only_b = (together[bit, other], single[bit] - together[bit, other],
                                    single[other] - together[bit, other])
            joint = both ** 2 + only_a ** 2 + only_b ** 2 + (1 - both - only_a - only_b) ** 2
            chance = max(chance, min(1.0, joint / agree[other]))
        odds = odds * chance + np.concatenate([[0.0], odds[:-1]]) * (1 - chance)
    return list(np.cumsum(odds))


def allocate(blocks: list[list[int]], together: np.ndarray, n: int, radius: int) -> tuple[float, list[int]]:
    """The thresholds of least expected cost that add up to ``radius - len(blocks) + 1``; -1 leaves a block out."""
    best = {0: (0.0, [])}
    for block in blocks:
        shares, step = expected_shares(block, together, radius), {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, radius + 1):
                extra = 0.0 if t < 0 else SIGNATURE_COST * n * comb(len(block), t) + shares[t] * n * n / 2
                if total + t not in step or cost + extra < step[total + t][0]:
                    step[total + t] = (cost + extra, [*chosen, t])
        best = step
    return best[radius - len(blocks) + 1]


def signature_masks(n: int, pairs: np.ndarray, radius: int, max_blocks: int | None = None) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` bits agree under at least one of them."""
    together = pairs / max(n, 1)
    plans = []
    for count in range(1, (max_blocks or radius + 1) + 1):
        blocks = correlated_blocks(together, count)
        cost, thresholds = allocate(blocks, together, n, radius)
        plans.append((cost, count, blocks, thresholds))
    _, _, blocks, thresholds = min(plans, key=lambda p: p[:2])
    masks = []
    for block, t in zip(blocks, thresholds):
        for free in combinations(block, t) if t >= 0 else ():
            mask = sum(1 << b for b in block if b not in free)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def close_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``(src, dst)`` edges that connect exactly the distinct fingerprints within ``radius`` bits.

    Fingerprints with the same masked value form a bucket.  In a bucket of up to
    ``PAIRWISE_BUCKET`` members all pairs are compared.  The members of larger
    buckets, where that would be quadratic, are instead linked through midpoints:
    two fingerprints within two bits both lie within one bit of a common value,
    so each is copied to the 65 values around it, and everyone who meets at a
    value is linked to the least there.  That holds for a radius of 2 only.
    """
    if radius != 2:
        raise ValueError("links through midpoints are defined for a radius of 2 bits")
    n, pairs = bit_pairs(prints)
    masks = F.array(*[F.lit(m) for m in signature_masks(n, pairs, radius)])
    signed = materialize(
        prints.select("fp", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("fp")))).alias("mask", "part")),
        "simhash_signatures")
    buckets = materialize(signed.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                          "simhash_buckets")
    members = materialize(signed.join(buckets, ["mask", "part"]), "simhash_members")
    few = members.where(F.col("n") <= PAIRWISE_BUCKET).select("mask", "part", "fp")
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius
    compared = (few.withColumnRenamed("fp", "src").join(few.withColumnRenamed("fp", "dst"), ["mask", "part"])
                .where((F.col("src") < F.col("dst")) & near).select("src", "dst"))
    around = F.array(F.lit(0), *[F.lit(1 << b if b < BITS - 1 else -(1 << b)) for b in range(BITS)])
    crowded = members.where(F.col("n") > PAIRWISE_BUCKET).select("fp").distinct()
    met = crowded.select("fp", F.explode(F.transform(around, lambda m: m.bitwiseXOR(F.col("fp")))).alias("mid"))
    low = met.groupBy("mid").agg(F.min("fp").alias("dst"), F.collect_list("fp").alias("all"))  # 65 at most
    starred = low.select(F.explode("all").alias("src"), "dst").where("src != dst")
    return compared.unionByName(starred).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest document id that can be reached over links
    between fingerprints at most ``radius`` bits apart, the document included.
    Null and empty texts have fingerprint 0 and are linked like any other.  Rows
    may repeat; a null id never names a group unless the group has no other.
    Only ``doc_id`` and ``text`` are read, so further columns may have any name.
    """
    prints = materialize(fingerprints(docs, shingle), "simhash_fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("low")), "simhash_distinct")
    groups = materialize(linked_groups(close_links(distinct.select("fp"), radius)), "simhash_groups")
    rooted = distinct.join(groups.withColumnRenamed("id", "fp"), "fp").select("fp", "component", "low")
    least = rooted.groupBy("component").agg(F.min("low").alias("least"))
    # Stored, so that the join with all documents can split a fingerprint that very many share.
    joined = rooted.join(least, "component").select("fp", "least")
    named = materialize(distinct.join(joined, "fp", "left")
                        .select("fp", F.coalesce("least", "low").alias("component_id")), "simhash_names")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the document that names its group stays.

    A document is known by its id, so of rows that repeat an id and text one
    stays: the first in the order of their other columns.  Rows without an id stay.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()), shingle, radius)
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept")).distinct()
    kept = docs.join(chosen, docs["doc_id"] == chosen["kept"], "left_semi")
    # The whole row is carried as one value, so no column of the input can clash with a new one.
    rows = Window.partitionBy("id", "hash").orderBy(F.to_json(F.col("doc").dropFields("text"), {"ignoreNullFields": "false"}))
    once = (kept.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), F.struct("*").alias("doc"))
            .withColumn("n", F.row_number().over(rows)).where("n = 1").select("doc.*"))
    return once.unionByName(docs.where(F.col("doc_id").isNull()))

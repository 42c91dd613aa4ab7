"""Even placement of documents on shards that moves few documents when shards change.

A table with a prime number of slots is filled by the shards in turn: each has its
own order of preference over all slots, a permutation given by an offset and a
step, and claims the first slot in that order that is still free.  A document's id
is hashed to a slot, and the table, which is small whatever the corpus, tells the
shard.  The joins and hashes are DataFrame functions.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 64
# Prime, and over a hundred times the number of shards, so that shares differ by about one percent at most.
SLOTS = 16381


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that owns each slot.

    ``slots`` must be prime: only then does every step lead through all slots.
    """
    if slots < 2 or any(slots % d == 0 for d in range(2, math.isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(shards) <= slots:
        raise ValueError(f"{len(shards)} shards do not fit {slots} slots")
    seeds = [hashlib.sha256(s.encode()).digest() for s in shards]
    places = [int.from_bytes(d[:8], "big") % slots for d in seeds]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in seeds]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while owner[places[i]] >= 0:
                places[i] = (places[i] + steps[i]) % slots
            owner[places[i]] = i
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)``, one row per slot."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def place(docs: DataFrame, shards: int | list[str] = SHARDS, slots: int = SLOTS, name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``: the shard of each row, by its ``doc_id``.

    Rows with one id share a shard; rows without an id share the shard of null.  A
    column that is called ``name`` already is replaced.  ``shards`` is a number or
    a list of names.
    """
    names = [f"shard-{i:05d}" for i in range(shards)] if isinstance(shards, int) else list(shards)
    table = slot_table(docs.sparkSession, names, slots)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c.lower() != name.lower()]).alias("doc"),
                       F.pmod(F.xxhash64(F.lit("shard"), docs["doc_id"]), F.lit(slots)).cast("int").alias("slot"))
    # One row per slot, however many documents there are.
    return rows.join(F.broadcast(table), "slot").select("doc.*", F.col("shard").alias(name))

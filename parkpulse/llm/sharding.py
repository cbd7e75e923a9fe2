"""Shards by a hierarchical weighted hash tree.

Shards hang in racks, racks in regions.  From the root down, every child
draws a number from the document's key and the child's own name, scaled by
its weight, and the lowest draw wins.  A child's draw depends on nothing
else, so a change of weights moves documents only into or out of the
subtrees whose weights change, and a shard added as a region of its own
takes documents only into itself.

Defined results: documents with equal keys, null ones included, share a
shard.  Slots number the documents of a shard from 0 without gaps; repeated
rows get a slot each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkpulse.llm.common import hash_share
from parkpulse.operators.cumulative import running

# A rack maps its shards to their weights; a region is a list of racks.
Rack = dict[int, float]
Region = list[Rack]

ROWS_PER_CHUNK = 10_000


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> list[Region]:
    """A tree of equal shards, numbered from 0."""
    return [[{(i * racks + j) * shards + k: 1.0 for k in range(shards)} for j in range(racks)] for i in range(regions)]


def grown(tree: list[Region], weight: float = 1.0) -> list[Region]:
    """The tree with one more shard, in a region of its own."""
    return [*tree, [{1 + max(s for region in tree for rack in region for s in rack): weight}]]


def _winner(key: Column, children: list[tuple[str, int, float]]) -> Column:
    """Number of the child with the lowest weighted draw; children are (name, number, weight)."""
    if len(children) == 1:
        return F.lit(children[0][1])
    draws = [F.struct((-F.log(hash_share(F.lit(name), key)) / weight).alias("draw"), F.lit(number).alias("number"))
             for name, number, weight in children]
    return F.least(*draws)["number"]


def place(documents: DataFrame, tree: list[Region], key: str, name: str) -> DataFrame:
    """Add the int column ``name``: the shard that the tree gives to ``key``."""
    weights = [[sum(rack.values()) for rack in region] for region in tree]
    k = F.col(key)
    region = _winner(k, [(f"region {i}", i, sum(w)) for i, w in enumerate(weights)])
    rack = F.lit(None).cast("int")
    shard = F.lit(None).cast("int")
    for i, racks in enumerate(tree):
        rack = F.when(F.col("_region") == i, _winner(
            k, [(f"rack {i}.{j}", j, weights[i][j]) for j in range(len(racks))])).otherwise(rack)
        for j, shards in enumerate(racks):
            shard = F.when((F.col("_region") == i) & (F.col("_rack") == j), _winner(
                k, [(f"shard {s}", s, w) for s, w in shards.items()])).otherwise(shard)
    return (documents.withColumn("_region", region).withColumn("_rack", rack).withColumn(name, shard)
            .drop("_region", "_rack"))


def shard_documents(documents: DataFrame, tree: list[Region] | None = None, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Shard and slot of every document, and its shard after one more is added."""
    tree = tree or even_tree()
    text_bytes = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(text_bytes) + 1).cast("long").alias("size"),
        F.crc32(text_bytes.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    rows = place(place(rows, tree, "doc_id", "shard"), grown(tree), "doc_id", "grown_shard")
    # Slots follow a hash of the key, cut into chunks so that no task numbers a whole shard.
    span = 1 << 40
    chunks = max(1, documents.count() // (8 * ROWS_PER_CHUNK))
    rows = rows.withColumn("_at", (hash_share("doc_id", seed=1) * span).cast("long")).withColumn("_one", F.lit(1))
    numbered = running(rows, ["shard"], "_at", {"_one": "sum"}, chunk=-(-span // chunks),
                       tiebreak=["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard",
                           (F.col("running__one") - 1).cast("long").alias("slot"), "grown_shard")

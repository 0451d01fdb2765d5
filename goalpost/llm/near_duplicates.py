"""Near-duplicate detection using a chosen-path similarity join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Route the rest through an ``LshForest`` and prune those that share no node with another.
3. Verify each remaining document against a pivot, the most central document in its nodes. This
   clusters most of a large duplicate group with one comparison per member.
4. Compare all signature pairs in small nodes, skipping pairs in the same cluster. Large nodes
   branch further; at the maximum depth they are split into tiles and compared exhaustively too.
5. Verify candidates on full shingle sets, block by block, and compute connected components.

Only ids and hashes are shuffled before step 3; from then on, only candidate texts are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.llm.components import connected_components
from goalpost.llm.corpus import select_texts_with_id, join_on_doc_id, map_text_batches
from goalpost.llm.minhash import (
    LshForest,
    compute_shingle_sets,
    signature,
    to_signature_matrix,
)
from goalpost.llm.set_comparison import (
    EDGES_SCHEMA,
    CANDIDATES_SCHEMA,
    compare_sets,
    compare_signatures,
)
from goalpost.operators.joins import balanced_join
from goalpost.operators.rows import union_all
from goalpost.sources.scratch import materialize

# Limits on how much one task holds or reads. Larger inputs are split, never truncated.
BLOCK_DOCS = 256
SHINGLES_PER_BLOCK = 250_000
PARTY_VISITORS = 500
TILE_ROWS_PER_GROUP = 40_000

_BRANCH_BATCH_SIZE = 1_000

_join = partial(balanced_join, null_safe=False, right_is_unique=True)


def find_near_duplicate_groups(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``forest.percent``. ``component_id`` is the smallest id in the connected component, and only
    that document is ``kept``. Every edge is verified; see ``LshForest`` for recall.

    Null texts, texts without words and rows without an id have no edges. A row without an id
    gets a null component and is kept. Rows that share an id are treated as one document.
    """

    def compute_sketches(texts: pa.Array) -> list[list]:
        shingle_sets = compute_shingle_sets(texts, forest.shingle_words)
        return [
            list(map(func, shingle_sets))
            for func in (len, xxhash.xxh3_128_digest, signature)
        ]

    schema = "n_shingles long, set_hash binary, signature binary"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        map_text_batches(rows, compute_sketches, schema).drop("text")
    )
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = eligible.groupBy("set_hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id")
    )
    duplicate_sets = materialize(
        id_ranges.toDF("set_hash", "first", "last").filter("first < last")
    )
    annotated = _join(
        eligible, duplicate_sets, ["set_hash"], "left", salt_by=("doc_id", "*")
    )
    is_duplicate = F.expr("coalesce(first < doc_id, false)")

    edges = _find_similarity_edges(
        annotated.filter(~is_duplicate), select_texts_with_id(docs), forest
    )
    components = connected_components(
        edges.union(annotated.filter(is_duplicate).select("doc_id", "first"))
    )
    return (
        _join(sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return the input rows that ``find_near_duplicate_groups`` keeps, unchanged."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, forest)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return join_on_doc_id(docs, materialize(duplicate_ids), "left_anti")


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Return verified edges that yield the same components as the full similarity graph."""
    members = _filter_shared_nodes(
        _descend(sketches, forest, F.lit(list(range(forest.trees()))))
    )
    # A document's centrality is the total size of the nodes it belongs to.
    doc_nodes = members.groupBy("doc_id").agg(
        F.collect_set("node").alias("nodes"), F.sum("size").alias("centrality")
    )
    doc_nodes = materialize(doc_nodes)
    texts = materialize(
        join_on_doc_id(texts, doc_nodes.select("doc_id"), "left_semi").distinct()
    )
    pivots = materialize(_assign_pivots(doc_nodes))
    pivot_pairs = pivots.filter("doc_id != home")
    pivot_candidates = pivot_pairs.selectExpr(
        "home AS block", "doc_id", "false AS is_host"
    ).union(pivot_pairs.selectExpr("home", "home", "true").distinct())
    pivot_edges = _verify_candidates(pivot_candidates, texts, forest)

    sketches = sketches.select("doc_id", "n_shingles", "signature")
    profiles = materialize(
        _assign_blocks(_join(sketches, pivots, ["doc_id"]).distinct(), pivot_edges)
    )
    members = doc_nodes.select("doc_id", F.explode("nodes").alias("node"))
    candidates = materialize(_find_candidate_blocks(members, profiles, forest))
    return pivot_edges.union(_verify_candidates(candidates, texts, forest))


def _descend(sketches: DataFrame, forest: LshForest, nodes: Column) -> DataFrame:
    """Return a row for each ``node`` that a ``doc_id`` reaches one stride below its ``nodes``."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BRANCH_BATCH_SIZE):
                chunk = batch.slice(offset, _BRANCH_BATCH_SIZE)
                parents = chunk["nodes"].flatten().to_numpy().reshape(len(chunk), -1)
                children = forest.branch(
                    to_signature_matrix(chunk["signature"]), parents
                )
                yield pa.record_batch([chunk["doc_id"], children], ["doc_id", "nodes"])

    rows = sketches.select("doc_id", "signature", nodes.alias("nodes"))
    children = rows.mapInArrow(branch, "doc_id long, nodes array<long>")
    return children.select("doc_id", F.explode("nodes").alias("node"))


def _filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Keep rows whose node has multiple members, and add the member count as ``size``."""
    sizes = members.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    return _join(members, materialize(sizes), ["node"])


def _assign_pivots(doc_nodes: DataFrame) -> DataFrame:
    """Set each document's ``home`` to the most common pivot (most central member) of its nodes."""
    members = doc_nodes.select("doc_id", "centrality", F.explode("nodes").alias("node"))
    pivots = members.groupBy("node").agg(
        F.max(F.struct("centrality", "doc_id")).alias("pivot")
    )
    votes = _join(
        members, materialize(pivots.selectExpr("node", "pivot.doc_id pivot")), ["node"]
    )
    return votes.groupBy("doc_id").agg(
        F.mode("pivot", deterministic=True).alias("home")
    )


def _assign_blocks(profiles: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Assign each document a ``cluster`` and a size-bounded ``block`` within its pivot's group.

    The cluster id is the pivot (``home``) if the edge to it was verified and the document's own
    id otherwise, so members of the same cluster are known to be connected.
    """
    clustered = _join(profiles, pivot_edges.distinct(), ["doc_id"], "left").selectExpr(
        "*",
        "coalesce(host, doc_id) AS cluster",
        "coalesce(host, doc_id) = home AS is_tied",
    )
    clustered = materialize(clustered)
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / SHINGLES_PER_BLOCK)
    )
    sizes = clustered.groupBy("home", "is_tied").agg(
        F.count("*").alias("kin"), n_blocks.alias("blocks")
    )
    block = F.xxhash64("home", "is_tied", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return _join(clustered, sizes, ["home", "is_tied"]).select(
        "doc_id", "signature", "cluster", "kin", block.alias("block")
    )


def _find_candidate_blocks(
    members: DataFrame, profiles: DataFrame, forest: LshForest
) -> DataFrame:
    """Branch until nodes are small, then return the blocks to verify each document against.

    A node's cost depends on ``outsiders``, the number of members outside its largest cluster.
    """
    clusters = profiles.select("doc_id", "cluster")
    tiles = []
    for depth in range(forest.stride, forest.max_depth + forest.stride, forest.stride):
        members = materialize(_join(members, clusters, ["doc_id"]))
        nodes = materialize(
            members.groupBy("node", "cluster")
            .count()
            .groupBy("node")
            .agg(
                F.sum("count").alias("size"),
                F.max(F.struct("count", "cluster")).alias("main"),
            )
            .selectExpr(
                "node", "size", "main.cluster AS main", "size - main.count AS outsiders"
            )
            .filter("outsiders > 0")
        )
        members = _join(members, nodes, ["node"])
        should_branch = (F.col("outsiders") > forest.leaf_size) & F.lit(
            depth < forest.max_depth
        )
        tiles.append(
            _split_into_tiles(members.filter(~should_branch), forest.leaf_size)
        )
        if nodes.filter(should_branch).isEmpty():
            break
        oversized = _join(
            members.filter(should_branch).select("doc_id", "node"), profiles, ["doc_id"]
        )
        members = _descend(oversized, forest, F.array("node"))
    # Tiles with the same main cluster overlap heavily. Colocate them in as few partitions as their
    # row count allows, so that each task can deduplicate candidates across tiles.
    tiled = materialize(union_all(tiles))
    bucket_counts = tiled.groupBy("main").agg(
        F.ceil(F.count("*") / TILE_ROWS_PER_GROUP).alias("lots")
    )
    tiled = _join(tiled, bucket_counts.filter("lots > 1"), ["main"], "left")
    return (
        _join(tiled, profiles, ["doc_id"])
        .repartition("main", F.pmod("tile", "lots"))
        .sortWithinPartitions("main", "tile", "kin", "cluster", "block")
        .mapInArrow(
            partial(compare_signatures, min_agreement=forest.min_agreement()),
            CANDIDATES_SCHEMA,
        )
        .distinct()
    )


def _split_into_tiles(members: DataFrame, leaf_size: int) -> DataFrame:
    """Split each node into comparison tiles of at most about ``2 * leaf_size`` members.

    Members inside and outside the main cluster are hashed into separate buckets. A tile pairs two
    buckets, at least one from outside the main cluster, so every outside member is compared with
    the whole node. A node that fits in one tile is not split.
    """
    needs_split = F.col("size") > 2 * leaf_size
    is_main = F.col("cluster") == F.col("main")
    n_other_buckets = F.ceil(F.col("outsiders") / leaf_size)
    n_main_buckets = F.ceil((F.col("size") - F.col("outsiders")) / leaf_size)
    doc_hash = F.xxhash64("doc_id")
    bucket = F.when(
        is_main, n_other_buckets + F.pmod(doc_hash, n_main_buckets)
    ).otherwise(F.pmod(doc_hash, n_other_buckets))
    paired_buckets = F.sequence(
        F.lit(0),
        F.when(is_main, n_other_buckets).otherwise(n_other_buckets + n_main_buckets)
        - 1,
    )

    def get_tile_id(paired_bucket: Column) -> Column:
        return F.xxhash64(
            "node", F.least(bucket, paired_bucket), F.greatest(bucket, paired_bucket)
        )

    tiles = F.when(needs_split, F.transform(paired_buckets, get_tile_id)).otherwise(
        F.array("node")
    )
    return members.select("doc_id", "main", F.explode(tiles).alias("tile"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Verify probe documents against their block's ``is_host`` rows and materialize the edges.

    A block with many probes is salted, and its host rows are replicated for each salt.
    """
    skewed_blocks = (
        candidates.filter("NOT is_host")
        .groupBy("block")
        .agg(F.ceil(F.count("*") / PARTY_VISITORS).alias("parties"))
        .filter("parties > 1")
    )
    n_salts = F.coalesce("parties", F.lit(1))
    salts = F.when(F.col("is_host"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), n_salts))
    )
    salted = (
        _join(candidates, materialize(skewed_blocks), ["block"], "left")
        .withColumn("party_no", F.explode(salts))
        .select(F.xxhash64("block", "party_no").alias("party"), "doc_id", "is_host")
    )
    return materialize(
        salted.join(texts.hint("merge"), "doc_id")
        .repartition("party")
        .sortWithinPartitions("party", F.desc("is_host"), "doc_id")
        .mapInArrow(partial(compare_sets, forest=forest), EDGES_SCHEMA)
    )

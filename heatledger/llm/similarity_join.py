"""Exact Jaccard join on word shingles with adaptive prefix filtering (after Wang, Li and Feng, SIGMOD 2012).

With all shingles ordered by ascending frequency, two similar sets must share one shingle of their short prefixes, and
``k`` shingles if both prefixes are ``k - 1`` longer. Each document extends its prefix to minimise the estimated cost
of its candidates.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates are never paired.
2. Shingle frequencies are counted over all nodes. A node whose prefix holds only shingles unique to it cannot match
   and is pruned. Nodes that differ only in such shingles are collapsed into one representative.
3. The remaining nodes are partitioned into size-bounded blocks, with similar nodes mostly co-located. A node probes
   the blocks in which it has enough prefix matches. A block and a bounded subset of its probes form one *tile*.
4. Each tile counts shared prefix shingles, verifies the candidate pairs, and returns only link counts and a spanning
   forest. A large group of near-duplicates is thus spread over many tasks and its pairs are never materialised.

The nodes of a large group that are connected through a few hub nodes form a *cluster* (the ``crowd`` column), which is
searched only for links to nodes outside it. That is linear in the cluster's size. When exact link counts are needed,
a cluster keeps only the nodes that are so close to its consensus set that any two of them must link.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from heatledger.llm.arrays import (
    distinct,
    find,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from heatledger.llm.rows import (
    temp_column_names,
    restore_columns,
    row_key,
    stash_columns,
)
from heatledger.llm.shards import (
    SHARD_BYTES,
    Shards,
    assign_buckets,
    pack,
    pack_schema,
    apply_per_recipient,
    unpack,
)
from heatledger.llm.words import Words, hash_ngrams, iter_text_batches
from heatledger.operators.components import connected_components
from heatledger.operators.joins import join_lookup
from heatledger.sources.workspace import (
    materialize,
    materialize_lookup,
    new_folder,
    write_and_measure,
)

BLOCK_SHINGLES = 1 << 17

# Probing one index entry costs about as much as comparing this many shingles during verification.
_SHINGLES_PER_PROBE = 4
_MAX_REQUIRED_MATCHES = 32
_NODES_PER_HUB = 32
_NO_CLUSTER = -1

_COUNTS_SCHEMA = pack_schema(key="int", count="long")
_RECORDS_SCHEMA = (
    "node long, copies long, size long, matches long, probe_length long, index_length long, "
    "family long, signature binary, n_shared long, shared array<long>"
)
_LINKS_SCHEMA = "a long, b long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two documents link if the Jaccard similarity of their shingle sets is at least the threshold.

    Attributes:
        shingle_words: The number of words per shingle. A shorter text is one shingle. A-Z are lower-cased first.
        threshold: The minimum similarity, in (0, 1]. It is compared exactly, as a fraction.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                return hash_ngrams(hashes[start:end], max(end - start, 1))
            return shingles[start : end - self.shingle_words + 1]

        return [
            distinct(get_shingles(start, end).view(np.int64))
            for start, end in zip(words.offsets, words.offsets[1:])
        ]


def group_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link all similar documents and group them into connected components.

    A text without words has no links. The input is not deduplicated or filtered: duplicate rows link with each other,
    and a row with a null id is treated like any other. Extra columns are ignored. ``shard_bytes`` and
    ``block_shingles`` control task size and do not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group, null if
        all are null) and ``n_links`` (the number of other rows it links with directly, including exact duplicates).
    """
    members = _assign_groups(
        docs,
        similarity,
        shard_bytes,
        partial(_find_all_links, similarity, block_shingles),
    )
    return members.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each group of :func:`group_similar_documents`, preserving all columns.

    Null ids sort last, and ties are broken by hash. Texts without words are all kept, except that rows with the
    same id and text are deduplicated.
    """
    members = _assign_groups(
        docs,
        similarity,
        shard_bytes,
        partial(_find_spanning_links, similarity, block_shingles),
    )
    canonical_keys = members.filter("row_key = first.row_key").select("row_key")
    canonical_docs = stash_columns(docs, row_key=row_key()).join(
        canonical_keys, "row_key", "left_semi"
    )
    tiebreaker = xxhash64(struct(*temp_column_names(docs)).cast("string"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    return restore_columns(
        canonical_docs.withColumn("turn", row_number).filter("turn = 1"), docs
    )


def _assign_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    shard_bytes: int,
    find_links: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Return every row with its group's canonical row (``first``) and the number of links found for it.

    ``find_links`` takes the records and their total shared shingle count, and returns rows like :func:`_link_tile`.
    """
    shards = Shards.of(docs, shard_bytes)
    summaries = shards.docs.select(
        "doc_id", "shard", row_key(), _summarise_text(similarity).alias("summary")
    )
    members = materialize(
        summaries.select("doc_id", "shard", "row_key", "summary.*"), "members"
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    nodes = materialize(
        members.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            min_by("shard", xxhash64("shard", "digest")).alias("recipient"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    records, metrics = write_and_measure(
        _build_records(shards, nodes, similarity),
        new_folder(docs.sparkSession, "records"),
        shingles=F.sum("n_shared"),
    )
    representatives, equivalents = _collapse_equivalent_records(records, similarity)
    links = find_links(representatives, metrics["shingles"] or 0)
    groups = _compute_node_groups(
        nodes, _expand_equivalent_records(materialize(links, "links"), equivalents)
    )
    return members.join(groups, "digest", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("first", sort_key).alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_all_links(
    similarity: SimilarityConfig, block_shingles: int, records: DataFrame, shingles: int
) -> DataFrame:
    """Return links that span every group, with the exact link count of each node."""
    cliques = _find_cliques(
        similarity, records, _cluster_by_hubs(similarity, block_shingles, records)
    )
    totals = materialize(
        cliques.groupBy("crowd").agg(
            F.min("node").alias("b"), F.sum("copies").alias("n")
        ),
        "totals",
    )
    clique_links = cliques.join(totals, "crowd").selectExpr(
        "node AS a", "b", "n - copies AS links"
    )
    return _find_cross_cluster_links(
        similarity, block_shingles, records, cliques, shingles
    ).union(clique_links)


def _find_spanning_links(
    similarity: SimilarityConfig, block_shingles: int, records: DataFrame, shingles: int
) -> DataFrame:
    """Return links that span every group. The counts only indicate whether a node has any links."""
    clusters = _cluster_by_hubs(similarity, block_shingles, records)
    cluster_links = clusters.selectExpr("node AS a", "crowd AS b", "1L AS links")
    return _find_cross_cluster_links(
        similarity, block_shingles, records, clusters, shingles
    ).union(cluster_links)


def _cluster_by_hubs(
    similarity: SimilarityConfig, block_shingles: int, records: DataFrame
) -> DataFrame:
    """Map each hub-connected ``node`` to its cluster id (``crowd``), which is the id of one of the cluster's nodes."""
    components = connected_components(
        _find_hub_links(similarity, block_shingles, records)
    )
    return materialize(components.toDF("node", "crowd"), "crowds")


def _find_cliques(
    similarity: SimilarityConfig, records: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return ``node``, ``crowd`` and ``copies`` for the cluster members that are guaranteed to link pairwise.

    A cluster's *core* is the set of shingles found in a majority of its nodes, so it is less than twice their mean
    size. Two nodes that have ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``. Each node is checked
    independently against its half of that bound.
    """
    members = records.join(clusters, "node")
    sizes = materialize(
        clusters.groupBy("crowd").agg(count("*").alias("nodes")), "crowd-sizes"
    )
    frequencies = (
        members.select("crowd", explode("shared").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    majority_shingles = frequencies.join(sizes, "crowd").filter("2 * count > nodes")
    cores = materialize(
        majority_shingles.groupBy("crowd").agg(collect_list("shingle").alias("core")),
        "cores",
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap = 2 * F.size(array_intersect("shared", "core")).cast("long") - F.size(
        "core"
    )
    cliques = members.join(cores, "crowd").filter(
        min_overlap * (numerator + denominator) >= 2 * col("size") * numerator
    )
    return materialize(cliques.select("node", "crowd", "copies"), "cliques")


def _find_hub_links(
    similarity: SimilarityConfig, block_shingles: int, records: DataFrame
) -> DataFrame:
    """Return verified links that connect most of a large group, using two comparisons per node.

    When many nodes have the same minimum or maximum shingle hash, the one with the lowest fraction of unshared
    shingles is their hub. An edit rarely changes both hashes, so the hubs of one group have many nodes in common.
    """
    keyed = records.withColumn(
        "extreme", explode(array(array_min("shared"), array_max("shared")))
    )
    hub_node = F.max(struct(col("n_shared") / col("size"), "node")).node
    is_large = (count("*") >= _NODES_PER_HUB) & (F.sum("n_shared") > block_shingles)
    hub_ids = (
        keyed.groupBy("extreme")
        .agg(hub_node.alias("node"), is_large.alias("large"))
        .filter("large")
    )
    hubs = records.join(materialize(hub_ids, "central"), "node")
    hubs = hubs.select("extreme", struct("node", "size", "shared").alias("hub"))

    numerator, denominator = similarity.ratio.as_integer_ratio()
    overlap = F.size(array_intersect("shared", "hub.shared")).cast("long")
    is_similar = (
        overlap * (numerator + denominator)
        >= (col("size") + col("hub.size")) * numerator
    )
    links = (
        keyed.join(materialize(hubs, "hubs"), "extreme")
        .filter(is_similar)
        .selectExpr("node AS a", "hub.node AS b")
    )
    return materialize(links.filter("a != b"), "spokes")


def _find_cross_cluster_links(
    similarity: SimilarityConfig,
    block_shingles: int,
    records: DataFrame,
    clusters: DataFrame,
    shingles: int,
) -> DataFrame:
    """Run the tiled join to find all links except those within a cluster."""
    clustered = records.join(clusters.select("node", "crowd"), "node", "left").fillna(
        _NO_CLUSTER, ["crowd"]
    )
    # Put near misses in separate blocks. If mixed into a cluster's blocks, the whole cluster would probe each one.
    clustered = clustered.withColumn("family", xxhash64("family", "crowd"))
    tiles = _build_tiles(clustered, shingles, similarity, block_shingles)
    return tiles.groupBy("block", "lane").applyInArrow(
        lambda tile: _link_tile(similarity.ratio, tile), _LINKS_SCHEMA
    )


def _collapse_equivalent_records(
    records: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Collapse records with the same size and shared shingles, such as templated pages, into one representative.

    Equivalent records differ only in unshared shingles, so they link with the same nodes, and either all or none of
    them link with each other.

    Returns:
        The remaining records, and a mapping from each equivalent node to its representative (``stand_in``) and its
        link count within the equivalence class (``twin_links``).
    """
    classes = records.groupBy("signature").agg(
        F.min("node").alias("stand_in"),
        F.sum("copies").alias("all_copies"),
        count("*").alias("twins"),
    )
    classes = materialize_lookup(classes.filter("twins > 1").drop("twins"), "twins")
    joined = join_lookup(records, classes, on="signature", by=["node"], how="left")
    remaining = joined.filter("node = coalesce(stand_in, node)").withColumn(
        "copies", coalesce("all_copies", "copies")
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    is_similar = (
        col("n_shared") * denominator >= (2 * col("size") - col("n_shared")) * numerator
    )
    intra_class_links = when(is_similar, col("all_copies") - col("copies")).otherwise(0)
    equivalents = joined.dropna(subset="stand_in").select(
        "node", "stand_in", intra_class_links.alias("twin_links")
    )
    return remaining.drop(*classes.columns), equivalents


def _expand_equivalent_records(links: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Add a row for each equivalent node with links, connecting it to its representative with its uncounted links."""
    totals = materialize(
        links.groupBy(col("a").alias("stand_in")).agg(F.sum("links").alias("links")),
        "totals",
    )
    linked = (
        equivalents.join(totals, "stand_in", "left")
        .fillna(0, ["links"])
        .filter("twin_links + links > 0")
    )
    expanded = linked.selectExpr(
        "node AS a",
        "stand_in AS b",
        "twin_links + if(node = stand_in, 0, links) AS links",
    )
    return links.union(materialize(expanded, "twin-links"))


def _compute_node_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the group's canonical row (``first``) for every ``digest`` with a link or a duplicate.

    Both lookups are materialised because Spark splits a skewed join only if neither side is aggregated on the join key.
    """
    components = connected_components(links.filter("a != b").select("a", "b"))
    totals = links.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = materialize(
        nodes.join(components.join(totals, "node"), "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(leader, node) AS leader",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0"),
        "linked",
    )
    canonical_rows = materialize(
        linked.groupBy("leader").agg(F.min("first").alias("first")), "firsts"
    )
    return linked.drop("first").join(canonical_rows, "leader").drop("leader")


def _summarise_text(similarity: SimilarityConfig) -> Column:
    @arrow_udf("n_shingles long, digest binary")
    def summarise(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for batch in iter_text_batches(texts)
            for shingles in similarity.shingle_sets(batch)
        )
        rows = [
            (len(shingles), xxhash.xxh3_128_digest(shingles))
            for shingles in shingle_sets
        ]
        return pa.array(
            rows, pa.struct({"n_shingles": pa.int64(), "digest": pa.binary()})
        )

    return summarise("text")


def _build_records(
    shards: Shards, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that may have a match, with their prefix lengths and shared shingles by ascending frequency."""
    assignments = nodes.select("recipient", "digest", "node", "copies")
    shard_counts = shards.apply_with(
        assignments,
        partial(_count_shingles, similarity, shards.buckets),
        _COUNTS_SCHEMA,
    )
    global_counts = apply_per_recipient(
        shard_counts, _aggregate_shared_counts, _COUNTS_SCHEMA
    )
    nodes_and_counts = assignments.unionByName(global_counts, allowMissingColumns=True)
    return shards.apply_with(
        nodes_and_counts,
        partial(_order_shingles, similarity, shards.buckets),
        _RECORDS_SCHEMA,
    )


def _get_shingle_sets(
    similarity: SimilarityConfig, docs: pa.Table, nodes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of the nodes assigned to a shard, and their offsets."""
    by_digest = {
        xxhash.xxh3_128_digest(shingles): shingles
        for shingles in similarity.shingle_sets(docs["text"])
    }
    sets = [by_digest[digest] for digest in nodes["digest"].to_pylist()]
    return np.concatenate([np.empty(0, np.int64), *sets]), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _counter_keys(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Build counter keys from each shingle's bucket and lower 32 hash bits, which halves the largest shuffle.

    A few shingles in ten thousand collide and have their frequency overestimated. No links are lost, since any
    shingle order is valid as long as all documents use the same one.
    """
    return (buckets.astype(np.int64) << 32) | (keys.astype(np.int64) & 0xFFFFFFFF)


def _count_shingles(
    similarity: SimilarityConfig,
    buckets: int,
    shard: int,
    docs: pa.Table,
    nodes: pa.Table,
) -> pa.Table:
    shingles, _ = _get_shingle_sets(similarity, docs, nodes)
    counter_keys, counts = np.unique(
        _counter_keys(assign_buckets(shingles, buckets), shingles), return_counts=True
    )
    return pack(
        shard,
        (counter_keys >> 32).astype(np.int32),
        key=counter_keys.astype(np.int32),
        count=counts,
    )


def _aggregate_shared_counts(bucket: int, packs: pa.Table) -> pa.Table:
    """Sum the per-shard counts and send each shard the totals for its shingles that occur in more than one node."""
    shards, keys, counts = unpack(packs, "key", "count")
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    totals = np.add.reduceat(counts[order], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    shared_indices = order[totals > 1]
    return pack(
        bucket,
        shards[shared_indices],
        key=keys[shared_indices],
        count=totals[totals > 1],
    )


def required_matches(other_node_counts: np.ndarray, shortest: int, size: int) -> int:
    """Choose how many prefix shingles a candidate must share; each one beyond the first extends the prefix by one.

    A longer prefix hits more index entries. But if each candidate needs ``k`` hits, at most ``1/k`` of the entries
    become candidates, and verifying a candidate costs ``size`` shingle comparisons.

    Args:
        other_node_counts: The number of other nodes containing each shared shingle, in ascending order.
        shortest: The number of shared shingles in the unextended prefix.
        size: The node's total number of shingles.
    """
    entries = np.cumsum(other_node_counts[: shortest + _MAX_REQUIRED_MATCHES - 1])[
        shortest - 1 :
    ]
    candidates = entries / np.arange(1, len(entries) + 1)
    return int(np.argmin(entries * _SHINGLES_PER_PROBE + candidates * size)) + 1


def _order_shingles(
    similarity: SimilarityConfig,
    buckets: int,
    shard: int,
    docs: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    nodes = rows.filter(pc.field("node").is_valid())
    shingles, offsets = _get_shingle_sets(similarity, docs, nodes)
    senders, keys, counts = unpack(
        rows.filter(pc.field("node").is_null()), "key", "count"
    )
    count_indices = pc.index_in(
        _counter_keys(assign_buckets(shingles, buckets), shingles),
        pa.array(_counter_keys(senders, keys)),
    )
    frequencies = np.append(counts, 1)[count_indices.fill_null(-1).to_numpy()]

    # At threshold t, a match shares at least a fraction t of a node's shingles, or 2t / (1 + t) if it is no smaller.
    numerator, denominator = similarity.ratio.as_integer_ratio()
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    probe_slack = n_shared + (-sizes * numerator // denominator)
    index_slack = n_shared + (-sizes * 2 * numerator // (numerator + denominator))

    eligible_rows = np.flatnonzero(probe_slack >= 0)
    shared = []
    matches = np.empty(len(eligible_rows), dtype=np.int64)
    for i, row in enumerate(eligible_rows):
        order = (
            offsets[row]
            + np.argsort(frequencies[offsets[row] : offsets[row + 1]], kind="stable")[
                -n_shared[row] :
            ]
        )
        shared.append(shingles[order])
        matches[i] = required_matches(
            frequencies[order] - 1, probe_slack[row] + 1, sizes[row]
        )
    return pa.table(
        {
            "node": nodes["node"].take(eligible_rows),
            "copies": nodes["copies"].take(eligible_rows),
            "size": sizes[eligible_rows],
            "matches": matches,
            "probe_length": probe_slack[eligible_rows] + matches,
            "index_length": np.where(
                index_slack[eligible_rows] < 0, 0, index_slack[eligible_rows] + matches
            ),
            "family": pa.array(
                [node_shingles.min() for node_shingles in shared], pa.int64()
            ),
            "signature": pa.array(
                map(xxhash.xxh3_128_digest, shared, sizes[eligible_rows].tolist()),
                pa.binary(),
            ),
            "n_shared": n_shared[eligible_rows],
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _split_evenly_by_key(
    rows: DataFrame, key: str, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each key to split its nodes evenly. Return the rows with their salt (``share``) and ``shares`` per key."""
    n_splits = ceil(F.sum("n_shared") / block_shingles).alias("shares")
    split_counts = materialize(rows.groupBy(key).agg(n_splits), "shares")
    return (
        rows.join(split_counts, key).withColumn(
            "share", pmod(xxhash64("node", key), "shares")
        ),
        split_counts,
    )


def _probe_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join probes to index entries on shingle, without scanning the entries of a probe's own cluster."""
    shingle_clusters = index.select("shingle", "held_by").distinct()
    cross_cluster = (
        probes.filter(col("crowd") != _NO_CLUSTER)
        .join(shingle_clusters, "shingle")
        .filter("crowd != held_by")
    )
    unclustered = probes.filter(col("crowd") == _NO_CLUSTER)
    return unclustered.join(index, "shingle").unionByName(
        cross_cluster.join(index, ["shingle", "held_by"])
    )


def _build_tiles(
    records: DataFrame, shingles: int, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Assign records to tiles keyed by ``block`` and ``lane``, on either the index (``resident``) or probe side.

    In each pair, the node with the greater ``(size, node)`` probes for the other.
    """
    n_blocks = max(math.ceil(shingles / block_shingles), 1)
    rank = struct("size", "node")
    indexed = records.filter("index_length > 0").withColumn(
        "prefix", F.slice("shared", 1, "index_length")
    )
    index_side, _ = _split_evenly_by_key(indexed, "family", block_shingles)
    index_side = index_side.withColumn(
        "block", pmod(xxhash64("family", "share"), lit(n_blocks))
    )
    index = (
        index_side.withColumn("shingle", explode("prefix"))
        .groupBy("shingle", "block", col("crowd").alias("held_by"))
        .agg(
            F.min(rank).alias("least"),
            F.max("size").alias("largest"),
            F.min("matches").alias("fewest"),
        )
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    candidate_blocks = materialize(
        _probe_index(
            records.withColumn(
                "shingle", explode(F.slice("shared", 1, "probe_length"))
            ),
            index,
        )
        .filter(
            (col("least") < rank)
            & (col("largest") * denominator >= col("size") * numerator)
        )
        .groupBy("node", "n_shared", "block")
        .agg((count("*") >= F.min(least("matches", "fewest"))).alias("enough"))
        .filter("enough"),
        "visits",
    )
    probe_side, lane_counts = _split_evenly_by_key(
        candidate_blocks, "block", block_shingles
    )
    assignments = (
        index_side.join(lane_counts.toDF("block", "lanes"), "block")
        .selectExpr(
            "node",
            "block",
            "explode(sequence(0L, lanes - 1)) AS lane",
            "true AS resident",
        )
        .unionByName(
            probe_side.selectExpr("node", "block", "share AS lane", "false AS resident")
        )
    )
    return assignments.join(records.drop("family"), "node")


class _BlockIndex:
    """An inverted index over the prefixes of a tile's index-side nodes, plus their shingles for verification."""

    def __init__(self, index_side: pa.Table) -> None:
        (
            self.nodes,
            self.copies,
            self.sizes,
            self.matches,
            self.n_shared,
            prefix_lengths,
        ) = (
            index_side[name].to_numpy()
            for name in (
                "node",
                "copies",
                "size",
                "matches",
                "n_shared",
                "index_length",
            )
        )
        self.crowds = index_side["crowd"].to_numpy()
        self.vocabulary, self.codes = np.unique(
            pc.list_flatten(index_side["shared"]).to_numpy(), return_inverse=True
        )
        self.starts = lengths_to_offsets(self.n_shared)[:-1]
        prefixes = self.codes[ranges(self.starts, prefix_lengths)]
        self.holders = np.repeat(np.arange(len(self.nodes)), prefix_lengths)[
            np.argsort(prefixes)
        ]
        self.n_holders = np.bincount(prefixes, minlength=len(self.vocabulary))
        self.holder_starts = lengths_to_offsets(self.n_holders)

    def prefix_matches(self, prefix: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles occur in each indexed node's prefix."""
        codes = self._known(prefix)
        postings = self.holders[
            ranges(self.holder_starts[codes], self.n_holders[codes])
        ]
        return np.bincount(postings, minlength=len(self.nodes))

    def overlaps(self, shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles occur in each of the indexed nodes at ``rows``."""
        in_probe = np.zeros(len(self.vocabulary), dtype=bool)
        in_probe[self._known(shingles)] = True
        lengths = self.n_shared[rows]
        return np.add.reduceat(
            in_probe[self.codes[ranges(self.starts[rows], lengths)]],
            lengths_to_offsets(lengths)[:-1],
        )

    def _known(self, shingles: np.ndarray) -> np.ndarray:
        codes = find(self.vocabulary, shingles)
        return codes[codes >= 0]


def _iter_verified_matches(
    threshold: Fraction, block: _BlockIndex, probes: pa.Table
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the node id, copy count and matching block rows of each probe that has candidates."""
    numerator, denominator = threshold.as_integer_ratio()
    fields = (
        probes[name].to_pylist()
        for name in ("node", "crowd", "copies", "size", "matches", "probe_length")
    )
    for node, cluster, copies, size, matches, probe_length, shared in zip(
        *fields, probes["shared"]
    ):
        shingles = shared.values.to_numpy()
        candidates = np.flatnonzero(
            (
                block.prefix_matches(shingles[:probe_length])
                >= np.minimum(block.matches, matches)
            )
            & ((block.sizes < size) | ((block.sizes == size) & (block.nodes < node)))
            & (block.sizes * denominator >= size * numerator)
            & ((block.crowds != cluster) | (cluster == _NO_CLUSTER))
        )
        if len(candidates):
            overlaps = block.overlaps(shingles, candidates)
            union_sizes = size + block.sizes[candidates] - overlaps
            yield node, copies, candidates[
                overlaps * denominator >= union_sizes * numerator
            ]


def _link_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the tile's links as rows ``(a, b, 0)``, and link counts as rows ``(a, a, links)``."""
    block = _BlockIndex(tile.filter(pc.field("resident")))
    roots = np.arange(len(block.nodes))
    link_counts = np.zeros(len(block.nodes), dtype=np.int64)
    rows = []
    for node, copies, matched in _iter_verified_matches(
        threshold, block, tile.filter(~pc.field("resident"))
    ):
        if not len(matched):
            continue
        link_counts[matched] += copies
        matched_roots = distinct(roots[matched])
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
        rows += [
            (node, node, block.copies[matched].sum()),
            *((node, root, 0) for root in block.nodes[matched_roots]),
        ]
    rows += [
        (node, node, n_links)
        for node, n_links in zip(block.nodes, link_counts)
        if n_links
    ]
    return pa.table(
        dict(zip(("a", "b", "links"), np.array(rows, dtype=np.int64).reshape(-1, 3).T))
    )

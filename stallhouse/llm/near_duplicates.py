"""Cluster near-duplicate documents with locality-sensitive hashing (LSH) on DartMinHash signatures.

Documents that match on a whole band share a bucket, and an exact comparison decides whether they
are linked. Buckets are never expanded into all pairs. A bucket of near duplicates is resolved by
comparing one pivot with the other members, and one that only shares boilerplate is pruned by an
upper bound on similarity. Documents whose buckets still span several clusters are regrouped by
their rarest shingles, and pivots are sampled until each group is resolved. These optimizations are
exact: they preserve every link that an all-pairs comparison within each bucket would find.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.llm import dart_minhash
from stallhouse.llm.batches import to_list_array, mix_hash, iter_chunks
from stallhouse.llm.tables import prepare_corpus, join_by_size, stored, sanitize_text
from stallhouse.operators.components import connected_components
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.session import scratch_folder
from stallhouse.storage.files import TemporaryFolder

# Target pivots per bucket in the second round, and the growth factor for each later round.
_PIVOTS = 16
_PIVOT_GROWTH = 4


def _compute_lsh_buckets(
    texts: DataFrame, shingle_size: int, num_bands: int, band_size: int
) -> DataFrame:
    """Compute each text's SHA-256 `digest` and LSH `buckets` (one hash per signature band)."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles = dart_minhash.weighted_shingles(chunk["text"], shingle_size)
            signatures = dart_minhash.compute_signatures(
                *shingles, num_bands * band_size
            )
            position_hashes = mix_hash(signatures, np.arange(num_bands * band_size))
            buckets = position_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64)
            digests = [
                hashlib.sha256(text.as_buffer()).digest() for text in chunk["text"]
            ]
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    pa.array(digests),
                    to_list_array(buckets, np.full(len(chunk), num_bands)),
                ],
                ["doc_id", "digest", "buckets"],
            )

    return texts.mapInArrow(
        compute_sketches, "doc_id bigint, digest binary, buckets array<bigint>"
    )


def _hash_weight_units(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Hash each unit of shingle weight, so that Jaccard over the hashes equals weighted Jaccard."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles = dart_minhash.weighted_shingles(chunk["text"], shingle_size)
            row_idx, hashes, _ = dart_minhash.split_into_regions(*shingles)
            units = to_list_array(hashes.view(np.int64), np.bincount(row_idx))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "units": units})

    return texts.mapInArrow(hash_partition, "doc_id bigint, units array<bigint>")


def _profile_candidates(units: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each candidate's total `weight` and the `private` weight no other candidate shares.

    `company` is the total size of the candidate's buckets, and is highest at a cluster's centre.
    """
    unique_units = (
        units.select("doc_id", F.explode("units").alias("unit"))
        .groupBy("unit")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .selectExpr("doc_id", "1 AS private")
    )
    weights = units.selectExpr("doc_id", "size(units) AS weight")
    bucket_sizes = members.selectExpr("doc_id", "count AS company")
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("weight", "private", "company")
    ]
    return (
        union_all([weights, unique_units, bucket_sizes])
        .groupBy("doc_id")
        .agg(*sum_exprs)
    )


def _prune_by_similarity_bound(
    members: DataFrame, bucket_stats: DataFrame, threshold: float
) -> DataFrame:
    """Join members to their bucket statistics, dropping those that cannot reach the threshold.

    The intersection is at most the member's shared weight. Any other member adds to the union at
    least its own private weight, and at least its weight in excess of that intersection.
    """
    shared_weight = F.col("weight") - F.col("private")
    min_union = F.col("weight") + F.greatest(
        "least_private", F.col("least_weight") - shared_weight
    )
    return lookup_join(members, bucket_stats, "bucket", how="inner").filter(
        shared_weight / min_union >= threshold
    )


def _verify_pairs(
    pairs: DataFrame, units: DataFrame, threshold: float, scratch: TemporaryFolder
) -> DataFrame:
    """Return the (`pivot`, `doc_id`) pairs whose exact similarity meets the threshold, as edges."""
    pair_ids = pairs.selectExpr(
        "least(pivot, doc_id) AS a", "greatest(pivot, doc_id) AS b"
    )
    pairs = pair_ids = stored(pair_ids.distinct(), scratch)
    for id_col in ("a", "b"):
        doc_units = join_by_size(
            units.toDF(id_col, f"units_{id_col}"),
            pair_ids.select(id_col),
            id_col,
            "left_semi",
        )
        pairs = lookup_join(pairs, doc_units, id_col, how="inner")
    overlap = F.size(F.array_intersect("units_a", "units_b"))
    similarity = overlap / (F.size("units_a") + F.size("units_b") - overlap)
    return stored(pairs.filter(similarity >= threshold).select("a", "b"), scratch)


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    labelled = lookup_join(df, components.withColumnRenamed("node", node_col), node_col)
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return members of buckets that span multiple components, pruned by the similarity bound.

    `largest` is the bucket's largest component, and `others` counts the members outside it.
    """
    members = members.select("doc_id", "bucket", "weight", "private")
    members = _with_component(members, components, "doc_id")
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("size"),
            *(F.min(c).alias(c) for c in ("weight", "private")),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            (F.sum("size") - F.max("size")).alias("others"),
            F.min("weight").alias("least_weight"),
            F.min("private").alias("least_private"),
        )
    )
    return _prune_by_similarity_bound(
        members, bucket_stats.filter("others > 0"), threshold
    )


def _bucket_by_rare_units(units: DataFrame, threshold: float) -> DataFrame:
    """Assign each document to one bucket for each of its rarest units (prefix filtering).

    With units sorted rarest first, the first unit that two similar documents share is early in both
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). In that unit's
    bucket, all preceding units count as `private`.
    """
    exploded = units.selectExpr(
        "doc_id", "size(units) AS weight", "explode(units) AS bucket"
    )
    shared_units = exploded.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    return (
        lookup_join(exploded, shared_units, "bucket", how="inner")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(F.col("remaining") / F.col("weight") >= threshold)
        .selectExpr("doc_id", "bucket", "weight", "weight - remaining AS private")
    )


def _generate_pivot_pairs(
    members: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Pair pivots with bucket members from other components that could reach the threshold."""
    renamed_pivots = pivots.selectExpr(
        "bucket",
        "doc_id AS pivot",
        "component AS own",
        "weight AS size",
        "private AS apart",
    )
    max_overlap = F.expr("least(weight - private, size - apart)")
    return lookup_join(members, renamed_pivots, "bucket", how="inner").filter(
        F.expr("component != own")
        & (max_overlap / (F.expr("weight + size") - max_overlap) >= threshold)
    )


def find_similarity_components(
    members: DataFrame, units: DataFrame, threshold: float, scratch: TemporaryFolder
) -> DataFrame:
    """Find the connected components of the graph linking similar documents within each bucket.

    Each row of `members` has a `doc_id`, a `bucket` and that bucket's member `count`.
    """
    profiles = stored(_profile_candidates(units, members), scratch)
    members = join_by_size(members, profiles, "doc_id", "inner")
    bucket_stats = members.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot"),
        F.min("weight").alias("least_weight"),
        F.min("private").alias("least_private"),
    )
    members = stored(
        _prune_by_similarity_bound(members, bucket_stats, threshold).filter(
            "doc_id != pivot"
        ),
        scratch,
    )
    edges = _verify_pairs(members, units, threshold, scratch)
    components = connected_components(edges, scratch)

    unresolved_ids = (
        _get_unresolved_members(members, components, threshold)
        .select("doc_id")
        .distinct()
    )
    units = stored(
        join_by_size(units, stored(unresolved_ids, scratch), "doc_id", "left_semi"),
        scratch,
    )
    members = stored(_bucket_by_rare_units(units, threshold), scratch)
    num_pivots = _PIVOTS
    while not members.isEmpty():
        members = stored(
            _get_unresolved_members(members, components, threshold), scratch
        )
        is_sampled = (
            f"pmod(xxhash64(doc_id, {num_pivots}), ceil(others / {num_pivots})) = 0"
        )
        is_pivot = F.expr(f"component != largest AND {is_sampled}")
        if not (pivots := members.filter(is_pivot)).isEmpty():
            new_edges = _verify_pairs(
                _generate_pivot_pairs(members, pivots, threshold),
                units,
                threshold,
                scratch,
            )
            if not new_edges.isEmpty():
                edges = edges.union(new_edges)
                components = connected_components(edges, scratch)
        members = members.filter(~is_pivot & (F.col("others") > num_pivots))
        num_pivots *= _PIVOT_GROWTH
    return components


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    num_bands: int = 28,
    band_size: int = 5,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns `doc_id`, `class_id` (the cluster's lowest id) and `is_kept` (whether the two are equal).

    Two documents are linked if the Jaccard similarity of their `dart_minhash.weighted_shingles` is
    at least `threshold`; clusters are the connected components. With the default bands, the false
    negative rate is 1 in 67,000 for a pair at similarity 0.8, and 1 in 70 billion at 0.9.

    Words are split on ASCII whitespace. A text with fewer than `shingle_size` words only matches
    the same words, so null, empty and blank texts form one cluster. Texts are never truncated. Null
    ids, duplicate ids and other columns are handled as in `tables.prepare_corpus`. Empty input
    produces empty output.
    """
    texts = prepare_corpus(documents).withColumn("text", sanitize_text("text"))
    with scratch_folder(documents.sparkSession) as scratch:
        sketches = stored(
            _compute_lsh_buckets(texts, shingle_size, num_bands, band_size), scratch
        )
        canonical_ids = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original")
        )
        sketches = stored(
            lookup_join(sketches, canonical_ids, "digest").drop("digest"), scratch
        )

        deduplicated = sketches.filter("doc_id = original")
        members = deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
        shared_buckets = members.groupBy("bucket").count().filter("count > 1")
        members = stored(
            lookup_join(members, shared_buckets, "bucket", how="inner"), scratch
        )
        candidates = stored(members.select("doc_id").distinct(), scratch)
        units = _hash_weight_units(
            join_by_size(texts, candidates, "doc_id", "left_semi"), shingle_size
        )
        components = find_similarity_components(
            members, stored(units, scratch), threshold, scratch
        )

        min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
        relabelled = lookup_join(components, min_ids, "component").selectExpr(
            "node", "lowest AS component"
        )
        clusters = _with_component(
            sketches.select("doc_id", "original"), relabelled, "original"
        )
        return stored(
            clusters.selectExpr(
                "doc_id", "component AS class_id", "doc_id = component AS is_kept"
            )
        )

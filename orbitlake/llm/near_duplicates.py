"""Cluster near-duplicate documents using BagMinHash over bags of word shingles.

Two documents share an edge if the weighted Jaccard similarity of their bags meets a threshold, and
a cluster (`class_id`) is a connected component. Every edge is verified against the full bags. LSH
buckets are never capped or expanded into all pairs:

1. Collapse exact duplicates into the document with the smallest id.
2. Split signatures into bands. Documents that match on a band share a bucket.
3. Verify each document only against its buckets' leaders (smallest ids). This resolves nearly all
   buckets.
4. In buckets that still span several clusters, apply an exact prefix filter to drop documents that
   only share boilerplate, and group the rest into candidate families.
5. Compare documents outside a family's largest cluster with all family members, in tiles of
   bounded size. Each tile returns a spanning forest rather than all matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline_outer,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from orbitlake.llm import arrays
from orbitlake.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from orbitlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from orbitlake.llm.skew import with_group_aggregates
from orbitlake.llm.texts import (
    select_id_and_text,
    iter_chunk_slices,
    make_text_udf,
    sanitize_text,
)
from orbitlake.sources.scratch import materialise


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH and partitioning settings for near-duplicate detection.

    With 32 bands of 5 slots, a pair with similarity 0.8 shares no bucket with probability of about
    3e-6. Lists of up to `max_broadcast_ids` ids are broadcast to avoid shuffling the texts. Each
    side of a tile holds about `tile_documents` documents or `tile_shingles` shingles, whichever
    limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 5
    tile_documents: int = 512
    tile_shingles: int = 400_000
    max_broadcast_ids: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def cluster_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    Words are split on ASCII whitespace and compared without normalisation. A text with too few
    words becomes one shingle, so null, empty and blank texts form one cluster. Long texts are not
    truncated, and the threshold is inclusive. Rows with the same id count as one document,
    represented by the text with the smallest digest. Rows with a null id get a null `class_id` and
    match nothing. Other columns are ignored, and empty input returns no rows.
    """
    valid_docs = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    sketches = materialise(_compute_sketches(valid_docs, settings))
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
    )
    buckets = materialise(_candidate_buckets(distinct_sketches))
    candidates = sketches.select("doc_id", "digest").join(buckets, "doc_id", "semi")
    texts = materialise(_fetch_texts(valid_docs, materialise(candidates), settings))

    components = connected_components(_edges_to_leaders(buckets, texts, settings))
    unresolved = _with_class_id(texts, components).join(
        _unresolved_candidates(buckets, components), "doc_id", "semi"
    )
    family_edges = _edges_within_families(materialise(unresolved), settings)
    components = connected_components(components.union(family_edges))

    clustered_digests = _with_class_id(sketches.select("doc_id", "digest"), components)
    with_canonical_id = with_group_aggregates(
        clustered_digests, "digest", "doc_id", original=F.min("class_id")
    )
    clusters = with_canonical_id.selectExpr("doc_id", "original AS class_id")
    return (
        select_id_and_text(documents).select("doc_id").join(clusters, "doc_id", "left")
    )


def deduplicate_by_cluster(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows have that id, only one is kept. Rows with a null id are always kept.
    """
    id_counts = (
        cluster_near_duplicates(documents, settings)
        .groupBy("doc_id", "class_id")
        .count()
    )
    duplicate_ids = id_counts.filter(
        "doc_id IS NOT NULL AND (doc_id != class_id OR count > 1)"
    )
    duplicate_ids = _broadcast_if_small(
        materialise(duplicate_ids.select("doc_id", "class_id")), settings
    )
    rows = documents.select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    deduplicated = (
        rows.join(duplicate_ids.filter("doc_id = class_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_by("row", struct("digest", to_json("row"))).alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _compute_sketches(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the text digest and LSH band keys for each document id."""

    def hash_bands(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, settings.shingle_words)
        keys = compute_band_keys(
            compute_signatures(bags, settings.bands * settings.slots_per_band),
            settings.bands,
        )
        return arrays.to_list_array(
            keys.ravel(), np.arange(len(texts) + 1) * settings.bands
        )

    band_keys = make_text_udf(hash_bands, "array<long>")("text")
    sketch = struct(_text_digest().alias("digest"), band_keys.alias("bands"))
    return (
        documents.select("doc_id", sketch.alias("sketch"))
        .groupBy("doc_id")
        .agg(F.min("sketch").alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's leader and size."""
    members = sketches.select("doc_id", explode("bands").alias("bucket"))
    return with_group_aggregates(
        members,
        "bucket",
        "doc_id",
        having="size > 1",
        leader=F.min("doc_id"),
        size=count("*"),
    )


def _broadcast_if_small(ids: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    return broadcast(ids) if ids.count() <= settings.max_broadcast_ids else ids


def _fetch_texts(
    documents: DataFrame, lookup_keys: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one text for each (id, digest) pair in `lookup_keys`."""
    lookup_keys = _broadcast_if_small(lookup_keys.toDF("wanted_id", "digest"), settings)
    join_condition = (col("doc_id") == col("wanted_id")) & (
        _text_digest() == col("digest")
    )
    return documents.join(lookup_keys, join_condition, "semi").dropDuplicates(
        ["doc_id"]
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _edges_to_leaders(
    buckets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def build_bags(column: pa.Array) -> Bags:
        encoded = column.dictionary_encode()
        return Bags.of(encoded.dictionary, settings.shingle_words).take(
            encoded.indices.to_numpy()
        )

    @arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(left, right)
        scores = [
            build_bags(left[chunk]).paired_similarity(build_bags(right[chunk]))
            for chunk in chunks
        ]
        return pa.array(np.concatenate(scores))

    return (
        buckets.filter("doc_id != leader")
        .select("doc_id", "leader")
        .distinct()
        .join(texts, "doc_id")
        .join(texts.toDF("leader", "leader_text"), "leader")
        .filter(similarity("text", "leader_text") >= settings.threshold)
        .select("doc_id", "leader")
    )


def _unresolved_candidates(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-leader ids from buckets whose non-leaders span multiple clusters."""
    non_leaders = buckets.filter("size > 2 AND doc_id != leader").select(
        "bucket", "doc_id"
    )
    spans_clusters = F.min("class_id") < F.max("class_id")
    clustered = _with_class_id(non_leaders, components)
    unresolved = with_group_aggregates(
        clustered, "bucket", "doc_id", having="mixed", mixed=spans_clusters
    )
    return unresolved.select("doc_id").distinct()


def _edges_within_families(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges that merge the same clusters as an all-pairs comparison would."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        cluster_ids = tile["class_id"].to_numpy()
        probe_rows = pc.indices_nonzero(pc.equal(tile["chunk"], tile["low"])).to_numpy()
        bags = Bags.of(tile["text"].combine_chunks(), settings.shingle_words)
        is_similar = bags.similarity_matrix(probe_rows) >= settings.threshold
        left, right = np.nonzero(
            is_similar & (cluster_ids[probe_rows, None] != cluster_ids)
        )
        return contract_to_stars(doc_ids[probe_rows[left]], doc_ids[right])

    chunked = _assign_chunks(_assign_candidate_families(documents, settings), settings)
    paired_chunk = explode(sequence(lit(0), col("partners") - 1))
    return (
        chunked.join(documents.select("doc_id", "text"), "doc_id")
        .withColumn("partner", paired_chunk)
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .groupBy("family", "low", "high")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )


def _assign_candidate_families(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return documents that may match across clusters, giving potential matches the same `family`.

    Uses a prefix filter. Shingles are ordered from rare to common, with those confined to one
    cluster first. Near duplicates overlap in at least `threshold` of each document's weight, so
    at least that much weight lies at or after their first shared shingle. Clusters that share a
    shingle within this prefix belong to the same family.
    """

    def build_bags(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, settings.shingle_words)
        entries = arrays.to_struct_array(
            shingle=bags.shingles.view(np.int64), weight=bags.weights
        )
        return arrays.to_struct_array(
            total=bags.totals(), entries=arrays.to_list_array(entries, bags.offsets)
        )

    bag_udf = make_text_udf(
        build_bags, "total long, entries array<struct<shingle: long, weight: long>>"
    )
    # Use `inline_outer`: with `inline`, Catalyst would recompute each bag to test it for emptiness.
    entries = documents.withColumn("bag", bag_udf("text")).select(
        "doc_id", "class_id", "bag.total", inline_outer("bag.entries")
    )
    cross_cluster_shingles = with_group_aggregates(
        entries,
        "shingle",
        "doc_id",
        having="relative < last_class",
        holders=count("*"),
        relative=F.min("class_id"),
        last_class=F.max("class_id"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("shingle")
    )
    prefix_matches = materialise(
        cross_cluster_shingles.withColumn(
            "rest", F.sum("weight").over(frequency_window)
        )
        .filter(col("rest") / col("total") >= settings.threshold)
        .select("doc_id", "class_id", "total", "relative")
        .distinct()
    )
    families = connected_components(prefix_matches.select("class_id", "relative")).toDF(
        "class_id", "family"
    )
    members = (
        prefix_matches.drop("relative").distinct().join(families, "class_id", "left")
    )
    return materialise(members.withColumn("family", coalesce("family", "class_id")))


def _assign_chunks(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Assign each family member a `chunk` and the number of chunks to compare with (`partners`).

    Chunks outside the family's largest cluster (by load) are numbered first and compared with all
    chunks. Chunks of the largest cluster do not need to be compared with each other.
    """
    load = greatest(
        col("total") / settings.tile_shingles, lit(1 / settings.tile_documents)
    )
    load_ppm = ceil(least(load, lit(1)) * 1e6)
    chunk_plans = (
        members.groupBy("family", "class_id")
        .agg(F.sum(load_ppm).alias("load"))
        .groupBy("family")
        .agg(
            max_by("class_id", struct("load", "class_id")).alias("main_class"),
            ceil(F.max("load") / 1e6).alias("inner"),
            ceil((F.sum("load") - F.max("load")) / 1e6).alias("outer"),
        )
        .filter("outer > 0")
    )
    in_main_cluster = col("class_id") == col("main_class")
    doc_hash = xxhash64("doc_id")
    n_main, n_other = col("inner"), col("outer")
    return members.join(materialise(chunk_plans), "family").select(
        "doc_id",
        "class_id",
        "family",
        when(in_main_cluster, n_other + pmod(doc_hash, n_main))
        .otherwise(pmod(doc_hash, n_other))
        .alias("chunk"),
        when(in_main_cluster, n_other).otherwise(n_other + n_main).alias("partners"),
    )

"""Near-duplicate clustering from shingle overlaps, counted per fragment and summed per pair.

Partitioning follows FS-Join (Rong et al., ICDE 2017). Candidate pairs are pruned without false
negatives by prefix and positional filters (Xiao et al., WWW 2008) and by a bitmap filter: the
Hamming distance of two parity bitmaps is a lower bound on the sets' symmetric difference. Pairs
already in the same component are skipped, so a large cluster costs about one pair per member.
"""

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from ludorec.functions.columns import named
from ludorec.llm.components import connected_components
from ludorec.llm.jaccard.sets import BITMAP_WORDS, Similarity, build_shingle_sets
from ludorec.operators.joins import join_dimension, measure_bytes, salted_join
from ludorec.runtime.scratch import checkpoint, checkpoint_to_parquet

# Rounds with one candidate per set continue while the maximum number of unresolved pairs per
# shingle exceeds FEW_PAIRS and is at most WORTHWHILE_SHARE of its value in the previous round.
FEW_PAIRS = 1_000_000
WORTHWHILE_SHARE = 0.75
# A shingle in more sets than this is a hot key, and its join is salted across several tasks.
HOT_HOLDERS = 1_000


class SimilarPairs(NamedTuple):
    """Matching pairs of distinct shingle sets, and the mapping from documents to those sets.

    ``pairs`` has ``doc_id``, ``other_id``, their ``overlap`` in shingles and their ``similarity``.
    ``members`` has one row per document: ``doc_id`` and the ``representative`` id of its set.
    """

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Return each matching pair of distinct shingle sets once, with the smaller id first.

    Documents with identical sets are represented by their minimum id, so exact duplicates add no
    pairs. Near duplicates all match each other; if only the clusters are needed,
    ``near_duplicate_groups`` is much cheaper. Edge cases are handled as in that function, and a row
    that cannot match anything is its own representative.
    """
    doc_sets, sets = _distinct_sets(docs, similarity)
    singleton_columns = {"component": col("node"), "main": lit(-1)}
    entries = checkpoint_to_parquet(_build_prefix_index(sets, similarity)).withColumns(
        singleton_columns
    )
    edges = _verify_overlaps(
        _remaining_pairs(entries, sets, similarity), sets, similarity
    )
    edges = checkpoint_to_parquet(edges)
    doc_ids = sets.select("node", "doc_id")
    for side in ("node", "other"):
        edges = join_dimension(edges, doc_ids.toDF(side, f"{side}_doc"), [side])
    pairs = edges.select(
        least("node_doc", "other_doc").alias("doc_id"),
        greatest("node_doc", "other_doc").alias("other_id"),
        "overlap",
        (col("overlap") / col("union")).alias("similarity"),
    )
    members = _join_labels(
        doc_sets, sets.select("fingerprint", "doc_id"), "representative"
    )
    return SimilarPairs(pairs, members.drop("n_shingles"))


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``doc_id``/``text`` row.

    The full text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum
    id in the connected component, and the similarity threshold is inclusive. Null or blank text has
    no shingles and never matches. Rows with a null id never match and get a null component.
    Repeated rows are treated as duplicates and are all returned. Other columns are ignored, and
    empty input gives an empty result.
    """
    doc_sets, sets = _distinct_sets(docs, similarity)
    members = _with_component(
        sets.select("fingerprint", "doc_id", "node"), _find_components(sets, similarity)
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("first"))
    labels = join_dimension(members, checkpoint(min_ids), ["component"])
    return _join_labels(
        doc_sets, checkpoint(labels.select("fingerprint", "first")), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Rows that share an id are deduplicated to one. Rows with a null id or no words are all kept.
    """
    duplicates = checkpoint(
        near_duplicate_groups(docs, similarity)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("component_id").alias("first"), F.count("*").alias("n_rows"))
        .filter((col("first") != col("doc_id")) | (col("n_rows") > 1))
    )
    unique_docs = join_dimension(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter(col("first") == col("doc_id")).select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = join_dimension(docs, repeated_ids, ["doc_id"], "left_semi")
        deduplicated = repeated_docs.groupBy("doc_id").agg(
            max_by(struct("*"), struct("text"))
        )
        unique_docs = unique_docs.unionByName(
            deduplicated.toDF("doc_id", "row").select("row.*")
        )
    return unique_docs.select(*map(named, docs.columns))


def _distinct_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document sets, and the distinct candidate sets with a unique ``node`` id."""
    doc_sets = build_shingle_sets(
        docs.select(col("doc_id").cast("long"), "text"), similarity
    )
    return doc_sets, checkpoint_to_parquet(
        doc_sets.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            first("bitmap").alias("bitmap"),
            first("segments").alias("segments"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _join_labels(doc_sets: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join labels to documents on fingerprint, using ``doc_id`` where the fingerprint is null."""
    is_candidate = col("fingerprint").isNotNull()
    docs = doc_sets.select("doc_id", col("size").alias("n_shingles"), "fingerprint")
    singletons = docs.filter(~is_candidate).withColumn(label_col, col("doc_id"))
    labeled = join_dimension(
        docs.filter(is_candidate),
        labels.toDF("fingerprint", label_col),
        ["fingerprint"],
    )
    return singletons.unionByName(labeled).drop("fingerprint")


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the connected components of the distinct sets.

    Each set is first compared with the most typical set that shares a prefix shingle, then with
    random ones while large clusters are still merging. A final round verifies all unresolved pairs.
    """
    entries = checkpoint_to_parquet(_build_prefix_index(sets, similarity))
    entries = entries.withColumn("component", col("node"))
    rank = col("typicality")
    components, max_pairs = None, math.inf
    for iteration in count():
        edges = _links(_leader_pairs(entries, rank, similarity), sets, similarity)
        components = connected_components(
            edges if components is None else components.union(edges)
        )
        prev_max_pairs, (entries, max_pairs) = max_pairs, _find_unresolved_entries(
            entries, components
        )
        if not max_pairs:
            return components
        if max_pairs <= FEW_PAIRS or max_pairs > WORTHWHILE_SHARE * prev_max_pairs:
            break
        rank = xxhash64(lit(iteration), "shingle", "node")
    edges = _links(_remaining_pairs(entries, sets, similarity), sets, similarity)
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _links(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    return checkpoint(_verify_overlaps(pairs, sets, similarity).select("node", "other"))


def _verify_overlaps(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``node``/``other`` pairs whose summed per-fragment overlaps meet the threshold."""
    pairs = checkpoint_to_parquet(pairs)
    pair_bytes = measure_bytes(pairs)

    def explode_segments(side: str) -> DataFrame:
        paired_sets = join_dimension(
            sets, pairs.select(side).toDF("node"), ["node"], "left_semi", pair_bytes
        )
        return paired_sets.select("node", "size", posexplode("segments"))

    node_segments = explode_segments("node").toDF("node", "size", "fragment", "segment")
    other_segments = explode_segments("other").toDF(
        "other", "other_size", "fragment", "other_segment"
    )
    partial_overlap = array_size(array_intersect("segment", "other_segment"))
    return (
        salted_join(pairs, other_segments, ["other"], hot_rows=HOT_HOLDERS)
        .join(node_segments, ["node", "fragment"])
        .groupBy("node", "other", (col("size") + col("other_size")).alias("sizes"))
        .agg(F.sum(partial_overlap).alias("overlap"))
        .withColumn("union", col("sizes") - col("overlap"))
        .filter(similarity.is_met(col("overlap"), col("union")))
    )


def _build_prefix_index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest it shares with a match.

    ``rest`` counts the set's shingles from this one on, rarest first, which bounds the overlap.
    """
    postings = sets.select(
        "node", "size", explode(flatten("segments")).alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        salted_join(postings, shared_shingles, ["shingle"])
        .select(
            "shingle",
            "node",
            "size",
            row_number().over(frequency_window).cast("long").alias("rest"),
            (F.sum(log("holders")).over(full_window) / col("size")).alias("typicality"),
        )
        .filter(similarity.is_met(col("rest"), col("size")))
    )


def _leader_pairs(
    entries: DataFrame, rank: Column, similarity: Similarity
) -> DataFrame:
    """Pair each set with the top-ranked leader of its shingles in another component, if any."""
    candidate = struct(rank.alias("rank"), "node", "size", "rest", "component")
    leaders = entries.groupBy("shingle").agg(F.max(candidate).alias("other"))
    return (
        salted_join(entries, leaders, ["shingle"], hot_rows=HOT_HOLDERS)
        .filter(col("component") != col("other.component"))
        .filter(_may_reach_threshold(least("rest", "other.rest"), similarity))
        .groupBy("node")
        .agg(F.max("other")["node"].alias("other"))
    )


def _find_unresolved_entries(
    entries: DataFrame, components: DataFrame
) -> tuple[DataFrame, float]:
    """Return entries whose shingle spans several components, and the maximum pairs per shingle.

    ``main`` is the component with the most sets containing the shingle.
    """
    labeled = _with_component(entries.drop("component", "main"), components)
    frequency = F.sum("count").cast("double")
    unresolved = checkpoint(
        labeled.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", "count").alias("main"),
            (frequency * (frequency - F.max("count"))).alias("n_pairs"),
        )
        .filter("n_pairs > 0")
    )
    max_pairs = unresolved.select(F.max("n_pairs")).first()[0] or 0
    return (
        checkpoint_to_parquet(
            join_dimension(labeled, unresolved.drop("n_pairs"), ["shingle"])
        ),
        max_pairs,
    )


def _remaining_pairs(
    entries: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all cross-component pairs that pass the filters, without self-joining ``main``."""
    entries = entries.join(sets.select("node", "bitmap"), "node")
    non_main_entries = entries.filter(col("component") != col("main")).select(
        "shingle", struct("node", "size", "rest", "bitmap", "component").alias("other")
    )
    hamming_distance = sum(
        bit_count(col("bitmap")[word].bitwiseXOR(col("other.bitmap")[word]))
        for word in range(BITMAP_WORDS)
    )
    overlap_bound = shiftright(col("size") + col("other.size") - hamming_distance, 1)
    component = col("component")
    return (
        salted_join(entries, non_main_entries, ["shingle"], hot_rows=HOT_HOLDERS)
        .filter((component == col("main")) | (component < col("other.component")))
        .filter(
            _may_reach_threshold(least("rest", "other.rest", overlap_bound), similarity)
        )
        .select("node", col("other.node").alias("other"))
        .distinct()
    )


def _may_reach_threshold(max_overlap: Column, similarity: Similarity) -> Column:
    return similarity.is_met(max_overlap, col("size") + col("other.size") - max_overlap)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_dimension(df, components, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))

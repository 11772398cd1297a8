"""Group near-duplicate documents into the connected components of a similarity graph.

Documents with identical shingle sets are deduplicated first. The rest are linked in three passes,
each of which skips pairs already in the same component:

1. each document's top two candidates from the LSH forest, which connects most of each component;
2. all remaining candidates;
3. an exact search of the oversized forest regions that still contain multiple components.

A group of a million near duplicates therefore costs about two comparisons per member, and no edge
is lost to a candidate limit. Every edge is verified against the full shingle sets.
"""

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.llm.near_duplicates.forest import LshForest
from cartpath.llm.near_duplicates.prefix_filter import find_candidate_pairs
from cartpath.llm.near_duplicates.shingles import (
    JaccardSimilarity,
    compute_minhash_signatures,
)
from cartpath.llm.support.documents import (
    doc_id_from_key,
    document_key,
    select_keyed_texts,
    semi_join_keys,
    anti_join_keys,
)
from cartpath.llm.support.rows import deduplicate_by_key
from cartpath.llm.support.tasks import (
    Columns,
    unique_column_name,
    with_computed_columns,
)
from cartpath.plans.components import find_connected_components
from cartpath.plans.scratch import materialize

_TOP_K_CANDIDATES = 2

# Sized so that a batch's shingles stay in the CPU cache across all MinHash permutations.
_BATCH_BYTES = 512 << 10


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept; null ids sort last. Words are split on ASCII whitespace, with A to Z lowercased. A text
    that is null or has no words matches nothing. Rows with the same id and text count as one
    document and get the same result. Other columns are ignored. Texts are never truncated for
    comparison, and empty input returns no rows.
    """
    return _assign_component_roots(docs, similarity, forest).select(
        doc_id_from_key(F.col("doc")).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(F.col("root")).alias("component_id"),
        (F.col("doc") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return one full row for each document that :func:`find_near_duplicate_groups` keeps.

    If a document appears in multiple rows, the row with the smallest hash is kept, regardless of
    row order. Only those documents are aggregated. The rest go through a plain join, which Spark
    can split to handle skew when one row is repeated millions of times.
    """
    key = unique_column_name(docs, "doc")
    is_kept = F.col("is_kept")
    duplicate_keys = materialize(
        _assign_component_roots(docs, similarity, forest)
        .groupBy(
            F.col("doc").alias(key), (F.col("doc") == F.col("root")).alias("is_kept")
        )
        .count()
        .where(~is_kept | (F.col("count") > 1))
    )
    keyed = docs.withColumn(key, document_key())
    deduplicated = deduplicate_by_key(
        semi_join_keys(keyed, duplicate_keys.where(is_kept).select(key)), key
    )
    return (
        anti_join_keys(keyed, duplicate_keys.select(key)).union(deduplicated).drop(key)
    )


def _assign_component_roots(
    docs: DataFrame, similarity: JaccardSimilarity, forest: LshForest
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and ``root``, the first document in its component."""
    texts = select_keyed_texts(docs)
    signature_fn = partial(_compute_signatures, similarity=similarity, forest=forest)
    schema = "n_shingles long, fingerprint binary, signature binary"
    signatures = materialize(
        with_computed_columns(texts, signature_fn, ["text"], schema).drop("text")
    )
    nonempty_docs = signatures.where(F.col("n_shingles") > 0)
    canonical_docs = materialize(
        nonempty_docs.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )

    canonical_signatures = nonempty_docs.select("doc", "signature").join(
        canonical_docs, "doc", "left_semi"
    )
    roots = _build_components(
        texts, materialize(forest.neighbourhoods(canonical_signatures)), similarity
    )
    roots_by_fingerprint = canonical_docs.join(roots, "doc", "left").select(
        "fingerprint", F.coalesce("root", "doc").alias("root")
    )
    empty_docs = signatures.where(F.col("n_shingles") == 0).withColumn(
        "root", F.col("doc")
    )
    docs_with_roots = nonempty_docs.join(
        roots_by_fingerprint, "fingerprint"
    ).unionByName(empty_docs)
    return docs_with_roots.select("doc", "n_shingles", "root")


def _compute_signatures(
    texts: pa.Array, similarity: JaccardSimilarity, forest: LshForest
) -> Columns:
    shingle_sets = similarity.shingle_sets(texts)
    signatures = compute_minhash_signatures(
        shingle_sets, forest.signature_length, forest.seed
    )
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "signature": [signature.tobytes() for signature in signatures],
    }


def _build_components(
    texts: DataFrame, neighbourhoods: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the component ``root`` of every ``doc`` that has a neighbour in the forest."""
    candidate_docs = neighbourhoods.select(
        F.explode(F.array_append("partners", F.col("doc"))).alias("doc")
    )
    roots = materialize(candidate_docs.distinct().withColumn("root", F.col("doc")))
    shingle_sets = with_computed_columns(
        semi_join_keys(texts, roots.select("doc")).dropDuplicates(["doc"]),
        lambda column: {"shingles": similarity.shingle_sets(column)},
        ["text"],
        "shingles array<long>",
    )
    shingle_sets = materialize(shingle_sets.drop("text"))

    candidates = materialize(_rank_candidate_pairs(neighbourhoods))
    is_top_k = F.col("place") <= _TOP_K_CANDIDATES
    for condition in (is_top_k, ~is_top_k):
        roots = _merge_components(
            roots, candidates.where(condition), shingle_sets, similarity
        )

    unresolved = materialize(
        _find_multi_component_region_members(neighbourhoods, roots)
    )
    if unresolved.isEmpty():
        return roots
    unresolved_sets = materialize(
        semi_join_keys(shingle_sets, unresolved.select("doc")).join(unresolved, "doc")
    )
    return _merge_components(
        roots,
        find_candidate_pairs(unresolved_sets, similarity),
        unresolved_sets.drop("root"),
        similarity,
    )


def _rank_candidate_pairs(neighbourhoods: DataFrame) -> DataFrame:
    """Return distinct pairs, ranked (``place``) per later document by how many trees produced them."""
    rank_window = Window.partitionBy("doc").orderBy(F.desc("count"), "partner")
    return (
        neighbourhoods.select("doc", F.explode("partners").alias("partner"))
        .groupBy(
            F.greatest("doc", "partner").alias("doc"),
            F.least("doc", "partner").alias("partner"),
        )
        .count()
        .select("doc", "partner", F.row_number().over(rank_window).alias("place"))
    )


def _find_multi_component_region_members(
    neighbourhoods: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``doc`` and ``root`` for all members of open regions with multiple components."""
    members = neighbourhoods.where(F.col("open_region").isNotNull()).join(roots, "doc")
    mixed_regions = (
        members.groupBy("open_region")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .where("is_mixed")
    )
    return (
        members.join(materialize(mixed_regions), "open_region")
        .select("doc", "root")
        .distinct()
    )


def _merge_components(
    roots: DataFrame,
    pairs: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Merge components linked by pairs that meet the similarity threshold; return the new roots."""
    cross_component_pairs = materialize(
        pairs.join(roots, "doc")
        .join(roots.toDF("partner", "other_root"), "partner")
        .where(F.col("root") != F.col("other_root"))
    )
    if cross_component_pairs.isEmpty():
        return roots
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    other_sets = shingle_sets.toDF("partner", "other_shingles")
    edges = (
        cross_component_pairs.join(
            semi_join_keys(shingle_sets, cross_component_pairs.select("doc")), "doc"
        )
        .join(
            semi_join_keys(other_sets, cross_component_pairs.select("partner")),
            "partner",
        )
        .where(similarity.is_met(overlap, F.size("shingles"), F.size("other_shingles")))
        .select(
            F.greatest("root", "other_root").alias("node"),
            F.least("root", "other_root").alias("neighbour"),
        )
    )
    root_updates = find_connected_components(edges).toDF("root", "new_root")
    root = F.coalesce("new_root", "root").alias("root")
    return materialize(roots.join(root_updates, "root", "left").select("doc", root))

"""Exact search for edges between components, using the prefix filter of Xiao et al. (2008).

This handles forest regions that were too large to pair exhaustively. With shingles sorted by
ascending frequency, two similar sets must share a shingle in their prefixes. Shingles found in only
one component are ignored, so documents that only share a template are pruned without comparison.
The remaining pairs must also pass a bitmap filter (Sandes et al., 2020) before they are emitted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.llm.near_duplicates.shingles import JaccardSimilarity
from cartpath.llm.support.documents import KEY_TYPE
from cartpath.llm.support.tasks import Columns, map_partitions, slice_batches
from cartpath.plans.scratch import materialize

_BITMAP_WORDS = 8


def find_candidate_pairs(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return (``doc``, ``partner``) candidates that include every similar pair with different roots.

    ``shingle_sets`` has the columns ``doc``, ``root`` (its component's root) and ``shingles``.
    """
    entries = materialize(_prefix_entries(shingle_sets, similarity))
    largest_components = (
        entries.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    )
    flagged_entries = entries.join(materialize(largest_components), "shingle").select(
        "shingle",
        (F.col("root") == F.col("largest")).alias("in_largest"),
        F.struct(*entries.drop("shingle").columns).alias("one"),
    )
    left, right = F.col("one"), F.col("other")
    # The smaller set in a pair needs at least the overlap required for a set of equal size.
    indexed_entries = flagged_entries.where(
        similarity.is_met(left.remaining, left.size, left.size)
    )
    # For each shingle, avoid joining members of its largest component with each other.
    join_flags = F.when(F.col("in_largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return (
        flagged_entries.withColumn("in_largest", F.explode(join_flags))
        .join(
            indexed_entries.withColumnRenamed("one", "other"), ["shingle", "in_largest"]
        )
        .where((left.root != right.root) & (right.size <= left.size))
        .where(
            similarity.is_met(_overlap_upper_bound(left, right), left.size, right.size)
        )
        .select(F.greatest(left.doc, right.doc), F.least(left.doc, right.doc))
        .toDF("doc", "partner")
        .distinct()
    )


def _shingle_bitmap(shingle: Column) -> Column:
    """Aggregate shingles into an XOR bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is at most the size of
    their sets' symmetric difference.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(shingle, 64).cast("int")
    )
    word = F.pmod(F.shiftright(shingle, 6), _BITMAP_WORDS)
    return F.array(
        *(F.bit_xor(F.when(word == n, bit).otherwise(0)) for n in range(_BITMAP_WORDS))
    )


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on two sets' overlap, assuming this is their first common shingle."""
    xor_words = (
        left.bitmap[n].bitwiseXOR(right.bitmap[n]) for n in range(_BITMAP_WORDS)
    )
    bitmap_bound = (
        left.n_shared + right.n_shared - sum(map(F.bit_count, xor_words))
    ) / 2
    return F.least(left.remaining, right.remaining, F.floor(bitmap_bound))


def _prefix_entries(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per prefix shingle of each set.

    A prefix shingle is one that could be the first shared with a similar set in another component.
    ``remaining`` counts the set's shared shingles from that position on, which bounds the overlap.
    """
    schema = (
        f"shingle long, docs array<{KEY_TYPE}>, lowest {KEY_TYPE}, highest {KEY_TYPE}"
    )
    postings = materialize(map_partitions(shingle_sets, _build_posting_lists, schema))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.sum(F.size("docs")).alias("holders"),
            (F.min("lowest") < F.max("highest")).alias("in_several_groups"),
        )
        .where("in_several_groups")
    )
    size = F.col("size")
    remaining = F.col("n_shared") - F.col("position")
    return (
        postings.join(materialize(shared_shingles), "shingle")
        .select(
            F.explode("docs").alias("doc"),
            F.struct("holders", "shingle").alias("entry"),
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("entries"),
            F.count("*").alias("n_shared"),
            _shingle_bitmap(F.col("entry.shingle")).alias("bitmap"),
        )
        .join(
            shingle_sets.select("doc", "root", F.size("shingles").alias("size")), "doc"
        )
        .where(similarity.is_met(F.col("n_shared"), size, F.col("n_shared")))
        .select("*", F.posexplode("entries.shingle").alias("position", "shingle"))
        .where(similarity.is_met(remaining, size, remaining))
        .select(
            "shingle",
            "doc",
            "root",
            "size",
            "n_shared",
            "bitmap",
            remaining.alias("remaining"),
        )
    )


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build shingle posting lists per batch, which bounds the list size for frequent shingles."""
    for batch in slice_batches(batches):
        row_indices = batch["shingles"].value_parent_indices()
        exploded = batch.select(["doc", "root"]).take(row_indices)
        exploded = pa.table(
            exploded.append_column("shingle", batch["shingles"].flatten())
        )
        grouped = exploded.group_by("shingle", use_threads=False).aggregate(
            [("doc", "list"), ("root", "min"), ("root", "max")]
        )
        column_mapping = {
            "doc_list": "docs",
            "root_min": "lowest",
            "root_max": "highest",
        }
        yield from grouped.rename_columns(column_mapping).to_batches()

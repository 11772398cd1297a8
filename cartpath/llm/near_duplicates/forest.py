"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting signatures.

Each tree reads the signature from a different offset, giving every document a *label* in that tree.
Sorting the labels orders the leaves from left to right, so labels with the longest common prefix
are adjacent. Range partitioning spreads even a very large subtree across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.support.arrays import list_array, lengths_to_offsets, concat_ranges
from cartpath.llm.support.documents import KEY_TYPE
from cartpath.llm.support.tasks import Columns, map_partitions
from cartpath.llm.support.texts import Texts

_VALUE_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate generation.

    Labels sharing a prefix of length ``min_depth`` form a *region* (an LSH bucket). Each region is
    split until no leaf holds more than ``leaf_size`` documents. Sets with similarity ``s`` share no
    region with probability ``(1 - s ** min_depth) ** trees``: by default 5e-6 at 0.75, and 5e-8
    at 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 11
    leaf_size: int = 4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_depth <= self.max_depth <= self.signature_length:
            raise ValueError(
                "depths must lie between 1 and the length of the signature"
            )

    @property
    def signature_length(self) -> int:
        """Number of MinHash values: ``min_depth`` per tree. Deeper levels reuse other trees' values."""
        return self.trees * self.min_depth

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return candidate ``partners`` for each ``doc`` and tree in which it shares a region.

        Candidates are the later members of its leaf, or else the next label in its region. If this
        does not cover every pair in the region, ``open_region`` identifies it for a later pass.
        """
        tree = F.col("tree")
        path = F.substring(
            F.concat("signature", "signature"),
            tree * self.min_depth * _VALUE_BYTES + 1,
            self.max_depth * _VALUE_BYTES,
        )
        label = F.concat(F.unhex(F.lpad(F.hex(tree), 2 * _VALUE_BYTES, "0")), path)
        leaves = (
            signatures.withColumn(
                "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
            )
            .select(label.alias("label"), "doc")
            .repartitionByRange("label", "doc")
            .sortWithinPartitions("label", "doc")
        )
        schema = (
            f"doc {KEY_TYPE}, partners array<{KEY_TYPE}>, label binary, is_open boolean"
        )
        region = F.substring("label", 1, (1 + self.min_depth) * _VALUE_BYTES)
        return map_partitions(leaves, self._scan, schema).select(
            "doc", "partners", F.when(F.col("is_open"), region).alias("open_region")
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            labels = (
                Texts.of(batch["label"]).data.view(np.uint16).reshape(len(batch), -1)
            )
            prefix_matches = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            )
            prefix_lengths = np.append(-1, prefix_matches.sum(axis=1) - 1)

            depths = np.full(len(batch), self.min_depth)
            for depth in range(self.min_depth, self.max_depth + 1):
                subtree_ids = np.cumsum(prefix_lengths < depth)
                depths += np.bincount(subtree_ids)[subtree_ids] > self.leaf_size
            region_ids = np.cumsum(prefix_lengths < self.min_depth)
            leaf_ids = np.cumsum(prefix_lengths < depths)
            remaining_in_leaf = (
                np.searchsorted(leaf_ids, leaf_ids, "right") - 1 - np.arange(len(batch))
            )
            candidate_counts = np.maximum(
                remaining_in_leaf,
                np.append(prefix_lengths[1:] >= self.min_depth, False),
            )

            # The first and last regions may continue in another batch.
            is_open = (
                (depths > self.min_depth)
                | (region_ids == region_ids[0])
                | (region_ids == region_ids[-1])
            )
            row_indices = np.flatnonzero(is_open | (candidate_counts > 0))
            candidates = batch["doc"].take(
                concat_ranges(row_indices + 1, candidate_counts[row_indices])
            )
            yield {
                "doc": batch["doc"].take(row_indices),
                "partners": list_array(
                    lengths_to_offsets(candidate_counts[row_indices]), candidates
                ),
                "label": batch["label"].take(row_indices),
                "is_open": is_open[row_indices],
            }

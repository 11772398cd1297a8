"""Remove all occurrences of long substrings that appear more than once in the corpus.

1. Split texts into pieces by anchor. A piece with a unique anchor cannot contain a repeat.
2. Shard the remaining pieces to co-locate identical windows, merging adjacent pieces into passages.
   A passage repeated within a text (e.g. periodic text) is shuffled once with all its offsets.
3. Sort each shard's suffixes with external-memory induced sorting. Adjacent suffixes sharing a full
   window identify repeats. Hashes only determine partitioning; matching compares the actual bytes.
4. Join the repeated spans back to their documents and remove them.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.llm.repeats.anchors import split_by_anchor, find_hot_anchors
from cartpath.llm.repeats.external import Spool, Workspace
from cartpath.llm.repeats.induced_sort import sorted_suffixes
from cartpath.llm.support.arrays import list_array, merge_spans, run_start_mask
from cartpath.llm.support.documents import (
    KEY_TYPE,
    join_array_column,
    select_keyed_texts,
)
from cartpath.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    with_computed_columns,
)
from cartpath.llm.support.texts import Texts, as_bytes
from cartpath.plans.scratch import materialize, new_scratch_path
from cartpath.plans.skew import get_salt_count

WINDOW_BYTES = 200
QUEUE_MEMORY_BYTES = 16 << 20

# Sample size for detecting hot anchors. They affect shard skew only, not the result.
_SKEW_SAMPLE_BYTES = 16 << 20
_MIN_HOT_ANCHOR_VARIANTS = 8

# Shard rare anchors by one of the text chunks containing them, so adjacent anchors are co-located
# and duplicated text is shuffled as long passages. The bytes routed to each chunk are bounded.
_RARE_ANCHOR_THRESHOLD = 64
_STRETCH_BYTES = 1 << 16

# In a shard's text, 0 is the end sentinel and 1 terminates each passage; bytes are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2
_DIGEST_WORDS = 2

_SPANS_TYPE = "array<struct<start: long, stop: long>>"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, memory_bytes: int = QUEUE_MEMORY_BYTES
) -> DataFrame:
    """Remove all bytes covered by a ``window``-byte substring that occurs more than once.

    Adds or replaces two columns: ``removed_spans``, the maximal removed ranges as end-exclusive
    UTF-8 offsets, and ``kept_bytes``. Every occurrence is removed, including overlapping ones and
    those within a single text. Matches never cross documents. Null text is treated as empty,
    duplicate rows count as repeats, and ids may be null. Texts are never truncated, and empty input
    returns no rows. ``memory_bytes`` limits the memory used by each task's queues.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    spans = _find_repeated_spans(select_keyed_texts(docs), window, memory_bytes)
    doc_spans = spans.groupBy("doc").agg(
        F.flatten(F.collect_set("spans")).alias("spans")
    )
    schema = f"removed_spans {_SPANS_TYPE}"
    merged = materialize(
        with_computed_columns(doc_spans, _merge_removed_spans, ["spans"], schema).drop(
            "spans"
        )
    )
    joined = join_array_column(docs, merged, "removed_spans")
    affected_text = F.when(F.size("removed_spans") > 0, F.col("text"))
    deduped = with_computed_columns(
        joined, _remove_spans, [affected_text, "removed_spans"], "kept_bytes binary"
    )
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return deduped.withColumn("kept_bytes", F.coalesce("kept_bytes", original_bytes))


def _find_repeated_spans(texts: DataFrame, window: int, memory_bytes: int) -> DataFrame:
    """Find ``spans`` of repeated windows per ``doc`` and distinct passage. Spans may overlap."""
    spark = texts.sparkSession
    passages = materialize(_find_candidate_passages(texts, window))
    # Keep at most two copies of each passage, which is enough to detect a repeat.
    copies = F.sequence(F.lit(1), F.least("count", F.lit(2)))
    shards = (
        passages.groupBy("shard", "digest", "passage")
        .agg(F.sum(F.size("offsets")).alias("count"))
        .repartition(get_salt_count(spark), "shard")
        .select("digest", "passage", F.explode(copies))
    )
    search_shard = partial(
        _search_shard,
        window=window,
        folder=new_scratch_path(spark, "queues"),
        memory=memory_bytes,
    )
    repeats = map_partitions(
        shards, search_shard, f"digest binary, spans {_SPANS_TYPE}"
    )

    def shift_spans(offset: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                *((offset + span[end]).alias(end) for end in ("start", "stop"))
            ),
        )

    return passages.join(repeats, "digest").select(
        "doc", F.flatten(F.transform("offsets", shift_spans)).alias("spans")
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the passages around non-unique anchors and assign each to a shard."""
    find_pieces = partial(
        _find_pieces, window=window, crowded=_sample_hot_anchors(texts, window)
    )
    schema = f"doc {KEY_TYPE}, start int, stop int, anchor long, occurrences int"
    pieces = materialize(map_partitions(texts, find_pieces, schema))

    chunk_key = F.xxhash64("doc", F.floor(F.col("start") / _STRETCH_BYTES))
    is_rare = F.col("occurrences") <= _RARE_ANCHOR_THRESHOLD
    anchor_shards = (
        pieces.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), F.min(chunk_key).alias("home"))
        .where(F.col("occurrences") > 1)
        .select(
            "anchor",
            F.when(is_rare, F.col("home")).otherwise(F.col("anchor")).alias("shard"),
            is_rare.alias("rare"),
        )
    )
    candidates = (
        pieces.join(materialize(anchor_shards), "anchor")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "stop", "shard", "rare")).alias("pieces"))
    )
    return map_partitions(
        texts.join(materialize(candidates), "doc"),
        partial(_extract_passages, window=window),
        f"doc {KEY_TYPE}, offsets array<long>, shard long, digest binary, passage binary",
    )


def _sample_hot_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Detect anchors that would cause shard skew. The sample size bounds how many are returned."""
    n_shards = get_salt_count(texts.sparkSession)
    [[total_bytes]] = texts.agg(F.sum(F.octet_length("text"))).collect()

    def detect_hot_anchors(batches: Batches) -> Iterator[Columns]:
        sample, remaining_bytes = [], _SKEW_SAMPLE_BYTES
        for batch in slice_batches(batches):
            if batch.nbytes <= remaining_bytes:
                sample.append(batch["text"])
                remaining_bytes -= batch.nbytes
        if sample:
            sample_texts = Texts.of(pa.concat_arrays(sample))
            limit = max(len(sample_texts) // n_shards, _MIN_HOT_ANCHOR_VARIANTS)
            yield {"anchor": find_hot_anchors(sample_texts, window, limit)}

    fraction = min(1.0, _SKEW_SAMPLE_BYTES / (total_bytes or 1))
    sampled = texts.select("text").sample(fraction, seed=0).repartition(1)
    anchor_rows = map_partitions(sampled, detect_hot_anchors, "anchor long").collect()
    return np.array([anchor for (anchor,) in anchor_rows], np.int64)


def _find_pieces(
    batches: Batches, window: int, crowded: np.ndarray
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        pieces = split_by_anchor(Texts.of(batch["text"]), window, crowded)
        yield {"doc": batch["doc"].take(pieces.row), **pieces._asdict()}


def _extract_passages(batches: Batches, window: int) -> Iterator[Columns]:
    """Merge adjacent rare-anchor pieces assigned to the same shard and extract the passage bytes.

    Identical passages within a text and shard collapse into one row listing their ``offsets``.
    """
    for batch in slice_batches(batches):
        fields = [
            batch["pieces"].value_parent_indices(),
            *batch["pieces"].flatten().flatten(),
        ]
        pieces = np.array(
            [field.to_numpy(zero_copy_only=False) for field in fields], np.int64
        )
        _, text_order = np.unique(pieces[0] << 32 | pieces[1], return_index=True)
        rows, starts, stops, shards, is_rare = pieces[:, text_order]
        is_start = (
            run_start_mask(rows, shards)
            | (is_rare == 0)
            | (starts != np.roll(stops, 1) - window + 1)
        )
        passages = Texts.of(batch["text"]).cut(
            rows[is_start], starts[is_start], stops[np.roll(is_start, -1)]
        )
        contents = passages.to_arrow()
        content_ids = contents.dictionary_encode().indices.to_numpy()
        order = np.lexsort([shards[is_start], content_ids, rows[is_start]])
        rows, starts, shards = (
            field[is_start][order] for field in (rows, starts, shards)
        )
        group_starts = np.flatnonzero(run_start_mask(rows, content_ids[order], shards))
        contents = contents.take(order[group_starts])
        yield {
            "doc": batch["doc"].take(rows[group_starts]),
            "offsets": list_array(np.append(group_starts, len(order)), starts),
            "shard": shards[group_starts],
            "digest": [_digest(content) for content in contents.to_pylist()],
            "passage": contents,
        }


def _digest(content: bytes) -> bytes:
    return hashlib.blake2b(content, digest_size=8 * _DIGEST_WORDS).digest()


def _search_shard(
    batches: Batches, window: int, folder: str, memory: int
) -> Iterator[Columns]:
    """Emit one row of ``spans`` for each distinct passage in the shard with repeated windows."""
    with Workspace(folder, memory) as workspace:
        text, passage_index = _concatenate_passages(batches, workspace)
        repeated, last_position = workspace.array(len(text), np.bool_), 0
        for positions, lcp in sorted_suffixes(
            text, _FIRST_BYTE + 256, window, workspace
        ):
            hits = np.flatnonzero(lcp >= window)
            repeated[positions[hits]] = repeated[
                np.append(last_position, positions)[hits]
            ] = True
            last_position = positions[-1]

        previous_digest = None
        for entries in passage_index.drain():
            result = {"digest": [], "spans": []}
            for entry in entries.T:
                # Skip the second copy of a passage: it follows the first and has the same spans.
                if (digest := entry[2:].tobytes()) == previous_digest:
                    continue
                previous_digest = digest
                repeat_mask = repeated[entry[0] : entry[1] - window + 1]
                edges = np.flatnonzero(
                    np.diff(repeat_mask, prepend=False, append=False)
                )
                if len(edges):
                    starts, stops = (
                        edges[::2].tolist(),
                        (edges[1::2] + window - 1).tolist(),
                    )
                    result["digest"].append(digest)
                    result["spans"].append(list(zip(starts, stops)))
            yield result


def _concatenate_passages(
    batches: Batches, workspace: Workspace
) -> tuple[np.ndarray, Spool]:
    """Return a shard's concatenated passages and an index of (start, stop, digest) tuples."""
    symbols = Spool(workspace)
    passage_index = Spool(workspace)
    for batch in slice_batches(batches):
        passages = Texts.of(batch["passage"])
        bounds = len(symbols) + passages.offsets + np.arange(len(passages) + 1)
        digests = (
            Texts.of(batch["digest"]).data.view(np.int64).reshape(-1, _DIGEST_WORDS)
        )
        passage_index.append(np.vstack([bounds[:-1], bounds[1:] - 1, digests.T]))
        shifted = passages.data.astype(np.uint16) + _FIRST_BYTE
        symbols.append(np.insert(shifted, passages.offsets[1:], _SEPARATOR)[None])
    text = workspace.array(len(symbols) + 1, np.uint16)
    offset = 0
    for [block] in symbols.drain():
        text[offset : offset + len(block)] = block
        offset += len(block)
    return text, passage_index


def _merge_removed_spans(spans: pa.Array) -> Columns:
    merged = (
        merge_spans(*(field.to_numpy() for field in row.values.flatten()))
        for row in spans
    )
    return {
        "removed_spans": [
            list(zip(starts.tolist(), stops.tolist())) for starts, stops in merged
        ]
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    def drop_spans(text: bytes, removed: list[dict[str, int]]) -> bytes:
        bounds = [0, *(bound for span in removed for bound in span.values()), len(text)]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    rows = zip(as_bytes(texts), spans.to_pylist())
    return {
        "kept_bytes": [
            drop_spans(text, removed) if removed else None for text, removed in rows
        ]
    }

"""Remove blocks of lines that align with an earlier document.

1. Hash every line and compute *seeds*: hashes of the shortest runs of lines large enough to remove,
   and of longer passages. A shared seed indicates overlap, however many documents contain it.
2. Pair each document containing a seed with only the earliest document containing it, so the number
   of pairs is linear in the number of lines.
3. Align each pair's line hashes with patience diff, then match moved blocks.
4. Remove aligned blocks from the later document. The earliest document with a line always keeps it.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.lines.patience import Match, patience_matches, add_moved_matches
from cartpath.llm.support.documents import (
    KEY_TYPE,
    join_array_column,
    doc_id_from_key,
    select_keyed_texts,
)
from cartpath.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    unique_column_name,
    with_computed_columns,
)
from cartpath.llm.support.texts import as_bytes
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import SALTS_PER_PARTITION, lookup_join, get_salt_count

# Maps line number to line hash, in ascending line order.
_LineHashes = dict[int, int]


@dataclass(frozen=True)
class LineDedupConfig:
    """Size thresholds for pairing documents and removing duplicate blocks.

    Documents are paired if they share consecutive lines totalling at least ``block_bytes``,
    however many documents contain them. Runs of ``passage_bytes`` and whole texts also produce
    pairs, so a long passage can be removed as one block. Aligned blocks smaller than
    ``block_bytes`` are treated as coincidental and kept.
    """

    block_bytes: int = 30
    passage_bytes: int = 200


def remove_aligned_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate blocks from ``text``, and add ``n_lines_removed`` and ``removed_blocks``.

    Documents are ordered by ``doc_id``, nulls last. Lines are split on line feeds and compared
    without surrounding ASCII whitespace. Blank lines are not counted and are only removed inside a
    block. Each block records its zero-based first and last line and the ``kept_in`` document.
    Blocks are removed even if the later document reorders or repeats them.

    Null and empty texts are unchanged. Rows with the same id and text count as one document and
    get the same result. Other columns pass through unless an output column has the same name.
    Texts are never truncated for alignment, and empty input returns no rows.
    """
    hashed = with_computed_columns(
        select_keyed_texts(docs),
        partial(_hash_lines, rules=rules),
        ["text"],
        "hashes array<long>, sizes array<int>, seeds array<long>",
    )
    lines = materialize(hashed.drop("text").dropDuplicates(["doc"]))
    blocks = _find_aligned_blocks(
        lines, materialize(_find_candidate_pairs(lines)), rules
    )
    blocks_by_doc = blocks.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "kept_in"))).alias(
            "removed_blocks"
        )
    )
    return _delete_blocks(
        join_array_column(docs, materialize(blocks_by_doc), "removed_blocks")
    )


def _find_candidate_pairs(lines: DataFrame) -> DataFrame:
    """Return distinct document pairs as ``host`` (more lines) and ``guest`` (fewer lines).

    Skewed seeds are salted to spread their documents across all tasks.
    """
    seeds = lines.select(
        "doc", F.size("hashes").alias("length"), F.explode("seeds").alias("seed")
    )
    earliest_by_seed = (
        seeds.groupBy("seed")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc").alias("earlier"),
            F.min_by("length", "doc").alias("earlier_length"),
        )
        .where(F.col("holders") > 1)
        .drop("holders")
    )
    is_longer = F.col("length") > F.col("earlier_length")
    return (
        lookup_join(seeds, materialize(earliest_by_seed), ["seed"])
        .where(F.col("doc") > F.col("earlier"))
        .select(
            F.when(is_longer, F.col("doc")).otherwise(F.col("earlier")).alias("host"),
            F.when(is_longer, F.col("earlier")).otherwise(F.col("doc")).alias("guest"),
        )
        .distinct()
    )


def _find_aligned_blocks(
    lines: DataFrame, pairs: DataFrame, rules: LineDedupConfig
) -> DataFrame:
    """Align each candidate pair and return the blocks to remove from the later document.

    As in a hash join, ``host`` is the build side and ``guest`` the probe side, so a pair's cost
    depends only on its shorter document. A skewed host's guests are salted across all tasks, and
    the host is replicated to each of them.
    """
    num_salts = SALTS_PER_PARTITION * get_salt_count(lines.sparkSession)
    salt = F.pmod(F.hash("guest"), F.lit(num_salts)).alias("salt")
    probe_docs = pairs.select("host", salt, F.col("guest").alias("doc"))
    build_docs = probe_docs.select(
        "host", "salt", F.col("host").alias("doc")
    ).distinct()
    partitioned = (
        build_docs.union(probe_docs)
        .join(lines.drop("seeds"), "doc")
        .select("*", doc_id_from_key(F.col("doc")).alias("doc_id"))
        .repartition("host", "salt")
        .sortWithinPartitions("host", F.col("doc") != F.col("host"))
    )
    schema = f"doc {KEY_TYPE}, first int, last int, kept_in long"
    return map_partitions(
        partitioned, partial(_align_document_pairs, rules=rules), schema
    )


def _delete_blocks(docs: DataFrame) -> DataFrame:
    remainder = unique_column_name(docs, "remainder")
    affected_text = F.when(F.size("removed_blocks") > 0, F.col("text"))
    trimmed = with_computed_columns(
        docs,
        lambda *columns: dict(
            zip((remainder, "n_lines_removed"), _remove_blocks_from_texts(*columns))
        ),
        [affected_text, "removed_blocks"],
        f"{remainder} binary, n_lines_removed long",
    )
    text = F.coalesce(F.col(remainder).cast("string"), "text")
    return trimmed.withColumn("text", text).drop(remainder)


def _hash_int64(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - (1 << 63)


def _hash_lines(texts: pa.Array, rules: LineDedupConfig) -> Columns:
    columns = {"hashes": [], "sizes": [], "seeds": []}
    for text in as_bytes(texts):
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        hashes = list(map(_hash_int64, lines))
        sizes = list(map(len, lines))
        runs = _find_shortest_runs(sizes, rules.block_bytes)
        seeds = {_hash_int64(b"\n".join(lines[start:stop])) for start, stop in runs}
        offsets = [0, *accumulate(sizes)]
        for start, offset in enumerate(offsets[:-1]):
            stop = bisect_left(offsets, offset + rules.passage_bytes)
            if stop < len(offsets) or start == 0:
                seeds.add(_hash_int64(b"\n".join(lines[start:stop])))
        columns["hashes"].append(hashes)
        columns["sizes"].append(sizes)
        columns["seeds"].append(list(seeds))
    return columns


def _find_shortest_runs(sizes: list[int], min_bytes: int) -> set[tuple[int, int]]:
    """Return the shortest runs of at least ``min_bytes`` that start or end at each line.

    Runs are ``(start, stop)`` pairs. Any block of that size is covered by the runs inside it. Both
    directions are needed because a block's last lines may not start such a run.
    """
    offsets, runs = [0, *accumulate(sizes)], set()
    for line_no in range(len(sizes)):
        next_line_no = line_no + 1
        runs.add(
            (
                line_no,
                bisect_left(offsets, offsets[line_no] + min_bytes, lo=next_line_no),
            )
        )
        runs.add(
            (
                bisect_right(
                    offsets, offsets[next_line_no] - min_bytes, hi=next_line_no
                )
                - 1,
                next_line_no,
            )
        )
    return {(start, stop) for start, stop in runs if start >= 0 and stop <= len(sizes)}


def _align_document_pairs(
    batches: Iterator[pa.RecordBatch], rules: LineDedupConfig
) -> Iterator[Columns]:
    build_row, build_index = {}, {}
    for batch in slice_batches(batches):
        columns = {"doc": [], "first": [], "last": [], "kept_in": []}
        for row in batch.to_pylist():
            if row["doc"] == row["host"]:
                build_row = row
                build_index = _positions_by_hash(row["hashes"])
                continue
            sides = zip((row, build_row), _common_lines(row["hashes"], build_index))
            (earlier, earlier_lines), (later, later_lines) = sorted(
                sides, key=lambda side: side[0]["doc"]
            )
            for first, last in _find_duplicate_blocks(
                later_lines, earlier_lines, later["sizes"], rules
            ):
                for name, value in zip(
                    columns, (later["doc"], first, last, earlier["doc_id"])
                ):
                    columns[name].append(value)
        yield columns


def _positions_by_hash(hashes: list[int]) -> dict[int, list[int]]:
    positions = {}
    for pos, line_hash in enumerate(hashes):
        positions.setdefault(line_hash, []).append(pos)
    return positions


def _common_lines(
    probe_hashes: list[int], build_index: dict[int, list[int]]
) -> tuple[_LineHashes, _LineHashes]:
    """Return the lines common to both documents, for the probe side and then the build side."""
    probe_lines = {
        pos: line_hash
        for pos, line_hash in enumerate(probe_hashes)
        if line_hash in build_index
    }
    build_lines = sorted(
        (pos, line_hash)
        for line_hash in set(probe_lines.values())
        for pos in build_index[line_hash]
    )
    return probe_lines, dict(build_lines)


def _find_duplicate_blocks(
    later: _LineHashes, earlier: _LineHashes, sizes: list[int], rules: LineDedupConfig
) -> list[tuple[int, int]]:
    """Return the first and last line of each block to remove from the later document."""

    def find_removable_blocks(matches: list[Match]) -> list[list[Match]]:
        runs = _contiguous_runs(matches)
        return [
            run
            for run in runs
            if sum(sizes[line_no] for line_no, _ in run) >= rules.block_bytes
        ]

    later_line_nos = list(later)
    earlier_line_nos = list(earlier)
    ordered_matches = patience_matches(list(later.values()), list(earlier.values()))
    aligned = find_removable_blocks(
        [(later_line_nos[i], earlier_line_nos[j]) for i, j in ordered_matches]
    )
    blocks = find_removable_blocks(
        add_moved_matches(later, earlier, list(chain.from_iterable(aligned)))
    )
    spans = [(block[0][0], block[-1][0]) for block in blocks]
    unmatched = later.keys() - {line_no for block in blocks for line_no, _ in block}
    if unmatched:
        spans += _find_unaligned_blocks(later, earlier, unmatched, sizes, rules)
    return spans


def _find_unaligned_blocks(
    later: _LineHashes,
    earlier: _LineHashes,
    unmatched: set[int],
    sizes: list[int],
    rules: LineDedupConfig,
) -> list[tuple[int, int]]:
    """Return the first and last line of each shared block containing ``unmatched`` lines.

    An alignment matches each line only once, so it can split a block whose short lines repeat.
    """
    size_by_hash = {line_hash: sizes[line_no] for line_no, line_hash in later.items()}

    def iter_runs(
        lines: _LineHashes,
    ) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        for _, group in groupby(enumerate(lines), lambda item: item[1] - item[0]):
            line_nos, hashes = zip(*((line_no, lines[line_no]) for _, line_no in group))
            for start, stop in _find_shortest_runs(
                [size_by_hash[h] for h in hashes], rules.block_bytes
            ):
                yield line_nos[start:stop], hashes[start:stop]

    candidates = sorted(
        run for run in iter_runs(later) if not unmatched.isdisjoint(run[0])
    )
    earlier_runs = {hashes for _, hashes in iter_runs(earlier)} if candidates else set()
    blocks = []
    for first, last in (
        (line_nos[0], line_nos[-1])
        for line_nos, hashes in candidates
        if hashes in earlier_runs
    ):
        if blocks and first <= blocks[-1][1]:
            blocks[-1] = blocks[-1][0], max(last, blocks[-1][1])
        else:
            blocks.append((first, last))
    return blocks


def _contiguous_runs(matches: list[Match]) -> Iterator[list[Match]]:
    """Yield runs of matches whose line numbers are consecutive on both sides."""
    for _, run in groupby(
        enumerate(matches), lambda item: [pos - item[0] for pos in item[1]]
    ):
        yield [match for _, match in run]


def _remove_blocks_from_texts(
    texts: pa.Array, blocks: pa.Array
) -> tuple[list[bytes | None], list[int]]:
    trimmed_texts, removed_counts = [], []
    for text, doc_blocks in zip(as_bytes(texts), blocks.to_pylist()):
        lines, removed = text.split(b"\n"), set()
        nonblank_line_nos = [
            line_no for line_no, line in enumerate(lines) if line.strip()
        ]
        for block in doc_blocks or ():
            removed.update(
                range(
                    nonblank_line_nos[block["first"]],
                    nonblank_line_nos[block["last"]] + 1,
                )
            )
        remaining_lines = (
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        trimmed_texts.append(b"\n".join(remaining_lines) if removed else None)
        removed_counts.append(len(removed.intersection(nonblank_line_nos)))
    return trimmed_texts, removed_counts

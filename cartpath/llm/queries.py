"""Report queries that run an operator on a directory of Parquet tables and summarize its output.

Digests allow two runs or implementations to be compared without transferring the full text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.functions.columns import record
from cartpath.llm import chat
from cartpath.llm.archives.captures import assemble_captures, resolve_revisits
from cartpath.llm.archives.pages import PAGE_ID_FIELD, archive_pages
from cartpath.llm.archives.records import read_records
from cartpath.llm.bpe.tokenizer import Tokenizer, encode
from cartpath.llm.decontamination import find_contamination
from cartpath.llm.language_id import identify_languages, train_language_model
from cartpath.llm.lines.dedup import remove_aligned_lines
from cartpath.llm.near_duplicates.groups import find_near_duplicate_groups
from cartpath.llm.neighbours import find_nearest_neighbours
from cartpath.llm.repeats.dedup import remove_repeats
from cartpath.llm.secrets.candidates import HIGH_CONFIDENCE_RULES
from cartpath.llm.secrets.scan import scan_secrets, train_secret_detector
from cartpath.plans.scratch import materialize, new_scratch_path
from cartpath.plans.skew import null_safe_join
from cartpath.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_rank_file(
        f"{folder or os.environ['TOKENIZER_DIR']}/{MULTILINGUAL_RANKS}"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the captures back, and report how each page was stored."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.col("payload_digest")).alias(
            "payload_digest"
        ),
        F.col("fields")[PAGE_ID_FIELD].cast("long").alias("page_id"),
    )
    is_revisit = F.col("response.record_type") == "revisit"
    return resolve_revisits(assemble_captures(records)).select(
        F.get("metadata.page_id", 0).alias("page_id"),
        "original.response.payload_bytes",
        "original.response.payload_digest",
        "response.record_type",
        F.when(is_revisit, F.get("original.metadata.page_id", 0)).alias("refers_to"),
        F.size("requests").alias("n_requests"),
        F.size("metadata").alias("n_metadata"),
    )


def secret_report(docs: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Report per-document counts and a digest of high-confidence findings, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)
        )
        return F.array_join(spans, ",")

    return scan_secrets(docs, train_secret_detector(labelled_findings)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*HIGH_CONFIDENCE_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predicted = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode(docs, load_multilingual_tokenizer(), decoded=True).select(
        "doc_id",
        _array_size(F.col("token_ids")).alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and loss-span text.

    Hashing is sequential, so all segments of a long conversation must be collected into one row.
    Only those conversations incur the second shuffle.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    overflow_turns = turns.where(~chat.segment_number().eqNullSafe(0))
    long_conv_ids = materialize(overflow_turns.select("conv_id").distinct())
    short_conv_parts, long_conv_parts = (
        _parse_segments(
            chat.format_conversations(
                null_safe_join(turns, long_conv_ids, ["conv_id"], how)
            )
        )
        for how in ("left_anti", "left_semi")
    )
    conversations = short_conv_parts.select(
        "conv_id", F.array("part").alias("parts")
    ).union(
        long_conv_parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")))
    )
    lines = F.flatten("parts.lines")
    loss_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        _array_size(lines).alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.reduce("parts.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "formatted_chars"
        ),
    )


def _parse_segments(segments: DataFrame) -> DataFrame:
    """Parse each segment's turns and loss-span text into a ``part`` struct sortable by segment."""
    formatted = F.col("formatted")
    segment = F.col("segment")

    def format_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    part = record(
        is_unnumbered=segment.isNull(),
        segment=segment,
        lines=F.transform(
            chat.parse_turns(formatted, F.col("continued_role")), format_turn
        ),
        trained=F.array_join(
            chat.extract_loss_span_texts(formatted, F.col("loss_spans")), ""
        ),
        chars=F.length(formatted),
    )
    return segments.select("conv_id", part.alias("part"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents and list those documents' ids."""
    source_ids = F.sort_array(F.array_distinct("removed_blocks.kept_in"))
    return remove_aligned_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines_removed",
        F.array_join(source_ids.cast("array<string>"), ",").alias("kept_in"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth ``vec_id``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")

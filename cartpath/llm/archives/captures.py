"""Group WARC records into captures, regardless of their file or position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.functions.columns import explode_structs, record
from cartpath.llm.support.rows import deduplicate_by_key
from cartpath.plans.scratch import materialize

RECORDS_PER_ROW = 10_000

_RESPONSE_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. Each record is
    nested with all its columns, so prune unneeded columns first. ``requests`` and ``metadata`` are
    arrays sorted by record ID.

    Crawlers differ in which record references which, so concurrent-to links are treated as
    bidirectional. A record may also link to a response through another request or metadata record.
    A record linked to several responses appears with each of them. A record whose response is
    missing still gets a row, with a null ``response``. Records are deduplicated by ID, keeping the
    one with the lowest hash, and those without an ID are keyed by a content hash. Types such as
    ``warcinfo`` are excluded.

    ``part`` is 0 unless a capture has more than ``records_per_row`` records, for example when a
    crawler links all its metadata to one record. Such a capture is split into rows of roughly that
    many records, numbered by ``part``, with the response in the first.
    """
    if records_per_row < 1:
        raise ValueError("a row holds at least one record")
    record_struct = F.struct("*")
    record_key = F.coalesce("record_id", F.sha2(F.to_json(record_struct), 256))
    capture_records = records.where(
        F.col("record_type").isin(*_RESPONSE_TYPES, *_RELATED_RECORD_TYPES)
    )
    keyed_records = capture_records.select(
        record_key.alias("id"), record_struct.alias("record")
    )
    deduplicated = materialize(deduplicate_by_key(keyed_records, "id"))
    is_response = F.col("record.record_type").isin(*_RESPONSE_TYPES)
    capture_mapping = materialize(_map_records_to_captures(deduplicated, is_response))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), "parts")).otherwise(0)
    return (
        deduplicated.join(
            _with_part_counts(capture_mapping, records_per_row), "id", "left"
        )
        .groupBy(F.coalesce("capture_id", "id").alias("capture_id"), part.alias("part"))
        .agg(F.collect_list("record").alias("records"))
        .select(
            "capture_id",
            "part",
            F.get(_filter_records_by_type(*_RESPONSE_TYPES), 0).alias("response"),
            _filter_records_by_type("request").alias("requests"),
            _filter_records_by_type("metadata").alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture that holds the payload.

    A revisit resolves to the capture it references, or null if that is not in the input. Any other
    capture resolves to itself. A revisit of a multi-part capture resolves to the first part. The
    records must have a ``refers_to`` column.
    """
    columns = ("capture_id", "part", "response", "requests", "metadata")
    captures = materialize(captures.select(*columns))
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    non_revisits = captures.where(~is_revisit).withColumn("original", F.struct("*"))
    join_condition = F.col("response.refers_to") == F.col("original.capture_id")
    originals = non_revisits.where(F.col("part") == 0).select("original")
    return non_revisits.unionByName(
        captures.where(is_revisit).join(originals, join_condition, "left")
    )


def _with_part_counts(capture_mapping: DataFrame, records_per_row: int) -> DataFrame:
    """Add ``parts``: the number of rows to split a capture into, or null if it fits in one."""
    part_count = F.ceil((F.count("*") + 1) / records_per_row).alias("parts")
    oversized = (
        capture_mapping.groupBy("capture_id").agg(part_count).where(F.col("parts") > 1)
    )
    return capture_mapping.join(materialize(oversized), "capture_id", "left")


def _map_records_to_captures(records: DataFrame, is_response: Column) -> DataFrame:
    """Map the ``id`` of each request and metadata record to every ``capture_id`` it belongs to.

    A record with no linked response falls back to the first ID it references, then to its own ID.
    """
    forward_links = records.select(
        "id", F.explode("record.concurrent_to").alias("other")
    )
    reverse_link = record(id=F.col("other"), other=F.col("id"))
    links = forward_links.select(
        explode_structs([F.struct("id", "other"), reverse_link])
    )
    responses = records.where(is_response).select(F.col("id").alias("capture_id"))
    links = materialize(
        links.join(records.where(~is_response), "id", "left_semi")
        .distinct()
        .join(responses, F.col("other") == F.col("capture_id"), "left")
    )
    direct = links.where(F.col("capture_id").isNotNull()).select("id", "capture_id")
    indirect = (
        links.where(F.col("capture_id").isNull())
        .drop("capture_id")
        .join(direct, "id", "left_anti")
        .join(direct.toDF("other", "capture_id"), "other")
        .select("id", "capture_id")
    )
    capture_id = F.coalesce("capture_id", F.get("record.concurrent_to", 0), "id")
    return (
        records.where(~is_response)
        .join(direct.union(indirect.distinct()), "id", "left")
        .select("id", capture_id.alias("capture_id"))
    )


def _filter_records_by_type(*types: str) -> Column:
    def compare_by_id(left: Column, right: Column) -> Column:
        left_id = left["record_id"]
        right_id = right["record_id"]
        return F.when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)

    return F.array_sort(
        F.filter("records", lambda x: x["record_type"].isin(*types)), compare_by_id
    )

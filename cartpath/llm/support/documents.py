"""Document keys and helpers for joining results back to documents.

A document is identified by the composite key of ``doc_id`` and ``text``. Rows that match on both
are the same document, while rows with a duplicate or null ID are distinguished by their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.llm.support.tasks import unique_column_name

KEY_TYPE = "decimal(38,0)"

# Broadcasting this many keys, or small keyed entries, takes about 24 MB.
MAX_BROADCAST_KEYS = 500_000

_TEXT_HASH_RANGE = 10**18
_NULL_ID_SENTINEL = str(2**63)


def document_key() -> Column:
    """Build a numeric document key that sorts by ``doc_id``, with null IDs last."""
    doc_id = F.coalesce(
        F.col("doc_id").cast(KEY_TYPE), F.lit(_NULL_ID_SENTINEL).cast(KEY_TYPE)
    )
    return doc_id * _TEXT_HASH_RANGE + F.pmod(
        F.xxhash64("text"), F.lit(_TEXT_HASH_RANGE)
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a :func:`document_key`."""
    return ((key - F.pmod(key, F.lit(_TEXT_HASH_RANGE))) / _TEXT_HASH_RANGE).try_cast(
        "long"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key (as ``doc``) and ``text``."""
    return docs.select(document_key().alias("doc"), "text")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in the single-column ``keys_df``.

    Small key sets are broadcast to avoid shuffling ``df``; larger ones use a regular join. The
    size check triggers a count, so ``keys_df`` should be cheap to evaluate.
    """
    return df.join(_broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`semi_join_keys`."""
    return df.join(_broadcast_if_small(keys_df), keys_df.columns, "left_anti")


def _broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def join_array_column(docs: DataFrame, arrays_df: DataFrame, name: str) -> DataFrame:
    """Left-join the array column ``name`` onto ``docs``, replacing any column of that name.

    ``arrays_df`` should be materialized and have at most one row per ``doc`` key. Unmatched
    documents get an empty array. Texts are shuffled only if ``arrays_df`` is too big to broadcast.
    """
    [[num_entries]] = arrays_df.agg(F.sum(F.size(name) + 1)).collect()
    join_key = unique_column_name(docs, "doc")
    lookup_df = arrays_df.select(F.col("doc").alias(join_key), name)
    lookup_df = (
        F.broadcast(lookup_df)
        if (num_entries or 0) <= MAX_BROADCAST_KEYS
        else lookup_df
    )
    joined = (
        docs.drop(name)
        .withColumn(join_key, document_key())
        .join(lookup_df, join_key, "left")
    )
    return joined.drop(join_key).withColumn(name, F.coalesce(name, F.array()))

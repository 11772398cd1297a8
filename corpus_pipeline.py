"""From raw documents to token ids: filter by language, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.bpe.tokenizer import encode
from cartpath.llm.decontamination import remove_contaminated
from cartpath.llm.language_id import drop_rejected, train_language_model
from cartpath.llm.lines.dedup import remove_aligned_lines
from cartpath.llm.near_duplicates.groups import drop_near_duplicates
from cartpath.llm.queries import load_multilingual_tokenizer
from cartpath.plans.scratch import materialize_step
from cartpath.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    return drop_rejected(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines found in an earlier document, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    # Nest the other columns in a struct so the operator's own columns cannot overwrite them.
    passthrough = F.struct(docs.colRegex("`(?!text$).*`")).alias("others")
    deduplicated = remove_aligned_lines(docs.select("doc_id", "text", passthrough))
    is_changed = F.col("n_lines_removed") > 0
    updated = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        updated["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
    columns = [
        updated.get(name, F.col("others")[name]).alias(name) for name in docs.columns
    ]
    return deduplicated.where(~is_changed | F.col("text").rlike(r"\S")).select(*columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group; texts without words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``.

    ``round_trip`` is true if the ids decode to the original text. A null text has no tokens.
    """
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return (
        encode(docs, load_multilingual_tokenizer(), decoded=True)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("round_trip", F.col("decoded") == original_bytes)
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs

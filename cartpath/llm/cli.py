"""Prepare LLM training data. Each command runs one step and writes to a new path given by --out."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartpath.llm import chat, decontamination, language_id
from cartpath.llm.archives.captures import assemble_captures, resolve_revisits
from cartpath.llm.archives.pages import archive_pages
from cartpath.llm.archives.records import read_records
from cartpath.llm.bpe import tokenizer
from cartpath.llm.lines.dedup import remove_aligned_lines
from cartpath.llm.near_duplicates.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cartpath.llm.neighbours import find_nearest_neighbours
from cartpath.llm.repeats.dedup import WINDOW_BYTES, remove_repeats
from cartpath.llm.secrets import scan
from cartpath.plans.scratch import scratch_scope
from cartpath.session import build_session
from cartpath.sources.folders import Location

# CLI options are derived from each command's function signature. Parameters without a default are
# required, and DataFrame parameters are passed as paths to Parquet tables.
HELP = {
    "out": "where to write; nothing may lie there yet",
    "docs": "table of doc_id, text and any other columns",
    "labelled": "table of text and lang",
    "pages": "table of page_id, url and html",
    "archives": "a WARC file, or a folder of them",
    "findings": "output of secret-candidates, with is_secret added",
    "model": "file written by the matching train command",
    "recall": "share of the labelled secrets that must be found",
    "benchmark": "table of item_id and text",
    "words": "how many consecutive words make a quotation",
    "length": "how many bytes make a repeat",
    "vocabulary": "file whose lines each hold a token in base64 and its rank",
    "tokens": "table with token_ids",
    "turns": "table of conv_id, turn, role and text",
    "trained_role": "whose texts the loss mask covers",
    "vectors": "table of vec_id and embedding to search in",
    "queries": "table of vec_id and embedding to search for",
    "count": "how many neighbours each query gets",
}

COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def archive(pages: DataFrame, out: str) -> None:
    """Write pages to WARC files, deduplicating payloads."""
    archive_pages(pages, out)


@_command
def captures(archives: str, out: str) -> None:
    """Assemble WARC records into one nested row per capture."""
    records = read_records(SparkSession.active(), archives)
    resolve_revisits(assemble_captures(records)).write.parquet(out)


@_command
def secret_candidates(docs: DataFrame, out: str) -> None:
    """Extract candidate credential spans for labelling."""
    scan.extract_review_candidates(docs).write.parquet(out)


@_command
def train_secrets(findings: DataFrame, out: str, recall: float = 0.98) -> None:
    """Train and calibrate a secret detector."""
    scan.train_secret_detector(findings, recall).save(out)


@_command
def scan_secrets(docs: DataFrame, model: str, out: str) -> None:
    """Annotate each document with detected credentials."""
    scan.scan_secrets(docs, scan.SecretDetector.load(model)).write.parquet(out)


@_command
def train_languages(labelled: DataFrame, out: str) -> None:
    """Train a nearest-centroid language identification model."""
    language_id.train_language_model(labelled).save(out)


@_command
def identify_languages(docs: DataFrame, model: str, out: str) -> None:
    """Predict each document's language and flag low-confidence predictions."""
    language_id.identify_languages(
        docs, language_id.LanguageModel.load(model)
    ).write.parquet(out)


@_command
def dedup_lines(docs: DataFrame, out: str) -> None:
    """Remove blocks of lines that also appear in an earlier document."""
    remove_aligned_lines(docs).write.parquet(out)


@_command
def dedup_strings(docs: DataFrame, out: str, length: int = WINDOW_BYTES) -> None:
    """Add a copy of each text with long duplicate substrings removed."""
    remove_repeats(docs, length).write.parquet(out)


@_command
def dedup_documents(docs: DataFrame, out: str) -> None:
    """Keep one document per near-duplicate group."""
    drop_near_duplicates(docs).write.parquet(out)


@_command
def duplicate_groups(docs: DataFrame, out: str) -> None:
    """Assign each document to a near-duplicate group."""
    find_near_duplicate_groups(docs).write.parquet(out)


@_command
def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    out: str,
    words: int = decontamination.WINDOW_WORDS,
) -> None:
    """Drop documents that share a word n-gram with a benchmark item."""
    decontamination.remove_contaminated(docs, benchmark, words).write.parquet(out)


@_command
def benchmark_matches(docs: DataFrame, benchmark: DataFrame, out: str) -> None:
    """Find the longest corpus match starting at each word of each benchmark item."""
    decontamination.longest_matches(docs, benchmark).write.parquet(out)


@_command
def encode(docs: DataFrame, vocabulary: str, out: str) -> None:
    """Encode each text as token ids."""
    tokenizer.encode(
        docs, tokenizer.Tokenizer.from_rank_file(vocabulary)
    ).write.parquet(out)


@_command
def decode(tokens: DataFrame, vocabulary: str, out: str) -> None:
    """Decode token ids to bytes."""
    tokenizer.decode(
        tokens, tokenizer.Tokenizer.from_rank_file(vocabulary)
    ).write.parquet(out)


@_command
def format_chats(turns: DataFrame, out: str, trained_role: str = "assistant") -> None:
    """Format conversations as training sequences with a loss mask."""
    chat.format_conversations(turns, trained_role).write.parquet(out)


@_command
def neighbours(
    vectors: DataFrame, queries: DataFrame, out: str, count: int = 10
) -> None:
    """Find the nearest neighbours of each query vector."""
    find_nearest_neighbours(vectors, queries, count).write.parquet(out)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="python -m cartpath.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if parameter.annotation is DataFrame else parameter.annotation,
                required=is_required,
                default=parameter.default,
                help=HELP[parameter.name]
                + ("" if is_required else " (default: %(default)s)"),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, reusing the active SparkSession if there is one."""
    options = vars(build_parser().parse_args(argv))
    function = COMMANDS[options.pop("command")]
    spark = SparkSession.getActiveSession() or build_session()
    # Fail fast, since some operators run for hours before writing any output.
    if Location(spark, options["out"]).exists():
        raise SystemExit(f"{options['out']} exists already and is not replaced")
    for name, annotation in inspect.get_annotations(function).items():
        if annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    with scratch_scope(spark):
        function(**options)

"""The operators with production parameters, over whole stored tables.

Each function takes a session and the folder of ``<table>.parquet`` and
returns one row per document, piece, vector or page as its docstring says.
Tokenizer files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.llm.alignment import align_tokens
from fxpulse.llm.common import word_count
from fxpulse.llm.documents_dedup import near_duplicate_documents
from fxpulse.llm.embedding_dedup import near_duplicate_vectors
from fxpulse.llm.fingerprints import compare_with_next
from fxpulse.llm.language import identify_language, learn_profiles
from fxpulse.llm.line_dedup import dedup_lines
from fxpulse.llm.mixing import mix_sources
from fxpulse.llm.packing import pack_pieces, token_pieces
from fxpulse.llm.quality import base_failed, judge_quality
from fxpulse.llm.ranked_search import rank_documents
from fxpulse.llm.secrets import CREDENTIALS, find_secrets
from fxpulse.llm.token_files import read_token_files, write_token_files
from fxpulse.llm.tokens import tokenizer_path
from fxpulse.llm.urls import HostRule, judge_urls
from fxpulse.session import new_work_dir
from fxpulse.sources.tables import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document. Sources weigh
    1, 2, 3 in turn by name, and none is repeated more than three times."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in training sequences
    of 2,048 tokens, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), keep_words=True)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold: each
    document's place, number of ids and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs)
    failed = base_failed(F.col("measures"))
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[F.col(f"measures.{x}") for x in measured], failed.alias("base_failed"), (F.col("good") & ~failed).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: 3-word shingles, 85% in common."""
    return near_duplicate_documents(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' texts without lines that stand elsewhere before."""
    return dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three credential kinds, a
    digest of their places, and all places as kind:start:end."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    credentials = F.filter("secrets", lambda x: x["rule"] < len(CREDENTIALS))
    places = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda x: x["kind"] == r.kind)).cast("long").alias(f"n_{r.kind}") for r in CREDENTIALS]
    return docs.select("doc_id", *counts, F.sha2(places(credentials), 256).alias("base_sha256"), places("secrets").alias("spans"))


#: The longest fitting rule decides.
HOST_RULES = [
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
]


def page_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether each page may be used, by ``HOST_RULES`` and listed addresses."""
    return judge_urls(pages.select("page_id", "url"), HOST_RULES, listed).drop("url")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones; ``held_out`` marks the quarter that was not looked at."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify_language(docs.select("doc_id", "text", "held_out"), learn_profiles(docs.where("NOT held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.93 and its group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of an edited text
    and of the next document are."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond
    in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))

"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept. ``run``
writes every stage's result as Parquet in the session's shared folder and reads
it again, so a failure costs one stage at most. All but the last return the
columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.llm.common import small_side, stage, word_count
from fxpulse.llm.documents_dedup import near_duplicate_documents
from fxpulse.llm.line_dedup import dedup_lines
from fxpulse.llm.mixing import mix_sources
from fxpulse.llm.packing import pack_pieces, token_pieces
from fxpulse.llm.quality import judge_quality
from fxpulse.llm.tokens import tokenizer_path
from fxpulse.session import new_work_dir
from fxpulse.sources.tables import read_table

#: Characters whose tokens one packing task holds.
PACKED_CHARS = 16_000_000


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules find good."""
    return judge_quality(docs).where("good").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that stand elsewhere before. Documents that had
    nothing else go; those that were empty before stay."""
    cleaned = dedup_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicate_documents(docs).where("NOT kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(small_side(stage(copies)), F.col("doc_id") == F.col("_copy"), "left_anti")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    repeated = docs.join(small_side(stage(taken)), F.col("doc_id").eqNullSafe(F.col("_id")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2,048 tokens."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return pack_pieces(token_pieces(docs, tokenizer_path("word_bpe_49k.json")), groups=1 + chars // PACKED_CHARS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, function) in enumerate(STAGES):
        path = f"{folder}/{number}"
        function(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

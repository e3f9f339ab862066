"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a table
that is written before the next one reads it; all but the last return the columns of
``documents``. ``run`` applies them to the ``documents`` table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.llm.mixing import mix_sources
from toponorm.llm.neardup import near_duplicates
from toponorm.llm.packing import pack_documents
from toponorm.llm.queries import SOURCE_WEIGHTS, vocabulary
from toponorm.llm.repetition import judge_repetition
from toponorm.llm.templates import drop_boilerplate_lines
from toponorm.llm.worktables import WorkTables


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the repetition rules pass, unchanged."""
    return judge_repetition(docs).where("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines of recurring templates; ``n_chars`` follows."""
    cut = drop_boilerplate_lines(docs)
    return cut.withColumn("row", F.col("row").withField("text", F.col("kept"))
                          .withField("n_chars", F.length("kept").cast("long"))).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, once to three times or not at all."""
    taken = mix_sources(docs, SOURCE_WEIGHTS).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_copies),
    ("mixing", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages, each to the written result of the one before."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.keep(f"stage-{number}", stage(spark, docs, data_dir))
    return docs

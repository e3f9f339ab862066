"""The corpus operators as jobs over the ``documents`` table of a data folder.

Each job takes ``(spark, data_dir)``, reads the whole table and returns one result. The
vocabulary files that some need lie in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponorm.llm.alignment import align_tokenizers
from toponorm.llm.archives import read_archives, write_archives
from toponorm.llm.chunking import remove_repeated_chunks
from toponorm.llm.longmatch import remove_long_repeats
from toponorm.llm.manifest import digest_of_fields, folded, merkle_manifest, path_digest
from toponorm.llm.mixing import mix_sources
from toponorm.llm.neardup import near_duplicates
from toponorm.llm.packing import pack_documents
from toponorm.llm.repetition import judge_repetition
from toponorm.llm.scoring import score_documents
from toponorm.llm.sharding import place_on_shards
from toponorm.llm.templates import drop_boilerplate_lines
from toponorm.llm.worktables import new_folder

SOURCE_WEIGHTS = [1, 2, 3]
SHARDS = [f"shard-{number:03d}" for number in range(128)]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _cut_report(cut: DataFrame, *more) -> DataFrame:
    """Byte counts of a text before and after passages were cut out of it."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), *more)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of each document, and whether it passes."""
    judged = judge_repetition(_documents(spark, data_dir), carry=["doc_id"])
    return judged.select("row.doc_id", "counts.*", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(_documents(spark, data_dir), SOURCE_WEIGHTS, carry=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without recurring template lines, and the numbers of those lines."""
    return (drop_boilerplate_lines(_documents(spark, data_dir), carry=["doc_id"])
            .select("row.doc_id", F.col("kept").alias("text"), "dropped"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, with its size for a look at the balance."""
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return place_on_shards(docs, SHARDS).select("row.doc_id", "row.n_bytes", "slot", "shard")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of each text under the lattice model and a word model; one document in
    seven, by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(_documents(spark, data_dir), held_out, vocabulary("piece_bpe_32k.model"))


def texts_without_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing strings of 100 bytes that start earlier leaves of each document."""
    return _cut_report(remove_long_repeats(_documents(spark, data_dir), 100), F.sha2("kept", 256).alias("kept_sha256"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages whose chunks start earlier."""
    return _cut_report(remove_repeated_chunks(_documents(spark, data_dir)), F.col("kept").cast("string").alias("text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each document is in, and the one that stays."""
    return near_duplicates(_documents(spark, data_dir), 75)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 4096."""
    return pack_documents(_documents(spark, data_dir), vocabulary("word_bpe_49k.json"), 4096)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle digests of all documents, by source, and a drill of the proofs: half of the texts, by a
    checksum of their ids, lose their line feeds, and the proof tells which of them changed."""
    docs = _documents(spark, data_dir)
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, digest_of_fields(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", digest_of_fields(*fields, F.col("text")).alias("leaf"), altered.alias("altered"))
    proven = merkle_manifest(leaves, "source", "doc_id", "leaf", carry=["doc_id", "altered"])
    return (proven.withColumn("folded_root", folded(F.coalesce("row.altered", "leaf"), F.col("path")))
            .select("row.doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document."""
    found = align_tokenizers(_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), carry=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_overlaps")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages give back: each payload's size and digest, and where it is stored."""
    folder = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, "2026-01-01T00:00:00Z")
    read = read_archives(spark, folder)

    def page(name: str):
        return F.regexp_extract(name, "^<urn:page:(-?[0-9]*):", 1).try_cast("long")

    revisit = F.col("record_type") == "revisit"
    return read.select(page("record_id").alias("page_id"), F.when(revisit, F.col("declared_bytes")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
                       F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
                       "record_type", page("refers_to").alias("refers_to"), "complete")

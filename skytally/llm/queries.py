"""Queries that apply each operator to a full table, given a Spark session and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.curriculum import (
    Schedule,
    count_words,
    explode_and_sort_positions,
    plan_curriculum,
    with_sample_index,
)
from skytally.llm.licences import scan_licences
from skytally.llm.line_dedup import dedup_lines
from skytally.llm.near_duplicates import cluster_near_duplicates
from skytally.llm.quality import score_quality
from skytally.llm.sentence_pieces import encode_pieces
from skytally.llm.sharding import assign_shards
from skytally.llm.text_signals import SIGNALS, with_signals
from skytally.llm.token_records import read_records, write_records
from skytally.llm.tokenizing import resolve_vocabulary_path
from skytally.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from skytally.sources.tables import table_path
from skytally.storage.workspace import new_scratch_path, written

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 24
ID_BYTES = 8

# The weights average 5, 2 and 1 over training. The mix starts more uniform and shifts steadily towards the first.
ANNEALING_SCHEDULES = (Schedule((3, 7)), Schedule((2, 2)), Schedule((1.5, 0.5)))

BASE_LICENCE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    pages_df = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url"
    )
    rules_df = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(pages_df, rules_df).drop("url")


def get_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signal counts, quality score, failed rules and whether it is kept."""
    signals_df = written(
        with_signals(read_documents(spark, data_dir)).select("doc_id", *SIGNALS)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(signals_df).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality",
        _join_sorted_distinct("objections"),
    )


def get_token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token record files and read back each document's position, token count and checksum."""
    records_dir = new_scratch_path(spark, "token-records")
    write_records(
        read_documents(spark, data_dir),
        records_dir,
        resolve_vocabulary_path(BYTE_PAIR_VOCABULARY),
        END_OF_DOCUMENT_ID,
    )
    digest_exprs = ("length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32")
    return read_records(spark, records_dir, packed=True).selectExpr(
        "doc_id", "start", *digest_exprs, "record_no"
    )


def get_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of nearly equal byte size, clustered by language, source and length."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metrics = {
        "size": F.length(text_bytes).cast("long") + ID_BYTES,
        "text_crc32": F.crc32(text_bytes),
    }
    docs_df = written(
        read_documents(spark, data_dir)
        .withColumns(metrics)
        .select("doc_id", "source", "lang", *metrics)
    )
    sharded_df = assign_shards(
        docs_df, F.col("size"), ["lang", "source", F.log("size")], n_shards=N_SHARDS
    )
    return sharded_df.selectExpr(
        "doc_id",
        *metrics,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def get_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity threshold of 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def get_curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training-order indices (``reading_nos``) in the annealing mix."""
    docs_df = written(
        read_documents(spark, data_dir).select(
            "doc_id", "source", count_words().alias("size")
        )
    )
    plan_df = plan_curriculum(docs_df, ANNEALING_SCHEDULES, F.col("size"))
    plan_df = written(plan_df.withColumn("row_id", F.monotonically_increasing_id()))
    samples_df = with_sample_index(
        written(
            explode_and_sort_positions(plan_df).select("row_id", "size", "position")
        )
    )
    usage_df = samples_df.groupBy("row_id").agg(
        F.sum("size").alias("taken"),
        F.count("*").cast("int").alias("n_readings"),
        F.min("position").alias("first_position"),
        F.array_join(
            F.sort_array(F.collect_list("reading_no")).cast("array<string>"), ","
        ).alias("reading_nos"),
    )
    joined_df = plan_df.join(usage_df, "row_id", "left").fillna(
        {"taken": 0, "n_readings": 0, "reading_nos": ""}
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", *usage_df.columns[1:]
    )


def get_licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for four common licences, all detected licences and restriction score."""
    scanned_df = scan_licences(read_documents(spark, data_dir).select("doc_id", "text"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_LICENCE_PHRASES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_sorted_distinct("base.label", "base_labels"),
        _join_sorted_distinct("licences", "labels"),
        F.col("restriction").alias("score"),
        "expression",
    )


def get_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed, and the removed line numbers."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def get_sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_with_round_trip_check(read_documents(spark, data_dir))


def encode_with_round_trip_check(
    docs_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each row's token ``ids``, token count and whether the ids decode back to the text (``round_trip``).

    Null text is treated as empty. ``passthrough_columns`` are appended unchanged.
    """
    texts_df = docs_df.select("doc_id", "text", *passthrough_columns)
    decoded_df = encode_pieces(
        texts_df, resolve_vocabulary_path(SENTENCE_PIECE_MODEL), and_decode=True
    )
    check_exprs = (
        "bigint(size(ids)) AS n_tokens",
        "decoded = nvl(text, '') AS round_trip",
    )
    return decoded_df.selectExpr("doc_id", "ids", *check_exprs, *passthrough_columns)


def _join_sorted_distinct(column: str, alias: str | None = None) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(column)), ",").alias(
        alias or column
    )

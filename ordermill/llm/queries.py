"""Queries that run each corpus operator with production parameters on a full ``documents`` or ``embeddings`` table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
)

from ordermill.llm.exact_search import exact_top_k, quantize_vectors
from ordermill.llm.frames import read_corpus_table, materialize_and_clean_shuffle
from ordermill.llm.language_id import fit_language_model
from ordermill.llm.license_scan import license_matches
from ordermill.llm.line_dedup import remove_repeated_lines
from ordermill.llm.nearest_neighbours import approximate_neighbours
from ordermill.llm.packing import pack_pieces
from ordermill.llm.sentence_pieces import PieceModel
from ordermill.llm.sharding import SlotMap
from ordermill.llm.simhash import near_duplicate_classes
from ordermill.llm.substring_dedup import strip_spans, repeated_spans
from ordermill.llm.token_pieces import token_pieces
from ordermill.sources.scratch import scratch_folder

REPEAT_BYTES = 400
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
QUANTIZATION_SCALE = 64
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return Path(folder, filename)


def held_out() -> Column:
    """Flag a deterministic third of the documents as the language ID holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_predict_language(docs: DataFrame) -> Column:
    """Fit a language classifier on the labels outside the holdout set and return its prediction for ``text``."""
    return fit_language_model(docs.filter(~held_out())).predict("text")


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = token_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removed spans, remaining ``text`` and digest.

    Counts and the digest use the exact bytes. The text also drops any character split by a span boundary. Null
    texts stay null.
    """
    with_spans = repeated_spans(_read_texts(spark, folder), REPEAT_BYTES)
    removed_bytes = aggregate(
        "repeated_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return with_spans.withColumn("kept", strip_spans("text", "repeated_spans")).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept.bytes", 256).alias("kept_sha256"),
        "repeated_spans",
        "kept.text",
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its direct or transitive near duplicates."""
    clusters = near_duplicate_classes(
        _read_texts(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def virtual_slot_sharding(
    spark: SparkSession, folder: str, map_path: str | None = None
) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size, with ``slot`` as its position in the shard.

    Identical texts share a shard unless their total size exceeds a shard's. Writes a new version of the slot map at
    ``map_path``, or creates a new map in the scratch space if no path is given.
    """
    size = _text_bytes() + RECORD_OVERHEAD_BYTES
    checksum = crc32(coalesce("text", lit("")))
    records = materialize_and_clean_shuffle(
        _read_texts(spark, folder).select(
            "doc_id", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    map_path = map_path or scratch_folder(spark, "slot-map")
    slot_map = SlotMap(
        spark, map_path, key=["size", "text_crc32"], scatter_by=["doc_id"]
    )
    assignments = slot_map.place(records, slot_map.rebalance(records, "size", SHARDS))
    return assignments.select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity, and a flag for low-confidence predictions."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        fit_predict_language(docs).alias("verdict"),
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines and runs of lines, and return each document's text and removed line numbers."""
    deduped = remove_repeated_lines(_read_texts(spark, folder))
    return deduped.withColumn("n_removed_lines", F.size("repeated_lines").cast("long"))


def approximate_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector, using collision counting."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return approximate_neighbours(_select_query_vectors(vectors), vectors, NEIGHBOURS)


def exact_top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 20 neighbours by inner product for every 20th vector, after quantizing to integers."""
    vectors = quantize_vectors(
        read_corpus_table(spark, folder, "embeddings"), QUANTIZATION_SCALE
    )
    return exact_top_k(_select_query_vectors(vectors), vectors, NEIGHBOURS)


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them reproduces the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return (
        _read_texts(spark, folder)
        .withColumn("coded", model.round_trip("text"))
        .selectExpr(
            "doc_id",
            "coded.ids",
            "bigint(array_size(coded.ids)) AS n_tokens",
            "coded.decoded <=> text AS round_trip",
        )
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with the span and template coverage of each match."""
    with_matches = _read_texts(spark, folder).select(
        "doc_id", license_matches("text").alias("matches")
    )
    return with_matches.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into as few 2,048-token sequences as the heuristic finds and return their positions."""
    return packing_layout(_read_texts(spark, folder), tokenizer_dir)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)

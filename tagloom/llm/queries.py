"""Queries that run the operators with production settings. Each takes ``(spark, data_dir)``.

The data directory holds ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Large
outputs, such as token ids, are reported as digests. Vocabulary files come from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, size

from tagloom.llm import sentence_pieces
from tagloom.llm.common import get_tokenizer_path, use_small_batches
from tagloom.llm.exact_dedup import find_exact_duplicates
from tagloom.llm.expressions import sha256
from tagloom.llm.html_text import extract_main_text
from tagloom.llm.language_id import fit_languages
from tagloom.llm.licenses import scan_licenses
from tagloom.llm.near_dedup import NearDuplicates
from tagloom.llm.packing import split_into_pieces, assign_pieces
from tagloom.llm.stupid_backoff import StupidBackoff
from tagloom.llm.token_files import read_token_files, write_token_files
from tagloom.llm.vector_search import build_index, quantize
from tagloom.sources import files, scratch
from tagloom.sources.tables import read_texts

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a full table from ``data_dir`` in small batches, partitioned to use all cores."""
    use_small_batches(spark)
    return read_texts(spark, files.join(data_dir, f"{name}.parquet"))


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% split held out from language model training."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to Simple-8b token files, read them back and checksum each one's ids."""
    path = scratch.create_temp_folder(spark, "tokens")
    write_token_files(
        table(spark, data_dir), path, get_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    return sentence_pieces.encode(
        table(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = split_into_pieces(
        table(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return assign_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 Jaccard threshold."""
    return NearDuplicates().components(table(spark, data_dir))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return StupidBackoff().score(table(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license phrases and templates in each document."""
    return scan_licenses(table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = table(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    pieces = sentence_pieces.read_vocabulary(get_tokenizer_path(PIECE_MODEL)).ids
    predictions = fit_languages(docs.filter(~held_out), pieces).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return build_index(vectors).top_k(vectors.filter(col("vec_id") % 20 == 0), k=20)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
three filter stages preserve their input columns. Null text is treated as empty text, and every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

from tagloom.llm.common import settle, get_tokenizer_path, use_small_batches
from tagloom.llm.exact_dedup import find_exact_duplicates
from tagloom.llm.language_id import fit_languages
from tagloom.llm.near_dedup import NearDuplicates
from tagloom.llm.packing import split_into_pieces, assign_pieces
from tagloom.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, is_held_out, table
from tagloom.llm.sentence_pieces import read_vocabulary

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or with a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the input's ``lang`` column, but unlabelled documents can still pass.
    Without training data, only documents with no letters are dropped. Duplicates are preserved.
    """
    piece_ids = read_vocabulary(get_tokenizer_path(PIECE_MODEL)).ids
    model = fit_languages(docs.filter(~is_held_out(docs["doc_id"])), piece_ids)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    use_small_batches(spark)
    return docs.filter(
        model.verdict(spark, docs["text"])["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    This also handles duplicate rows, null ids and ids that appear with multiple texts.
    """
    # Cast the key to its stored type so that the join and dropDuplicates share one shuffle.
    key = struct(docs["doc_id"], xxhash64(docs["text"]))
    key = key.cast("struct<doc_id:long,version:long>").alias("key")
    dedup_results = find_exact_duplicates(docs.select(key, docs["text"]), id_col="key")
    retained_keys = (
        dedup_results.filter("kept").select(col("doc_id").alias("key")).distinct()
    )
    keyed_df = docs.select(key, struct("*").alias("row"))
    retained_df = keyed_df.join(retained_keys.hint("shuffle_hash"), "key", "semi")
    return retained_df.dropDuplicates(["key"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents with no words or a null id are not clustered and are retained. The result is also
    deduplicated on id and text.
    """
    duplicate_ids = (
        NearDuplicates()
        .components(docs)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    retained_df = docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "anti")
    return retained_df.dropDuplicates(["doc_id", "text"]).to(docs.schema)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, sequence id and offset.

    All rows are packed, including duplicates. Empty text produces only the end token.
    """
    chunks = split_into_pieces(docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return assign_pieces(chunks).select(
        *chunks.drop("ids").columns,
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs

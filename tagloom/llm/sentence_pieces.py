"""SentencePiece encoding and decoding of a corpus in a single stage, without a shuffle.

The sentencepiece library is only used to load and validate the model. ``kernels.backtracking``
does the encoding and produces the same token ids as the library, without BOS or EOS tokens.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tagloom.llm.common import broadcast_kernel, select_doc_texts
from tagloom.llm.kernels.arrays import rebatch_by_size
from tagloom.llm.kernels.piece_codec import SPACE_MARK, PieceCodec, Vocabulary

_PROBE_TEXT = "  The unbelievably   quick ﬁrst Ｆox,\tin 1984:\n naïve 東京 \U00020000 "


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read the vocabulary from a SentencePiece model file."""
    model = SentencePieceProcessor(model_file=model_path)
    all_ids = range(model.get_piece_size())
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    normal_ids = [
        i for i in all_ids if not any(is_special(i) for is_special in special_checks)
    ]
    piece_to_id = {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids}
    return Vocabulary(
        size=len(all_ids),
        ids=piece_to_id,
        scores={piece: model.get_score(i) for piece, i in piece_to_id.items()},
        byte_ids=tuple(sorted(filter(model.is_byte, all_ids), key=model.id_to_piece)),
        unknown_id=model.unk_id(),
        unknown_text=model.decode([model.unk_id()]),
        adds_space=model.normalize("a").startswith(SPACE_MARK),
    )


def load_codec(model_path: str) -> PieceCodec:
    """Load the codec for a BPE model with byte fallback and no text normalization.

    Raises ``ValueError`` for any other model, since the token ids could differ from the library's.
    """
    vocabulary = read_vocabulary(model_path)
    if (
        len(vocabulary.byte_ids) == 256
        and set("".join(vocabulary.ids)) <= vocabulary.ids.keys()
    ):
        codec = PieceCodec(vocabulary)
        reference = SentencePieceProcessor(model_file=model_path)
        if codec.encode(pa.array([_PROBE_TEXT])).to_pylist() == [
            reference.encode(_PROBE_TEXT)
        ]:
            return codec
    raise ValueError(
        f"{model_path} is not a BPE model with byte fallback and no normalization"
    )


def encode(
    docs: DataFrame,
    model_path: str,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and an array of token ``ids``.

    Duplicate rows and rows with a null id are kept. Empty text produces an empty array.
    ``with_decoded`` adds the round-tripped text as ``decoded``, so lossy encoding can be detected
    in the same pass.
    """
    codec = broadcast_kernel(docs.sparkSession, load_codec(model_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": codec.value.encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = codec.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_doc_texts(docs, id_col, text_col).mapInArrow(encode_batches, schema)


def decode(
    encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. An array with a null or out-of-vocabulary id
    decodes to null. As in the library, control tokens are skipped and each invalid UTF-8 byte
    becomes a replacement character.
    """
    codec = broadcast_kernel(encoded.sparkSession, load_codec(model_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = codec.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    tokens_df = encoded.select(
        encoded[id_col].cast("long").alias("doc_id"), encoded[ids_col].alias("ids")
    )
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")

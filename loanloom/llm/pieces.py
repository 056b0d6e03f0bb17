"""SentencePiece encoding and decoding of documents. Neither needs a shuffle."""

import os
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import map_texts, map_values
from loanloom.llm.piece_model import read_piece_model
from loanloom.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is encoded once per chunk, so chunks are as large as task memory safely allows.
_CHUNK_BYTES = 5 << 19


def compile_model(path: str | None = None) -> Transducer:
    """Compile a model file into a transducer. Defaults to the 32k model in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return Transducer(read_piece_model(path))


def encode_pieces(
    docs: DataFrame, transducer: Transducer, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each full text and return `keep_cols`, `piece_ids`, `n_pieces` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. It is false when normalization
    changes the text: U+2581 is treated as a space, and some models collapse spaces or remap
    characters. Empty text has no pieces; null text gives null ids, a count of 0 and a true
    `round_trip`. BOS/EOS tokens are not added, and their literal forms are encoded as plain text.
    Output columns overwrite `keep_cols` of the same name. Duplicate rows are all encoded, and empty
    input returns no rows.
    """

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = transducer.encode(texts)
        round_trip = pc.equal(transducer.decode(ids), texts)
        return [ids, pc.list_value_length(ids).fill_null(0), round_trip.fill_null(True)]

    output_schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return map_texts(docs, encode_chunk, output_schema, keep_cols, _CHUNK_BYTES)


def decode_pieces(
    encoded_df: DataFrame,
    transducer: Transducer,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode `piece_ids` and return `keep_cols` and `text`. A null array decodes to null.

    BOS/EOS tokens are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = F.col("piece_ids")
    return map_values(
        encoded_df, ids, lambda x: [transducer.decode(x)], "text string", keep_cols
    )

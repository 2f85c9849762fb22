"""SentencePiece encoding and decoding of full texts, with token ids that match the ``sentencepiece`` package.

The model is compiled once and serialised with the tasks, and no shuffle is needed. Each task splits its texts into
words, whose boundaries no piece crosses, and runs only the distinct words through the transducer.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from ordermart.llm.batches import (
    make_batched_udf,
    to_offsets_and_bytes,
    from_offsets_and_bytes,
    offsets,
    iter_slices,
)
from ordermart.llm.columns import temp_column_name
from ordermart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from ordermart.llm.piece_transducer import PieceTransducer

TEXT_BYTES_PER_BATCH = 4 << 20
LATTICE_BYTES_PER_BATCH = 64 << 10
UNKNOWN_TEXT = " ⁇ "
ENCODED_FIELD_TYPES = {
    "token_ids": "array<int>",
    "n_tokens": "bigint",
    "round_trip": "boolean",
}


class Decoder:
    """The inverse of the transducer: maps token ids to bytes and strips the leading space added by the normaliser."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:-1])
            return (
                {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
                .get(kind, piece.replace(SPACE_MARK, " "))
                .encode()
            )

        # Out-of-vocabulary ids map to the extra entry at the end.
        entries = [*zip(model.pieces, model.types, strict=True), ("", UNKNOWN)]
        unprefixed = [
            (piece.removeprefix(SPACE_MARK) if kind == NORMAL else piece, kind)
            for piece, kind in entries
        ]
        self.size = len(entries)
        self.is_silent = np.array([kind == CONTROL for _, kind in entries])
        self.surfaces = pa.array(
            [
                piece_to_bytes(*entry)
                for entry in entries + (unprefixed if model.adds_prefix else entries)
            ]
        )

    def to_bytes(self, id_lists: pa.Array) -> pa.Array:
        row_offsets = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size - 1)
        non_control_positions = np.append(
            np.flatnonzero(~self.is_silent[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, row_offsets[:-1])
        ]
        ids[first_positions[first_positions < row_offsets[1:]]] += self.size
        byte_offsets, content = to_offsets_and_bytes(self.surfaces.take(ids))
        return from_offsets_and_bytes(content, byte_offsets[row_offsets], pa.binary())

    def to_text(self, id_lists: pa.Array) -> pa.Array:
        texts = [
            text.decode(errors="replace")
            for text in self.to_bytes(id_lists).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _split_words(
    texts: pa.Array, transducer: PieceTransducer
) -> tuple[pa.Array, np.ndarray]:
    """Split the normalised texts before each run of spaces. Return the words and each text's offset into them."""
    text_starts, content = to_offsets_and_bytes(transducer.normaliser.apply(texts))
    is_start = np.zeros(text_starts[-1] + 1, bool)
    if transducer.keeps_words_apart:
        in_space_run = (content == ord(" ")) | (content == SPACE_MARK.encode()[-1])
        is_start[1:-1] = (content[1:] == ord(" ")) & ~in_space_run[:-1]
    is_start[text_starts] = True
    word_starts = np.flatnonzero(is_start)
    return from_offsets_and_bytes(content, word_starts, pa.string()), np.searchsorted(
        word_starts, text_starts
    )


def _encode(texts: pa.Array, transducer: PieceTransducer, decoder: Decoder) -> pa.Array:
    words, first_word_indices = _split_words(texts, transducer)
    words = words.dictionary_encode()
    batches = (
        batch.to_pylist() or [""]
        for batch in iter_slices(words.dictionary, LATTICE_BYTES_PER_BATCH)
    )
    ids, counts = map(
        np.concatenate, zip(*map(transducer.encode, batches), strict=True)
    )
    ids_by_word = pa.ListArray.from_arrays(offsets(counts), ids).take(words.indices)
    row_offsets = ids_by_word.offsets.to_numpy()[first_word_indices]
    id_lists = pa.ListArray.from_arrays(
        row_offsets, ids_by_word.values, mask=texts.is_null()
    )
    round_trip = pc.equal(
        decoder.to_bytes(id_lists), texts.cast(pa.binary())
    ).fill_null(True)
    return pa.StructArray.from_arrays(
        [id_lists, pa.array(np.diff(row_offsets), pa.int64()), round_trip],
        list(ENCODED_FIELD_TYPES),
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to it).

    A text round-trips unless the model's normaliser changes it or it contains the space mark U+2581, which decodes to
    a space. An empty text has no ids. A null text has a null list, 0 tokens and a true ``round_trip``. Special token
    names are encoded as plain text, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are encoded identically.
    """
    encode = partial(_encode, transducer=PieceTransducer(model), decoder=Decoder(model))
    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENCODED_FIELD_TYPES.items()
    )
    temp_col = temp_column_name()
    encoded = docs.withColumn(
        temp_col,
        make_batched_udf(encode, return_schema, TEXT_BYTES_PER_BATCH)(
            make_valid_utf8("text")
        ),
    )
    return (
        encoded.drop(*ENCODED_FIELD_TYPES).select("*", f"{temp_col}.*").drop(temp_col)
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into the text column ``decoded``, which is null for a null list.

    Control tokens produce no output. Unknown, null and out-of-range ids decode to " ⁇ ", and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded", make_batched_udf(Decoder(model).to_text, "string")(col("token_ids"))
    )

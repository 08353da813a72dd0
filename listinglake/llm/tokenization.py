"""SentencePiece encoding and decoding of whole documents, without a shuffle."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from listinglake.llm.execution import (
    apply_batch_udf,
    sanitized_text,
    with_struct_fields,
)
from listinglake.llm.pieces import PieceModel

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model: PieceModel, begin_and_end: bool = True
) -> DataFrame:
    """Add an `ids` column of token IDs, matching the sentencepiece library with sampling disabled.

    Null or empty text yields only the BOS and EOS IDs, or no IDs if `begin_and_end` is false.
    """
    encode = partial(encode_batch, model, begin_and_end=begin_and_end)
    return docs.withColumn(
        "ids",
        apply_batch_udf(docs.sparkSession, encode, "array<int>", sanitized_text()),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` column into a `decoded` column, matching the sentencepiece library.

    A null array decodes to an empty string. Null or out-of-range IDs map to the unknown piece, and
    each byte piece that is not part of a valid character becomes U+FFFD.
    """
    decoded = apply_batch_udf(
        df.sparkSession, partial(decode_batch, model), "string", F.col("ids")
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, model: PieceModel, with_bytes: bool = False
) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces`, using one Python worker per task instead of two.

    `with_bytes` also adds `id_bytes`, the IDs as little-endian unsigned 32-bit integers.
    """
    field_types = {"ids": "array<int>", "decoded": "string"}
    if with_bytes:
        field_types["id_bytes"] = "binary"

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_batch(model, texts)
        columns = [ids, decode_batch(model, ids)]
        if with_bytes:
            values, offsets = flatten_lists(ids)
            columns.append(binary_array(values.astype("<u4"), offsets))
        return pa.StructArray.from_arrays(columns, list(field_types))

    fields = ", ".join(f"{name} {type_}" for name, type_ in field_types.items())
    result = apply_batch_udf(
        docs.sparkSession, round_trip, f"struct<{fields}>", sanitized_text()
    )
    return with_struct_fields(docs, result, field_types)


def encode_batch(
    model: PieceModel, texts: pa.Array, begin_and_end: bool = True
) -> pa.Array:
    ids, offsets = model.encode(texts)
    if begin_and_end:
        special_ids = np.tile([model.begin_id, model.end_id], len(texts))
        ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids)
        offsets = offsets + 2 * np.arange(len(offsets))
    return list_array(ids, offsets)


def decode_batch(model: PieceModel, lists: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ids = lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids < 0) | (ids >= model.size), model.unknown_id, ids)
    data, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    text_offsets = piece_offsets[offsets]
    texts = binary_array(data, text_offsets)

    # Strip the dummy prefix: the leading space of each text's first non-empty piece.
    has_prefix = np.diff(text_offsets) > 0
    first_nonempty = (
        np.searchsorted(piece_offsets, text_offsets[:-1][has_prefix], "right") - 1
    )
    has_prefix[has_prefix] = model.opens_word[ids[first_nonempty]]
    texts = pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array([_ESCAPED_BYTE.sub("�", text) for text in escaped], pa.string())

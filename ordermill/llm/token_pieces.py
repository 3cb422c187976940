"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterable, Iterator
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from ordermill.llm import arrays
from ordermill.llm.workers import returns_memory

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 2**21
WORDS_PER_CALL = 256


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of ``max_tokens``; the last may be shorter.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text yields only ``eos_token_id``. Each row is a separate document regardless of its id.
    No other special tokens are added, and other columns are ignored. The ``tokenizers`` file is read on the driver and
    sent to the executors.

    ``by_word`` encodes each distinct word of a batch only once, which is several times faster. It is only valid for
    tokenizers that drop whitespace and never merge across it.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    @returns_memory
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            text_chunks = list(
                arrays.chunk_texts([batch["text"].fill_null("")], TEXT_BYTES_PER_BATCH)
            )
            row_offset = 0
            for ids, offsets in (_encode_by_word if by_word else _encode_whole)(
                tokenizer, text_chunks
            ):
                doc_ids = batch["doc_id"].slice(row_offset, len(offsets) - 1)
                yield _split_into_pieces(
                    doc_ids,
                    np.insert(ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                row_offset += len(doc_ids)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, schema
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_whole(
    tokenizer: Tokenizer, text_chunks: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's concatenated token ids and the offsets that delimit its texts."""
    for texts in text_chunks:
        id_lists = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
        yield np.fromiter(
            chain.from_iterable(id_lists), ID_TYPE
        ), arrays.sizes_to_offsets([len(ids) for ids in id_lists])


def _encode_by_word(
    tokenizer: Tokenizer, text_chunks: list[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_lists = [pc.ascii_split_whitespace(texts) for texts in text_chunks]
    dict_encoded = pa.chunked_array(
        [words.flatten() for words in word_lists]
    ).dictionary_encode()
    vocabulary = dict_encoded.chunk(0).dictionary

    # Encode many words per call. Words never contain a newline, so it is safe to use as a separator token.
    tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
    word_batches = (
        vocabulary.slice(start, WORDS_PER_CALL).to_pylist()
        for start in range(0, len(vocabulary), WORDS_PER_CALL)
    )
    delimited_ids = np.concatenate(
        [
            np.array(_encode_text(tokenizer, "\n".join([*words, ""])), ID_TYPE)
            for words in word_batches
        ]
    )
    sep_indices = np.flatnonzero(delimited_ids == tokenizer.token_to_id("\n"))
    ids_by_word = pa.LargeListArray.from_arrays(
        np.append(0, sep_indices - np.arange(len(sep_indices))),
        np.delete(delimited_ids, sep_indices),
    )

    for words, codes in zip(word_lists, dict_encoded.chunks):
        ids = ids_by_word.take(codes.indices)
        yield ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_tokens)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * max_tokens, max_tokens)
    offsets = (arrays.sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )

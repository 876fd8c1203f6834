"""SentencePiece encoding and decoding of a corpus, with the tokenizers library as the backend.

Pieces usually do not cross word boundaries. In that case each task keeps a bounded word cache,
encodes only the cache misses of each batch, on several threads, and assembles each text's token ids
from those of its words. Cache misses are also encoded with the SentencePiece library, so parity is
verified for every text.
"""

import operator
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from panelstats.llm.batches import map_arrow_slices, to_strings
from panelstats.llm.piece_model import (
    METASPACE,
    SentencePieceModel,
    disable_normalisation,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
NUM_THREADS = 2
WORDS_PER_CALL = 2**12
WORD_CACHE_BYTES = 8 * 2**20
WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.list_(pa.int32()), "disputed": pa.bool_()}
)
# Texts on which a rebuilt tokenizer must match the SentencePiece library before it is used.
PARITY_TEST_TEXTS = (
    "",
    " ",
    "Plain words, 12345 digits and marks!",
    "  leading,   inner and trailing spaces" + " " * 20,
    "tabs\tand\nline breaks\r\n",
    "Größe, déjà vu, añejo, ﬁne, 東京, Привет, 🦜",
    "<s> </s> <unk> <0x41> ▁marker",
)


class SentencePieceCodec:
    """A rebuilt SentencePiece tokenizer, validated against the original on ``PARITY_TEST_TEXTS``."""

    def __init__(self, model_bytes: bytes, num_threads: int = NUM_THREADS):
        model = SentencePieceModel.parse(model_bytes)
        self._model_file = model_bytes
        self._threads = num_threads
        self._normaliser = model.normaliser()
        self._tokenizer = model.tokenizer()
        self._by_word = model.keeps_within_words()
        self._known = pa.RecordBatch.from_pylist([], WORD_CACHE_SCHEMA)
        self._prefix = " " * model.dummy_prefix
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        self._opens_word = np.array(
            [strip_leading_space and p.text[0] == METASPACE for p in model.pieces]
        )
        for text, matches in zip(
            PARITY_TEST_TEXTS, self.agrees(pa.array(PARITY_TEST_TEXTS))
        ):
            if not matches:
                raise ValueError(
                    f"The rebuilt tokenizer differs from SentencePiece on {text!r}"
                )

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, num_threads: int = NUM_THREADS
    ) -> Self:
        """Load a model file, by default from ``TOKENIZER_DIR``. Executors need no access to it."""
        model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        return cls(model_path.read_bytes(), num_threads)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether all its words match SentencePiece's encoding.

        A null text gives null ids.
        """
        words, text_offsets = self._words(to_strings(texts))
        dict_encoded = words.dictionary_encode()
        cache_indices = pc.index_in(dict_encoded.dictionary, self._known["word"])
        is_cache_miss = cache_indices.is_null()
        new_batches = self._encode_words(dict_encoded.dictionary.filter(is_cache_miss))
        cache = pa.concat_batches([self._known, *new_batches])
        new_indices = pa.array(
            np.arange(self._known.num_rows, cache.num_rows, dtype=np.int32)
        )
        cache_indices = pc.replace_with_mask(
            cache_indices, is_cache_miss, new_indices
        ).take(dict_encoded.indices)
        if cache.nbytes <= WORD_CACHE_BYTES:
            self._known = cache
        ids = cache["ids"].take(cache_indices)
        mismatch_indices = pc.indices_nonzero(
            cache["disputed"].take(cache_indices)
        ).to_numpy()
        ids_per_text = pa.ListArray.from_arrays(
            ids.offsets.take(text_offsets), ids.values, mask=texts.is_null()
        )
        return ids_per_text, np.diff(mismatch_indices.searchsorted(text_offsets)) == 0

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=disable_normalisation(self._model_file)
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        # Disable the library's word cache: its threads keep one per task, even after the task ends.
        self._tokenizer.model._resize_cache(0)
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words.slice(start, WORDS_PER_CALL)
            word_list = chunk.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                word_list, add_special_tokens=False
            )
            actual_ids = [encoding.ids for encoding in encodings]
            expected_ids = self._original.encode(word_list, num_threads=self._threads)
            yield pa.record_batch(
                [chunk, actual_ids, list(map(operator.ne, actual_ids, expected_ids))],
                schema=WORD_CACHE_SCHEMA,
            )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids, preserving nulls. Malformed bytes become U+FFFD."""
        flat_ids = ids.flatten()
        surfaces = self._surfaces.take(flat_ids).fill_null(b"")
        token_offsets = np.frombuffer(
            surfaces.buffers()[1], np.int64, len(flat_ids) + 1
        )
        data = memoryview(surfaces.buffers()[2])
        text_offsets = token_offsets[
            np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]
        ]
        starts = text_offsets[:-1].copy()
        is_nonempty = np.diff(text_offsets) > 0
        first_token_indices = (
            np.searchsorted(token_offsets, starts[is_nonempty], side="right") - 1
        )
        starts[is_nonempty] += self._opens_word[
            flat_ids.take(first_token_indices).to_numpy()
        ]
        return [
            str(data[start:end], "utf-8", "replace") if is_valid else None
            for start, end, is_valid in zip(
                starts, text_offsets[1:], ids.is_valid().to_pylist()
            )
        ]

    def agrees(self, texts: pa.Array) -> list[bool]:
        """Return whether the token ids and decoded output of each full text match SentencePiece."""
        reference = SentencePieceProcessor(model_proto=self._model_file)
        ids, _ = self.encode(texts.fill_null(""))
        reference_ids = reference.encode(to_strings(texts), num_threads=self._threads)
        return [
            actual == expected and text == reference.decode(expected)
            for actual, expected, text in zip(
                ids.to_pylist(), reference_ids, self.decode(ids)
            )
        ]

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts before each run of spaces; return words and per-text offsets."""
        if self._normaliser:
            texts = map(self._normaliser.normalize_str, texts)
        text_bytes = [
            (text and self._prefix + text).replace(METASPACE, " ").encode()
            for text in texts
        ]
        data = b"".join(text_bytes)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ), word_offsets.searchsorted(text_offsets)


def encode_pieces(
    docs: DataFrame, codec: SentencePieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each document as SentencePiece token ids.

    Returns the ``keep`` columns, ``token_ids``, ``n_tokens``, ``parity`` and ``round_trips``.
    ``parity`` is true if the SentencePiece library encodes every normalised word identically.
    ``round_trips`` is true if the ids decode to the exact input, which a model's normaliser or a
    literal ``▁`` can prevent. An empty text has no ids. A null text has null ids and 0 tokens.
    Rows are encoded independently, without truncation or BOS/EOS tokens. Empty input gives an
    empty result.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        ids, parity = codec.encode(texts)
        round_trips = pc.equal(
            pa.array(codec.decode(ids), texts.type), texts
        ).fill_null(True)
        n_tokens = ids.value_lengths().fill_null(0)
        return {
            "token_ids": ids,
            "n_tokens": n_tokens,
            "parity": parity,
            "round_trips": round_trips,
        }

    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trips boolean"
    return map_arrow_slices(docs, encode_batch, schema, keep=keep)


def decode_pieces(
    encoded_df: DataFrame, codec: SentencePieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``keep`` columns with the decoded ``text``.

    A null list gives a null text. Null and control ids within a list are skipped, and an
    out-of-vocabulary id fails the job.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"text": codec.decode(batch["token_ids"])}

    return map_arrow_slices(
        encoded_df, decode_batch, "text string", ["token_ids"], keep
    )


def check_parity(
    docs: DataFrame, codec: SentencePieceCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and an ``agrees`` flag for parity with the SentencePiece library.

    This slower check compares full texts, so it also covers the normaliser and the decoder.
    """
    return map_arrow_slices(
        docs,
        lambda batch: {"agrees": codec.agrees(batch["text"])},
        "agrees boolean",
        keep=keep,
    )

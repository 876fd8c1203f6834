"""Parse a SentencePiece model file and convert it to ``tokenizers`` components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

METASPACE = "▁"
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
PIECES, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """A parsed SentencePiece model. A piece's token id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a unigram or BPE model. Raise ``ValueError`` if it is invalid or unsupported."""
        try:
            fields = list(_iter_protobuf_fields(data))
            pieces = [
                _parse_piece(value)
                for field_number, value in fields
                if field_number == PIECES
            ]
            trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(TRAINER, b"")))
            normaliser_spec = dict(
                _iter_protobuf_fields(dict(fields).get(NORMALISER, b""))
            )
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("This is not a SentencePiece model") from error
        algorithm = trainer_spec.get(ALGORITHM, UNIGRAM)
        uses_metaspace_prefix = normaliser_spec.get(
            ESCAPE_SPACES, True
        ) and not trainer_spec.get(SPACE_AS_SUFFIX)
        if not pieces or algorithm not in (UNIGRAM, BPE) or not uses_metaspace_prefix:
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        return cls(
            pieces,
            algorithm,
            bool(trainer_spec.get(BYTE_FALLBACK)),
            trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
            normaliser_spec.get(CHARACTER_MAP, b""),
            bool(normaliser_spec.get(DUMMY_PREFIX, True)),
            bool(normaliser_spec.get(SQUEEZE_SPACES, True)),
        )

    def texts(self, *kinds: PieceType) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind in kinds]

    def keeps_within_words(self) -> bool:
        """Return whether no piece crosses the boundary between a word and the following spaces."""
        tokens = self.texts(PieceType.NORMAL, PieceType.USER_DEFINED)
        return METASPACE in tokens and not any(
            METASPACE in t.lstrip(METASPACE) for t in tokens
        )

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build the character map and extra-whitespace normaliser, or None if neither is used."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {METASPACE}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text. Control and byte pieces never match literally."""
        steps = [
            pre_tokenizers.Metaspace(METASPACE, prepend_scheme="never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        symbols = (
            text.replace(METASPACE, " ") for text in self.texts(PieceType.USER_DEFINED)
        )
        tokenizer.add_tokens([AddedToken(text, normalized=False) for text in symbols])
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {
            PieceType.UNKNOWN: self.unknown_surface,
            PieceType.CONTROL: b"",
        }
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceType.BYTE
                else special_surfaces.get(kind, text.replace(METASPACE, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def _names(self) -> list[str]:
        # The model's input never contains spaces, so a leading space stops a token from matching.
        prefixes = dict.fromkeys(
            (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED), " "
        )
        return [
            (
                text.replace(METASPACE, " ")
                if kind == PieceType.USER_DEFINED
                else prefixes.get(kind, "") + text
            )
            for text, _, kind in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        vocab = [
            (token, piece.score) for token, piece in zip(self._names(), self.pieces)
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by descending score.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # Equal scores merge left to right, so break ties in favour of the longer left piece.
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        tokens = self._names()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def disable_normalisation(data: bytes) -> bytes:
    """Append settings that disable normalisation; later protobuf fields override earlier ones."""
    settings = bytes(
        [CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, SQUEEZE_SPACES << 3, 0]
    )
    return data + bytes([NORMALISER << 3 | 2, len(settings)]) + settings


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    return Piece(str(fields[TEXT], "utf-8"), score, fields.get(KIND, PieceType.NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs, with varints as ints and all other values as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            (value,) = struct.unpack_from(f"{size}s", message, offset)
            offset += size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i in range(10):
        value |= (message[offset + i] & 0x7F) << 7 * i
        if message[offset + i] < 0x80:
            break
    return value, offset + i + 1

"""Apply and invert fill-in-the-middle (FIM), which moves a random span of each text to its end.

FIM teaches a left-to-right model to generate the text between a prefix and a suffix (Bavarian et
al., 2022). Each batch is processed as a single byte array, with no per-row loop. The three parts of
a text each move by a constant displacement, so recording the displacement deltas at part boundaries
and taking a cumulative sum gives every byte's output offset. One scatter builds the outputs, and a
gather over the same offsets restores the original texts. No shuffle is required.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, conv, lit, sha2, when
from pyspark.sql.types import StructType

from panelstats.llm.batches import map_arrow_slices
from panelstats.llm.carried import PassthroughColumns
from panelstats.llm.vectors import to_matrix
from panelstats.llm.words import WHITESPACE_CODE_POINTS

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN_FORMAT = "plain"
# Output order of the parts in each FIM format.
FIM_PART_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FIM_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, text string"
)


def _line_start_mask(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_space = np.isin(data, WHITESPACE_CODE_POINTS)
    return np.roll(is_space, 1) & ~is_space


def _char_start_mask(data: np.ndarray) -> np.ndarray:
    return data & 0b11000000 != 0b10000000


UNIT_START_MASKS = {
    "line": _line_start_mask,
    "word": _word_start_mask,
    "character": _char_start_mask,
}


@dataclass(frozen=True)
class FimConfig:
    """Settings for the fill-in-the-middle transformation.

    Texts are split at ``unit`` boundaries: lines or words, including their trailing delimiters, or
    characters. ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix
    first. ``markers`` are the sentinel tokens that precede the prefix, middle and suffix. They must
    not be able to overlap, or the output would be ambiguous.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 7

    def __post_init__(self):
        if self.unit not in UNIT_START_MASKS:
            raise ValueError(
                f"The unit is one of {', '.join(UNIT_START_MASKS)}, not {self.unit!r}"
            )
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        suffixes = (
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        )
        if has_nested_marker or any(
            marker.startswith(suffix)
            for suffix, marker in product(suffixes, self.markers)
        ):
            raise ValueError(f"The markers {self.markers} can overlap")

    def plan(self) -> dict[str, Column]:
        """Derive each row's ``form`` and two split-point ``draws`` from a SHA-256 of seed and ID."""
        digest = sha2(concat(lit(f"{self.seed}:"), col("doc_id").cast("string")), 256)
        draws = [
            conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
        ]
        is_selected = (col("text") != "") & (draws[2] % 100 < self.percent)
        for marker in self.markers:
            is_selected &= ~col("text").contains(marker)
        fim_format = when(draws[3] % 100 < self.spm_percent, "spm").otherwise("psm")
        split_draws = array(*(coalesce(draw, lit(0)) for draw in draws[:2]))
        return {
            "form": when(is_selected, fim_format).otherwise(PLAIN_FORMAT),
            "draws": split_draws,
        }


def move_middles(
    docs_df: DataFrame,
    infilling: FimConfig = FimConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply FIM to each document, returning the ``keep`` columns and those in ``FIM_SCHEMA``.

    ``form`` is ``psm`` or ``spm`` according to the order of the parts, any of which may be empty.
    It is ``plain``, with the text unchanged and both lengths null, if the text is not sampled, is
    empty, already contains a marker, or has a null ID. Null text is treated as empty, and texts are
    never truncated. The result depends only on the seed, ID and text, so it is deterministic across
    duplicate rows and task retries. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(keep, StructType.fromDDL(FIM_SCHEMA).names)
    planned_df = docs_df.select("doc_id", "text", *passthrough.columns()).withColumns(
        infilling.plan()
    )
    batch_fn = partial(_apply_fim_batch, infilling=infilling)
    input_cols = ["text", "form", "draws"]
    return passthrough.result(
        map_arrow_slices(
            planned_df, batch_fn, FIM_SCHEMA, input_cols, passthrough.aliases
        )
    )


def invert_fim(
    df: DataFrame, infilling: FimConfig = FimConfig(), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the original text, restored from only ``text`` and ``form``.

    The restored text is null if the input was null, or if its markers are missing or out of order.
    Any ``form`` other than ``psm`` or ``spm``, including null, leaves the text unchanged.
    """
    batch_fn = partial(_invert_fim_batch, markers=infilling.markers)
    return map_arrow_slices(df, batch_fn, "text string", ["text", "form"], keep)


def _apply_fim_batch(batch: pa.RecordBatch, infilling: FimConfig) -> dict:
    data, offsets = _to_utf8_buffer(batch["text"].fill_null(""))
    is_start = np.append(UNIT_START_MASKS[infilling.unit](data), True)
    is_start[offsets] = True
    unit_starts = np.flatnonzero(is_start)
    first_unit_indices = unit_starts.searchsorted(offsets)
    unit_counts = np.diff(first_unit_indices)
    split_points = np.sort(to_matrix(batch["draws"]) % (unit_counts[:, None] + 1))
    part_bounds = np.column_stack(
        [
            offsets[:-1],
            unit_starts[first_unit_indices[:-1, None] + split_points],
            offsets[1:],
        ]
    )

    layout = _FimLayout(batch["form"], infilling.markers)
    target_starts, output_bounds = layout.targets(np.diff(part_bounds))
    output = np.empty(output_bounds[-1], np.uint8)
    output[_compute_output_offsets(np.diff(part_bounds), target_starts)] = data
    for marker, part_starts in zip(layout.markers, target_starts[layout.marked].T):
        output[part_starts[:, None] + np.arange(-len(marker), 0)] = list(marker)

    char_counts = np.diff(
        part_bounds - np.flatnonzero(~_char_start_mask(data)).searchsorted(part_bounds)
    )
    return {
        "n_units": unit_counts,
        "form": batch["form"],
        "prefix_chars": pa.array(char_counts[:, PREFIX], mask=~layout.marked),
        "middle_chars": pa.array(char_counts[:, MIDDLE], mask=~layout.marked),
        "text": _from_utf8_buffer(output, output_bounds),
    }


def _invert_fim_batch(batch: pa.RecordBatch, markers: Sequence[str]) -> dict:
    fim_texts = batch["text"].fill_null("")
    layout = _FimLayout(batch["form"], markers)
    data, offsets = _to_utf8_buffer(fim_texts)
    marker_starts = np.column_stack(
        [pc.find_substring(fim_texts, marker) for marker in markers]
    )
    sizes = layout.sizes(marker_starts * layout.marked[:, None], np.diff(offsets))
    is_well_formed = (sizes >= 0).all(axis=1) & (
        (sizes + layout.gaps).sum(axis=1) == np.diff(offsets)
    )
    sizes *= is_well_formed[:, None]
    part_starts = (
        offsets[:-1, None] + (marker_starts + layout.gaps) * layout.marked[:, None]
    )
    texts = _from_utf8_buffer(
        data[_compute_output_offsets(sizes, part_starts)],
        np.r_[0, sizes.sum(axis=1).cumsum()],
    )
    return {
        "text": pc.if_else(
            pc.and_(batch["text"].is_valid(), is_well_formed), texts, None
        )
    }


class _FimLayout:
    """Byte layout of the FIM outputs. Arrays have one row per text and one column per part."""

    def __init__(self, formats: pa.Array, markers: Sequence[str]):
        format_indices = (
            pc.index_in(formats, pa.array(FIM_PART_ORDERS, formats.type))
            .fill_null(len(FIM_PART_ORDERS))
            .to_numpy()
        )
        self._order = np.array([*FIM_PART_ORDERS.values(), (PREFIX, MIDDLE, SUFFIX)])[
            format_indices
        ]
        self.marked = format_indices < len(FIM_PART_ORDERS)
        self.markers = [marker.encode() for marker in markers]
        self.gaps = np.outer(self.marked, [len(marker) for marker in self.markers])

    def targets(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the part start offsets and text bounds in the output buffer, given part sizes."""
        ends = self._in_output_order(sizes + self.gaps).cumsum().reshape(sizes.shape)
        return self._in_text_order(ends) - sizes, np.r_[0, ends[:, -1]]

    def sizes(self, marker_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the part sizes from the marker offsets and output lengths."""
        spans = np.diff(self._in_output_order(marker_starts), append=lengths[:, None])
        return self._in_text_order(spans) - self.gaps

    def _in_output_order(self, values: np.ndarray) -> np.ndarray:
        return np.take_along_axis(values, self._order, axis=1)

    def _in_text_order(self, values: np.ndarray) -> np.ndarray:
        return np.take_along_axis(values, self._order.argsort(axis=1), axis=1)


def _compute_output_offsets(sizes: np.ndarray, target_starts: np.ndarray) -> np.ndarray:
    """Map each source byte to its output offset. Deltas of empty parts accumulate at one index."""
    source_offsets = np.r_[0, sizes.cumsum()]
    deltas = np.ones(source_offsets[-1] + 1, np.int64)
    np.add.at(
        deltas,
        source_offsets[:-1],
        np.diff(target_starts.ravel() - source_offsets[:-1], prepend=1),
    )
    return np.cumsum(deltas, out=deltas)[:-1]


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary_array.offset :][
        : len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)

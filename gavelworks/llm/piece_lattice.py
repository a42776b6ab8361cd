"""SentencePiece segmentation as a best-path problem in the max-plus semiring.

A path is a sequence of pieces covering the normalised text. A transition is weighted by its
piece's score if the model preserves the boundary with the previous piece when encoding just that
pair, and by minus infinity otherwise. For a unigram model the best path is the Viterbi path. For
a BPE model only the path produced by the merges is finite (Berglund and van der Merwe, 2023).

The state at a boundary is the last piece that starts before it. Each chunk therefore defines a
transfer matrix from its entry states to its exit states. The matrix product is associative, so
any grouping gives the best path through the full text.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_CALL = 10_000

# Concatenated protobuf messages are merged on parsing. Appending these bytes sets the normaliser's
# add_dummy_prefix and remove_extra_whitespaces fields to false, so text is encoded as is.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x04\x18\x00\x20\x00"

# A state packs a piece's length into this many low bits, and its offset in the full text above.
_LENGTH_BITS = 16

# A sparse transfer matrix, storing finite entries as (entry state, exit state, best score).
Matrix = list[tuple[int, int, float]]


class Chunk(NamedTuple):
    """The slice ``text[begin:end]``, where ``text`` starts at ``offset`` in the full text and
    includes up to the maximum piece length of context on each side."""

    text: str
    offset: int
    begin: int
    end: int


class PieceModel:
    """A SentencePiece model loaded from its serialised bytes."""

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        self.normalise = processor.normalize
        self._added_space = " " if processor.normalize("a") != "a" else ""
        self._unknown = processor.unk_id()
        self._scores: dict[str, float] = {}
        surfaces = []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(processor.vocab_size())))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or piece_id == self._unknown:
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE, " ").encode())
                self._scores[piece] = processor.get_score(piece_id)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._longest = max(map(len, self._scores))
        self._joined = {a + b for piece in self._scores for a, b in pairwise(piece)}
        self._spans_words = any(a != _SPACE and b == _SPACE for a, b in self._joined)
        self._segment = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALISER_SPEC
        ).encode
        self._ids = lru_cache(1 << 16)(self._segment)

    def encode(self, normalised_texts: Sequence[str]) -> pa.ListArray:
        """Encode normalised texts as ids. No piece spans words, so each word is segmented once."""
        words, text_offsets = self._words(pa.array(normalised_texts, pa.large_string()))
        encoded = words.dictionary_encode()
        lengths, flat_ids = array("i", [0]), array("i")
        for start in range(0, len(encoded.dictionary), _WORDS_PER_CALL):
            batch = encoded.dictionary.slice(start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            batch_ids = self._segment(batch.tolist(), num_threads=1)
            lengths.extend(map(len, batch_ids))
            flat_ids.extend(chain.from_iterable(batch_ids))
        ids_by_word = pa.ListArray.from_arrays(
            np.cumsum(lengths, dtype=np.int32), np.array(flat_ids)
        )
        ids = ids_by_word.take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode lists of ids to texts. Null and out-of-range ids map to the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        pieces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(valid_ids))
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self._added_space)
            for text in joined
        ]

    def chunks(self, text: str, size: int) -> list[Chunk]:
        """Normalise a text and split it every ``size`` characters, ignoring piece boundaries."""
        normalised, chunks = self.normalise(text), []
        for begin in range(0, max(1, len(normalised)), size):
            offset = max(0, begin - self._longest)
            end = min(len(normalised), begin + size)
            with_context = normalised[offset : end + self._longest]
            chunks.append(Chunk(with_context, offset, begin - offset, end - offset))
        return chunks

    def transfer(self, chunk: Chunk) -> Matrix:
        """Compute the chunk's transfer matrix: the best score for each entry and exit state.

        All paths coincide between the first and last forced boundary (one that no piece can span).
        That segment would add the same constant to every entry, so it is deferred to the backtrace.
        """
        text, offset, begin, end = chunk
        # Best scores, keyed by the last piece's end, then its start, then the entry state.
        paths: dict[int, dict[int, dict[int, float]]] = defaultdict(dict)
        if not begin:
            paths[0][0] = {0: 0.0}
        for start in range(begin):
            for stop in self._piece_ends(text, start):
                if stop >= begin:
                    paths[stop][start] = {_state(offset + start, stop - start): 0.0}

        pos = begin
        while pos < end:
            incoming = paths.pop(pos, {})
            if is_forced_boundary := self._is_sure_cut(text, pos):
                pos = next(
                    i for i in range(end - 1, -1, -1) if self._is_sure_cut(text, i)
                )
            for stop in self._piece_ends(text, pos):
                piece, best_scores = text[pos:stop], {}
                for start, scores in incoming.items():
                    if is_forced_boundary or self._stay_apart(text[start:pos], piece):
                        for entry, score in scores.items():
                            total = score + self._scores.get(piece, 0.0)
                            best_scores[entry] = max(
                                best_scores.get(entry, -math.inf), total
                            )
                if best_scores:
                    paths[stop][pos] = best_scores
            pos += 1
        return [
            (entry, _state(offset + start, stop - start), score)
            for stop, by_start in paths.items()
            for start, scores in by_start.items()
            for entry, score in scores.items()
        ]

    def backtrace(
        self, chunks: Sequence[Chunk], states: Sequence[tuple[int, int]]
    ) -> list:
        """Return the ids of the pieces that start in each chunk, given its entry and exit states.

        Any segment of the best path is also the best path for its own text.
        """
        segments, skip_counts = [], []
        for chunk, state_pair in zip(chunks, states):
            (first, first_length), (last, last_length) = (
                divmod(s, 1 << _LENGTH_BITS) for s in state_pair
            )
            segments.append(
                chunk.text[first - chunk.offset : last + last_length - chunk.offset]
            )
            skip_counts.append(len(self._ids(segments[-1][:first_length])))
        return [
            ids.values[skip:].to_numpy()
            for ids, skip in zip(self.encode(segments), skip_counts)
        ]

    def _words(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split before runs of spaces; return zero-copy words and each text's first word index."""
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            first, second, third = _SPACE.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), data_buffer
        )
        return words, np.searchsorted(bounds, offsets)

    def _piece_ends(self, text: str, start: int) -> Iterator[int]:
        """Yield end offsets for one character (byte fallback if needed) and each reachable piece."""
        yield start + 1
        for stop in range(start + 2, min(len(text), start + self._longest) + 1):
            if (
                text[start:stop] in self._scores
                and len(self._ids(text[start:stop])) == 1
            ):
                yield stop

    def _is_sure_cut(self, text: str, pos: int) -> bool:
        return not pos or text[pos - 1 : pos + 1] not in self._joined

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._ids(left + right) == self._ids(left) + self._ids(right)


def boundary_states(matrices: Sequence[Matrix]) -> list[tuple[int, int]]:
    """Return the best path's entry and exit states for each chunk of a text."""
    (entry, _), (_, exits) = max(
        _max_plus_product(matrices).items(), key=lambda item: item[1]
    )
    return list(zip([entry, *exits], exits))


def _max_plus_product(
    matrices: Sequence[Matrix],
) -> dict[tuple[int, int], tuple[float, tuple[int, ...]]]:
    """Compute the max-plus product by balanced tree reduction, tracking each entry's state path."""
    if len(matrices) == 1:
        return {(entry, exit): (score, (exit,)) for entry, exit, score in matrices[0]}
    half = len(matrices) // 2
    right_by_entry = defaultdict(list)
    for (middle, exit), (score, states) in _max_plus_product(matrices[half:]).items():
        right_by_entry[middle].append((exit, score, states))
    best_paths = {}
    for (entry, middle), (score, states) in _max_plus_product(matrices[:half]).items():
        for exit, right_score, right_states in right_by_entry[middle]:
            path = (score + right_score, states + right_states)
            best_paths[entry, exit] = max(best_paths.get((entry, exit), path), path)
    return best_paths


def _state(start: int, length: int) -> int:
    return start << _LENGTH_BITS | length

"""N-best SentencePiece encoding and decoding.

Every path splits at byte boundaries that no piece can span, so a text's lattice is a sequence of small
chunks. The forward pass runs once per distinct chunk in a batch. The N best paths can deviate from the
best path only in the N - 1 chunks with the smallest score margins, so the backward search visits only those.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pickpost.llm.arrays.lattice import Lattice, PieceTrie
from pickpost.llm.arrays.ragged import (
    Ragged,
    split_distinct_chunks,
    slice_by_size,
    concat_parts,
    split_text_batches,
)

# SentencePiece's whitespace marker.
SPACE_MARK = "\u2581"

# Scores are quantised to integer multiples of this step.
SCORE_STEP = 1e-6

# Number of token ids a task decodes at a time.
SLICE_IDS = 1 << 20

EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
ALTERNATIVE_TYPE = pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
ENCODED_SCHEMA = (
    "doc_id bigint, ids array<int>, score double, alternatives array<struct<"
    "score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>, lossless boolean"
)


@dataclass(frozen=True)
class PieceModel:
    proto: bytes
    trie: PieceTrie
    surfaces: pa.BinaryArray
    unknown: int
    prefix: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model with byte fallback from a local file on the driver.

        Unigram scores are already log-probabilities. BPE models only rank pieces by frequency,
        so their probabilities are estimated from the ranks using Zipf's law.
        """
        proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        ids = list(range(len(model)))
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot encode every text"
            )
        is_control_or_unused = np.logical_or(
            model.is_control(ids), model.is_unused(ids)
        )
        is_regular = ~(
            is_control_or_unused | model.is_unknown(ids) | model.is_byte(ids)
        )
        surfaces = [
            piece.replace(SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        piece_to_id = {
            surfaces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_regular).tolist()
        }

        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / np.where(is_regular, is_regular.cumsum(), len(ids))
            scores = np.log(weights / weights.sum())
        scores[byte_ids] = scores[is_regular].min()
        special_surfaces = {
            piece_id: b"" for piece_id in np.flatnonzero(is_control_or_unused).tolist()
        }
        special_surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        special_surfaces[model.unk_id()] = "\ufffd".encode()
        return cls(
            proto,
            PieceTrie.of(
                piece_to_id, byte_ids, np.round(scores / SCORE_STEP).astype(np.int64)
            ),
            pa.array(
                [special_surfaces.get(piece_id, surfaces[piece_id]) for piece_id in ids]
            ),
            model.unk_id(),
            " " if model.normalize("a").startswith(SPACE_MARK) else "",
        )

    def encode(self, docs: DataFrame, n_best: int = 4) -> DataFrame:
        """Return each row's ``doc_id``, best segmentation (``ids``) and log-probability (``score``).

        ``alternatives`` holds up to ``n_best - 1`` next-best segmentations of the full text, best first,
        each as a ``score`` and the ``edits`` to apply to ``ids``. Ties are broken deterministically.
        ``lossless`` indicates that decoding reproduces the original text, which holds unless the
        model's normalisation changes it. Null or empty text yields no ids and a score of 0.
        """
        if n_best < 1:
            raise ValueError("count must be at least 1")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=self.proto)
            for batch in split_text_batches(batches):
                texts = batch["text"].fill_null("")
                normalised = [
                    self._normalised(processor, text) for text in texts.to_pylist()
                ]
                ids, scores, alternatives = self._segment(
                    Ragged.of_texts(pa.array(normalised)), n_best
                )
                lossless = pc.equal(self._spell(ids), texts.cast(pa.binary()))
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        ids.to_lists(),
                        scores * SCORE_STEP,
                        alternatives,
                        lossless,
                    ],
                    ["doc_id", "ids", "score", "alternatives", "lossless"],
                )

        return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            encode_batches, ENCODED_SCHEMA
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control pieces are omitted. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            parts = []
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, SLICE_IDS):
                raw_ids = (
                    id_lists[row_slice].flatten().fill_null(self.unknown).to_numpy()
                )
                valid_ids = np.where(
                    (raw_ids >= 0) & (raw_ids < len(self.surfaces)),
                    raw_ids,
                    self.unknown,
                )
                parts.append(
                    self._spell(Ragged.of_lengths(valid_ids, lengths[row_slice]))
                )
            return pa.concat_arrays(parts)

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )

    def _normalised(self, processor: SentencePieceProcessor, text: str) -> str:
        """Normalise text, keeping literal whitespace markers distinct from spaces where possible."""
        normalised = processor.normalize(text).replace(SPACE_MARK, " ")
        preserve_markers = (
            SPACE_MARK in text
            and normalised == self.prefix + text.replace(SPACE_MARK, " ")
        )
        return self.prefix + text if preserve_markers else normalised

    def _spell(self, ids: Ragged) -> pa.BinaryArray:
        decoded = concat_parts(ids, self.surfaces).to_binary()
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), without_prefix, decoded)

    def _segment(
        self, texts: Ragged, n_best: int
    ) -> tuple[Ragged, np.ndarray, pa.Array]:
        chunks, chunk_ids = split_distinct_chunks(
            texts, self.trie.forced_cuts(texts.values)
        )
        lattice = Lattice(self.trie, Ragged.of_texts(chunks))
        scores = chunk_ids.sums(lattice.scores[chunk_ids.values])
        alternatives = [
            _find_next_best_paths(lattice, row, score, n_best)
            for row, score in zip(chunk_ids, scores)
        ]
        ids = concat_parts(chunk_ids, lattice.best.to_binary(), np.int32)
        return ids, scores, pa.array(alternatives, pa.list_(ALTERNATIVE_TYPE))


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Return one ``doc_id, rank, score, ids`` row per segmentation, where rank 1 is the best."""
    edited_ids_expr = """aggregate(reverse(path.edits), ids, (so_far, edit) -> concat(
        slice(so_far, 1, edit.start), edit.ids, slice(so_far, edit.start + edit.length + 1, size(so_far))))"""
    paths_expr = (
        "array_prepend(alternatives, named_struct('score', score, 'edits', array()))"
    )
    exploded_df = encoded_df.selectExpr(
        "doc_id", "ids", f"posexplode({paths_expr}) AS (place, path)"
    )
    return exploded_df.selectExpr(
        "doc_id", "place + 1 AS rank", "path.score", f"{edited_ids_expr} AS ids"
    )


def _find_next_best_paths(
    lattice: Lattice, chunk_ids: np.ndarray, best_score: int, n_best: int
) -> list[tuple]:
    """Return the next-best paths through a text's chunks as ``(score, edits)`` tuples."""
    lengths = lattice.best.bounds[chunk_ids + 1] - lattice.best.bounds[chunk_ids]
    candidates = np.sort(
        np.argsort(lattice.margins[chunk_ids], kind="stable")[: n_best - 1]
    )
    spans = list(
        zip(
            (lengths.cumsum() - lengths)[candidates].tolist(),
            lengths[candidates].tolist(),
        )
    )
    (_, best_path), *alternatives = lattice.paths(
        chunk_ids[candidates].tolist(), n_best
    )

    def compute_edits(path: list[list[int]]) -> list[tuple]:
        return [
            (*span, new) for span, old, new in zip(spans, best_path, path) if new != old
        ]

    return [
        ((best_score - loss) * SCORE_STEP, compute_edits(path))
        for loss, path in alternatives
    ]

"""SentencePiece encoding and decoding. Token ids match the library's for both unigram and BPE models."""

from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pairsim.llm.piece_lattice import NO_PIECE, PieceLattice
from pairsim.llm.texts import to_code_points, lengths_to_offsets, text_udf
from pairsim.llm.words import split_into_words, encode_deduplicated

SPACE_SYMBOL = "▁"

# The lattice search allocates several per-character arrays, so it uses smaller batches than the other operators.
BATCH_BYTES = 2**20

# The first code points that take one, two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


@dataclass
class PieceModel:
    """A unigram or BPE model loaded by `load_piece_model`. `surfaces` maps each id to its decoded bytes."""

    definition: bytes
    merges: bool
    leading_blank: bool
    unknown_id: int
    ids: dict[str, int] = field(default_factory=dict)
    scores: dict[str, float] = field(default_factory=dict)
    byte_ids: dict[int, int] = field(default_factory=dict)
    surfaces: list[bytes] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _lattice(self) -> PieceLattice:
        return PieceLattice(self.scores, self.merges)

    @cached_property
    def _joinable(self) -> pa.Array:
        """The character bigrams that occur in any piece, packed into integers."""
        bigrams = {
            ord(left) << 21 | ord(right)
            for piece in self.ids
            for left, right in pairwise(piece)
        }
        return pa.array(bigrams, pa.int64())

    @cached_property
    def _alphabet(self) -> list[int]:
        return [ord(piece) for piece in self.ids if len(piece) == 1]

    @cached_property
    def _lattice_ids(self) -> np.ndarray:
        return np.array(
            [self.ids.get(piece, self.unknown_id) for piece in self._lattice.pieces],
            np.int32,
        )

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        return pa.array(self.surfaces, pa.binary())

    def _encode_stretches(self, segments: pa.LargeStringArray) -> pa.ListArray:
        """Encode text segments. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        code_points, offsets = to_code_points(segments)
        best_pieces = self._lattice.best_pieces(code_points, offsets)
        ids = self._lattice_ids[best_pieces]
        counts = (best_pieces != NO_PIECE).astype(np.int64)
        unknown = np.flatnonzero((ids == self.unknown_id) & (best_pieces != NO_PIECE))
        if self.byte_ids:
            counts[unknown] = np.searchsorted(
                UTF8_LENGTH_BOUNDARIES, code_points[unknown], side="right"
            )
            ids = np.repeat(ids, counts)
            unknown_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
            ids[ids == self.unknown_id] = [*map(self.byte_ids.get, unknown_bytes)]
        else:
            counts[unknown] = np.isin(unknown, offsets) | ~np.isin(unknown - 1, unknown)
            ids = np.repeat(ids, counts)
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalized = pa.array(
            map(self._normalizer.normalize, texts.to_pylist()), pa.string()
        )
        code_points, offsets = to_code_points(normalized)
        # Every lattice path splits at a bigram that occurs in no piece, so the segments can be searched independently.
        is_joinable = pc.is_in(
            code_points[:-1].astype(np.int64) << 21 | code_points[1:], self._joinable
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~is_joinable.to_numpy(zero_copy_only=False)
        if not self.byte_ids:
            # Consecutive unknown characters form a single piece.
            is_known = np.isin(code_points, self._alphabet)
            is_boundary[1:-1] &= is_known[:-1] | is_known[1:]
        is_boundary[offsets] = True
        return encode_deduplicated(
            split_into_words(code_points, offsets, is_boundary), self._encode_stretches
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Control ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        prefix = " " if self.leading_blank else ""
        return pa.array(
            [
                raw.decode(errors="replace").removeprefix(prefix)
                for raw in joined.to_pylist()
            ],
            pa.string(),
        )


def load_piece_model(path: str | Path) -> PieceModel:
    """Read a SentencePiece `.model` file."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in proto.pieces
        )
    ):
        raise ValueError(
            "only unigram and BPE models with leading blanks and no user-defined pieces are supported"
        )
    strip_leading_space = (
        normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    )
    model = PieceModel(
        serialized,
        trainer.model_type == TrainerSpec.BPE,
        strip_leading_space,
        trainer.unk_id,
    )
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            model.ids[entry.piece], model.scores[entry.piece] = piece_id, entry.score
            model.surfaces.append(entry.piece.replace(SPACE_SYMBOL, " ").encode())
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece[1:-1], 16)
            model.byte_ids[byte] = piece_id
            model.surfaces.append(bytes([byte]))
        else:
            model.surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    return model


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace `ids`, `n_tokens` and `round_trip`, which is true if decoding the ids reproduces the text.

    The round trip fails if normalization changes the text or the text contains a literal U+2581, which SentencePiece
    treats as a space. Null and empty texts produce no ids. Ties between paths are broken by the longest final piece.
    All rows and other columns are preserved, and no shuffle is required. A worker needs about 21 bytes per character
    of its longest text.
    """

    def encode(texts: pa.StringArray) -> pa.StructArray:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(model.decode(ids), texts)], ["ids", "round_trip"]
        )

    encoded = text_udf(
        encode, "STRUCT<ids: ARRAY<INT>, round_trip: BOOLEAN>", BATCH_BYTES
    )("text")
    n_tokens = F.size(encoded["ids"]).cast("long")
    return docs.withColumns(
        {
            "ids": encoded["ids"],
            "n_tokens": n_tokens,
            "round_trip": encoded["round_trip"],
        }
    )


def with_decoded_text(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace `text` by decoding `ids`. Null lists are treated as empty; null and out-of-range ids as unknown."""

    @F.arrow_udf("STRING")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.withColumn("text", decode("ids"))

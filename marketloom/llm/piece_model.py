"""Parse a SentencePiece model file into a table of pieces."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

_PieceType = sentencepiece_model_pb2.ModelProto.SentencePiece
_TrainerSpec = sentencepiece_model_pb2.TrainerSpec

# SentencePiece conventions: the whitespace marker and the score penalty for an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

NEVER_MERGED = 2**31 - 1
NOT_A_PART = -1
PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float64(),
        "rank": pa.int32(),
        "seam": pa.int32(),
        "heads": pa.list_(pa.int32()),
        "tails": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    `pieces` holds the pieces that can be matched in text, with plain spaces. `spellings` maps each id to its bytes.

    For BPE models, each piece also records its merge history. It is formed at merge rank `rank` from the parts
    before and after the split offset `seam`. `heads[n - 1]` is the rank at which its n-character prefix is merged
    into a longer part, and `tails[n - 1]` is the same for its n-character suffix.
    """

    pieces: pa.Table
    spellings: pa.Array
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_score: float
    adds_space: bool
    without_leading_space: bytes


def _merge_history(piece: str, ranks: dict[str, int]) -> dict | None:
    """Replay greedy BPE merges and return the piece's merge history, or None if the piece is unreachable."""
    parts, rank, split_offset = list(piece), -1, None
    prefix_ranks, suffix_ranks = (
        [NOT_A_PART] * (len(piece) - 1) + [NEVER_MERGED] for _ in range(2)
    )
    while len(parts) > 1:
        merges = [
            (ranks[pair], pos)
            for pos, pair in enumerate(map(str.__add__, parts, parts[1:]))
            if pair in ranks
        ]
        if not merges:
            return None
        if min(merges)[0] < rank:
            raise ValueError(
                f"The piece {piece!r} outranks one of its own parts, which no trained model allows."
            )
        rank, pos = min(merges)
        if pos == 0:
            split_offset = len(parts[0])
            prefix_ranks[split_offset - 1] = rank
        if pos == len(parts) - 2:
            suffix_ranks[len(parts[-1]) - 1] = rank
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return {
        "rank": rank,
        "seam": split_offset,
        "heads": prefix_ranks,
        "tails": suffix_ranks,
    }


def _with_merge_histories(rows: list[dict]) -> list[dict]:
    rank_by_score = {
        score: rank
        for rank, score in enumerate(
            sorted({row["score"] for row in rows}, reverse=True)
        )
    }
    ranks = {row["piece"]: rank_by_score[row["score"]] for row in rows}
    return [
        row | history
        for row in rows
        if (history := _merge_history(row["piece"], ranks))
    ]


def _piece_bytes(entry, unk_surface: str) -> bytes:
    if entry.type == _PieceType.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    return (
        {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unk_surface}
        .get(entry.type, entry.piece.replace(SPACE_MARK, " "))
        .encode()
    )


@lru_cache(maxsize=4)
def _parse_model(content: bytes) -> PieceModel:
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    normalizer = model.normalizer_spec
    trainer = model.trainer_spec
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only models that leave the text as it is, apart from a leading space, are supported."
        )
    if trainer.model_type not in (_TrainerSpec.UNIGRAM, _TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if any(
        entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    bytes_by_id = [_piece_bytes(entry, trainer.unk_surface) for entry in model.pieces]
    rows = [
        {"piece": bytes_by_id[piece_id].decode(), "id": piece_id, "score": entry.score}
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == _PieceType.NORMAL
    ]
    byte_ids = [
        piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == _PieceType.BYTE
    ]
    is_bpe = trainer.model_type == _TrainerSpec.BPE
    adds_space = normalizer.add_dummy_prefix
    normalizer.add_dummy_prefix = False
    return PieceModel(
        pieces=pa.Table.from_pylist(
            _with_merge_histories(rows) if is_bpe else rows, PIECE_SCHEMA
        ),
        spellings=pa.array(bytes_by_id, pa.binary()),
        byte_ids=tuple(sorted(byte_ids, key=bytes_by_id.__getitem__)),
        unknown_id=trainer.unk_id,
        unknown_score=min(row["score"] for row in rows) - UNKNOWN_PENALTY,
        adds_space=adds_space,
        without_leading_space=model.SerializeToString(),
    )


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE `.model` file. The executors don't need the file."""
    return _parse_model(Path(path).read_bytes())

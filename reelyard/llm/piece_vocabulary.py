"""Array representation of a SentencePiece BPE vocabulary, with a check for which pieces can be adjacent."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelyard.operators.batches import register_pickle_by_value

SPACE_MARK = "▁"

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceVocabulary:
    """Lookup tables for BPE encoding. A symbol is the id of a single-character piece or a byte-fallback piece.

    ``spellings`` contains the symbol sequences of the piece ids in ``spelled``, and ``lengths`` the symbol count per id.
    ``merges`` contains the sorted keys of the id pairs that merge into a piece, and ``merge_ranks`` their priorities
    (lowest first). ``history[id, step]`` records each merge step within a piece: the rank of the next merge, and the
    ids of the first and last parts before that merge.
    """

    symbol_of_character: np.ndarray
    symbol_of_byte: np.ndarray
    spelled: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    merges: np.ndarray
    merge_ranks: np.ndarray
    history: np.ndarray
    surfaces: pa.Array

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pack each pair of piece ids into a single integer key."""
        return left.astype(np.int64, copy=False) * len(self.lengths) + right

    def stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding each pair's concatenated text yields the same two pieces.

        Replays both pieces' merges in rank order. A pair is valid unless a merge across its boundary takes priority.
        """
        history = self.history.reshape(-1, 3)
        max_steps = self.history.shape[1]
        left, right = (ids * max_steps for ids in np.divmod(pairs, len(self.lengths)))
        is_valid = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            (left_rank, _, left_last), (right_rank, right_first, _) = (
                history.take(left, axis=0).T,
                history.take(right, axis=0).T,
            )
            boundary_pair = self.pair(left_last, right_first)
            merge_index = np.searchsorted(self.merges, boundary_pair)
            boundary_rank = np.where(
                self.merges[merge_index] == boundary_pair,
                self.merge_ranks[merge_index],
                _NO_MERGE,
            )
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_complete = np.minimum(left_rank, right_rank) == _NO_MERGE
            is_valid[pending[is_complete & ~crosses_boundary]] = True
            active = np.flatnonzero(~(is_complete | crosses_boundary))
            advance_left = (left_rank <= right_rank)[active]
            pending = pending[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return is_valid


def read_vocabulary(model: SentencePieceProcessor) -> PieceVocabulary:
    """Build the lookup tables for a BPE model with byte fallback."""
    vocab_size = model.get_piece_size()
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or not (
        model.is_unknown(0) or model.is_control(0)
    ):
        raise ValueError(
            "the model must have byte fallback, and a special piece at id 0"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_to_id = {
        model.id_to_piece(i).replace(SPACE_MARK, " "): i
        for i in range(vocab_size)
        if not any(check(i) for check in special_checks)
    }
    ranks = np.unique(
        [-model.get_score(i) for i in range(vocab_size)], return_inverse=True
    )[1].tolist()

    max_length = max(map(len, piece_to_id))
    spellings = np.zeros((vocab_size, max_length), np.uint32)
    history = np.zeros((vocab_size, max_length, 3), np.int32)
    symbol_of_character = np.zeros(sys.maxunicode + 1, np.int32)
    surfaces = [b""] * vocab_size
    merges = {vocab_size * vocab_size: _NO_MERGE}
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id], spellings[piece_id, 0], history[piece_id, 0] = (
            bytes([byte]),
            piece_id,
            (_NO_MERGE, piece_id, piece_id),
        )
    for piece, piece_id in piece_to_id.items():
        surfaces[piece_id] = piece.encode()
        if len(piece) == 1:
            symbol_of_character[ord(piece)] = piece_id
        for split in range(1, len(piece)):
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                merges[
                    piece_to_id[piece[:split]] * vocab_size + piece_to_id[piece[split:]]
                ] = ranks[piece_id]
        if steps := _trace_merge_steps(piece, piece_to_id, ranks):
            spellings[piece_id, : len(piece)], history[piece_id, : len(steps)] = [
                piece_to_id[character] for character in piece
            ], steps

    lengths = np.count_nonzero(spellings, axis=1)
    reachable_ids, (pairs, pair_ranks) = (
        np.flatnonzero(lengths),
        np.array(sorted(merges.items())).T.copy(),
    )
    tables = (
        reachable_ids,
        spellings[reachable_ids],
        lengths,
        pairs,
        pair_ranks,
        history,
        pa.array(surfaces),
    )
    return PieceVocabulary(symbol_of_character, np.array(byte_ids, np.int32), *tables)


def _trace_merge_steps(
    piece: str, piece_to_id: dict[str, int], ranks: list[int]
) -> list[tuple[int, int, int]]:
    """Return a piece's merge history, or an empty list if it is unreachable because its text does not merge into it."""
    parts, steps = list(piece), []
    while all(part in piece_to_id for part in parts):
        merged_ids = (
            piece_to_id.get(left + right) for left, right in zip(parts, parts[1:])
        )
        rank, pos = min(
            (
                (ranks[piece_id], pos)
                for pos, piece_id in enumerate(merged_ids)
                if piece_id is not None
            ),
            default=(_NO_MERGE, 0),
        )
        steps.append((rank, piece_to_id[parts[0]], piece_to_id[parts[-1]]))
        if rank == _NO_MERGE:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return steps if len(parts) == 1 else []


register_pickle_by_value(__name__)

"""Apply BPE merges as a transducer with bounded lookahead.

Based on Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023): unread input can only affect tokens
that end within a fixed distance of it, and that distance can be derived from the merge list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillmarts.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
)
from tillmarts.llm.vocabulary import TOKEN_DTYPE


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table: printable non-space bytes map to themselves, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def sufficient_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return an upper bound on the number of symbols that must follow a token before it is final.

    A text and any continuation of it encode to the same tokens up to a boundary, initially one symbol from the
    end. Only a merge across the boundary moves it, back by the length of the merge's left part, and each merge
    is applied in a single pass. The next merge to move it must rank later and have a right part starting with
    that left part. The longest such chain gives the bound. This only holds if no token is produced after its
    first use, so a merge list that violates this raises ValueError.
    """
    lookahead_by_token: dict[str, int] = {}
    used_tokens: set[str] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(f"The merge list uses {left + right!r} before it makes it")
        used_tokens.update((left, right))
        right_lookahead = max(
            lookahead_by_token.get(right[:size], 1) for size in range(1, len(right) + 1)
        )
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), len(left) + right_lookahead
        )
    return max(lookahead_by_token.values(), default=1)


class Merger:
    """Encodes byte strings as BPE tokens, reading each through a buffer of twice the lookahead."""

    def __init__(self, model: dict) -> None:
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain byte-level BPE models are supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.lookahead = sufficient_lookahead(merges)
        self._inner = np.array([vocab[symbol] for symbol in byte_alphabet()])
        self._last = np.array(
            [vocab[symbol + word_suffix] for symbol in byte_alphabet()]
        )
        self._size = max(vocab.values()) + 1
        self._made = np.array([vocab[left + right] for left, right in merges], np.int64)
        # Append a "no merge" sentinel that matches no pair and ranks last.
        pair_keys = np.array(
            [
                *(vocab[left] * self._size + vocab[right] for left, right in merges),
                self._size**2,
            ]
        )
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]

    def transduce(
        self, pieces: Sequence[bytes], ended: bool = True
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the finalized tokens, their offsets by piece, and the number of bytes consumed from each piece.

        All pieces are processed in lockstep. If ``ended`` is false, more input may follow, so trailing tokens
        that could still change are not emitted.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = counts_to_offsets(list(map(len, pieces)))
        cursor, ends = offsets[:-1].copy(), offsets[1:]
        emitted = np.full(len(data), -1, np.int32)
        active = np.flatnonzero(cursor < ends)
        while len(active):
            stop = np.minimum(cursor[active] + 2 * self.lookahead, ends[active])
            exhausted = stop == ends[active]
            sizes = stop - cursor[active]
            symbols = self._inner[data[concat_ranges(cursor[active], sizes)]]
            is_complete = exhausted & ended
            symbols[np.cumsum(sizes)[is_complete] - 1] = self._last[
                data[stop[is_complete] - 1]
            ]
            tokens, buffer_ids, token_ends = self._merge(
                symbols,
                counts_to_row_indices(sizes),
                concat_ranges(cursor[active] + 1, sizes),
            )
            is_final = (
                token_ends
                <= np.where(is_complete, stop, stop - self.lookahead)[buffer_ids]
            )
            emitted[token_ends[is_final] - 1] = tokens[is_final]
            np.maximum.at(cursor, active[buffer_ids[is_final]], token_ends[is_final])
            active = active[~exhausted]
        positions = np.flatnonzero(emitted >= 0)
        return (
            emitted[positions].astype(TOKEN_DTYPE),
            np.searchsorted(positions, offsets),
            cursor - offsets[:-1],
        )

    def _merge(
        self, tokens: np.ndarray, buffer_ids: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Apply each buffer's lowest-rank merge until none remain. Return the tokens, buffer ids and end offsets."""
        finished = []
        ranks = self._rank_at(np.arange(len(tokens)), tokens, buffer_ids)
        while len(tokens):
            starts, sizes = find_runs(buffer_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            keep_mask = min_ranks < len(self._made)
            done = np.flatnonzero(~keep_mask)
            finished.append((tokens[done], buffer_ids[done], ends[done]))

            positions = np.flatnonzero((ranks == min_ranks) & keep_mask)
            # Matches overlap within a run of identical tokens, so merge only every other one.
            run_start = np.maximum.accumulate(
                np.where(
                    run_start_mask(positions - np.arange(len(positions))), positions, 0
                )
            )
            positions = positions[(positions - run_start) % 2 == 0]
            tokens[positions + 1] = self._made[ranks[positions]]
            ranks[positions + 1] = ranks[positions - 1] = -1
            keep_mask[positions] = False
            remaining = np.flatnonzero(keep_mask)
            tokens = tokens[remaining]
            buffer_ids = buffer_ids[remaining]
            ends = ends[remaining]
            ranks = ranks[remaining]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank_at(stale, tokens, buffer_ids)
        return [np.concatenate(column) for column in zip(*finished)]

    def _rank_at(
        self, positions: np.ndarray, tokens: np.ndarray, buffer_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of merging each token at ``positions`` with the next token in the same buffer."""
        next_positions = np.minimum(positions + 1, len(tokens) - 1)
        pair_keys = tokens[positions] * self._size + tokens[next_positions]
        indices = np.searchsorted(self._pairs, pair_keys)
        can_merge = (
            (self._pairs[indices] == pair_keys)
            & (buffer_ids[positions] == buffer_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(can_merge, self._ranks[indices], len(self._made))

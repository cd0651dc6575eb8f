"""Static range asymmetric numeral system on numpy arrays.

A group of ids shares one table of frequencies. It is cut into blocks of equal length,
and the ids of a block are dealt in turn to ``LANES`` coders that write 32-bit words into
one stream. Blocks are independent, and checkpoints let a decoder start inside one: all
stretches between checkpoints are decoded side by side.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 128
#: Ids that a block holds at most.
BLOCK_IDS = 1 << 17
#: Ids of each lane between two checkpoints.
CHECKPOINT_STEPS = 512
#: Coder states stay at or above this bound and below 2**63.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


class Damaged(ValueError):
    """Decoded ids don't match their checksum."""


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The distinct ids, their frequencies as shares of ``2**bits``, each one at least, and ``bits``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = max(12, (len(symbols) - 1).bit_length() + 3)
    spare = (1 << bits) - len(symbols)
    shares = 1 + counts * spare // counts.sum()
    shares[np.argmax(counts)] += (1 << bits) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32), bits


def encode(ids: np.ndarray) -> dict:
    """Encode one id or more. The result holds the table and, per block, ``words``, ``checkpoints`` and ``checksum``.

    The last block is filled up with the most frequent id. Memory grows with the largest
    id, which is less than the size of the vocabulary.
    """
    symbols, shares, bits = frequencies(ids)
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, symbols[np.argmax(shares)], np.uint32)
    padded[: len(ids)] = ids
    share = np.zeros(symbols[-1] + 1, np.uint64)
    share[symbols] = shares
    low = np.cumsum(share) - share
    dealt = padded.reshape(blocks, steps, LANES).transpose(1, 0, 2)

    states = np.full((blocks, LANES), LOW)
    words, owners, kept = [], [], []
    for step in range(steps - 1, -1, -1):
        part = share[dealt[step]]
        full = states >= part << np.uint64(63 - bits)
        words.append(states[full].astype(np.uint32))
        owners.append(np.count_nonzero(full, axis=1))
        states = states >> WORD * full
        turns = states // part
        states = (turns << np.uint64(bits)) + (states - turns * part) + low[dealt[step]]
        if step % CHECKPOINT_STEPS == 0:
            kept.append(states.copy())
    words, owners, kept = words[::-1], np.array(owners[::-1]), np.stack(kept[::-1], axis=1)
    streams = np.concatenate(words)[np.argsort(np.repeat(np.tile(np.arange(blocks, dtype=np.uint16), steps), owners.ravel()), kind="stable")]
    streams = np.split(streams, np.cumsum(owners.sum(axis=0))[:-1])
    starts = (np.cumsum(owners, axis=0) - owners)[::CHECKPOINT_STEPS].T
    return {
        "n_ids": len(ids), "steps": steps, "bits": bits, "symbols": symbols.tobytes(), "shares": shares.tobytes(),
        "blocks": [
            {"words": stream.tobytes(), "checkpoints": start.astype(np.uint32).tobytes(), "states": state.tobytes(),
             "checksum": zlib.crc32(padded[at * steps * LANES : (at + 1) * steps * LANES])}
            for at, (stream, start, state) in enumerate(zip(streams, starts, kept))
        ],
    }


def decode(group: dict) -> np.ndarray:
    """The ids of a group that ``encode`` has made; ``Damaged`` if a block fails its checksum."""
    symbols, shares = np.frombuffer(group["symbols"], np.uint32), np.frombuffer(group["shares"], np.uint32)
    bits, steps, blocks = np.uint64(group["bits"]), group["steps"], group["blocks"]
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), shares)
    share = shares.astype(np.uint64)
    low = np.cumsum(share) - share
    mask = np.uint64((1 << group["bits"]) - 1)

    words = np.concatenate([np.frombuffer(block["words"], np.uint32) for block in blocks]).astype(np.uint64)
    sizes = np.array([len(block["words"]) // 4 for block in blocks])
    # Stretches between checkpoints: the first of every block, the second of every block, and so on; only the last may be short.
    cursors = np.stack([np.frombuffer(block["checkpoints"], np.uint32) for block in blocks], axis=1).astype(np.int64)
    cursors = (cursors + np.cumsum(sizes) - sizes).ravel()
    states = np.stack([np.frombuffer(block["states"], np.uint64).reshape(-1, LANES) for block in blocks], axis=1).reshape(-1, LANES).copy()
    stretches = len(cursors) // len(blocks)
    ranks = np.zeros((stretches * CHECKPOINT_STEPS, len(blocks), LANES), np.int32)
    for step in range(min(steps, CHECKPOINT_STEPS)):
        live = len(cursors) if (stretches - 1) * CHECKPOINT_STEPS + step < steps else len(cursors) - len(blocks)
        state = states[:live]
        slot = state & mask
        rank = slots[slot.astype(np.int64)]
        ranks[step::CHECKPOINT_STEPS][: live // len(blocks)] = rank.reshape(-1, len(blocks), LANES)
        state = share[rank] * (state >> bits) + slot - low[rank]
        empty = state < LOW
        taken = np.cumsum(empty, axis=1)
        places = (cursors[:live, None] + taken - 1)[empty]
        state[empty] = state[empty] << WORD | words[places]
        states[:live] = state
        cursors[:live] += taken[:, -1]
    ids = symbols[ranks[:steps].transpose(1, 0, 2)].reshape(len(blocks), -1)
    if any(zlib.crc32(found) != block["checksum"] for found, block in zip(ids, blocks)):
        raise Damaged("a block of token ids fails its checksum")
    return ids.ravel()[: group["n_ids"]]

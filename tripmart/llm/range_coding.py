"""Interleaved range asymmetric numeral system (rANS) with a static frequency table.

A block of ids is dealt over lanes, each with a 64-bit state that grows as symbols
go in and spills 32-bit words into one shared stream. Encoding runs from the last
symbol to the first, so that decoding runs forward. At checkpoints the encoder
notes all states and the place in the stream: decoding can start there as well.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LANES = 4096
CHECKPOINT_STEPS = 128
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
MASK = np.uint64((1 << SCALE_BITS) - 1)
_HEAD = struct.Struct("<4sIIIII")
MAGIC = b"TKR1"


class FrequencyTable:
    """Symbol frequencies scaled to a sum of 2**20; every symbol seen gets one at least."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        seen, total = counts > 0, counts.sum()
        if seen.sum() > 1 << (SCALE_BITS - 1):
            raise ValueError("too many different symbols for the table")
        scaled = np.zeros(len(counts), np.uint64)
        if total:
            room = (1 << SCALE_BITS) - int(seen.sum())
            scaled[seen] = 1 + np.floor(counts[seen] / total * room).astype(np.uint64)
            scaled[counts.argmax()] += np.uint64((1 << SCALE_BITS) - int(scaled.sum()))
        self.frequency = scaled
        self.start = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts)), scaled.astype(np.int64)).astype(np.uint32)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One self-contained block: head, checkpoints, stream, and a checksum over all of it."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    states = np.full(lanes, LOW, np.uint64)
    frequency, start = table.frequency[ids], table.start[ids]
    if len(ids) and not frequency.all():
        raise ValueError("a symbol is missing from the frequency table")
    stream: list[np.ndarray] = []
    checkpoints: list[tuple[int, np.ndarray]] = []
    words = 0
    for step in range(steps - 1, -1, -1):
        f = frequency[step * lanes : (step + 1) * lanes]
        x = states[: len(f)]
        full = x >= (f << np.uint64(31 - SCALE_BITS + 32))
        spilled = x[full].astype(np.uint32)
        x = np.where(full, x >> WORD, x)
        quotient = x // f
        states[: len(f)] = (quotient << SCALE) + (x - quotient * f) + start[step * lanes : step * lanes + len(f)]
        stream.append(spilled)
        words += len(spilled)
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((words, states.copy()))
    checkpoints.reverse()
    body = b"".join([
        _HEAD.pack(MAGIC, len(ids), lanes, CHECKPOINT_STEPS, len(checkpoints), words),
        np.array([words - w for w, _ in checkpoints], np.uint32).tobytes(),
        *(s.tobytes() for _, s in checkpoints), *(s.tobytes() for s in reversed(stream))])
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes, table: FrequencyTable, first: int = 0,
                 last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last`` (the end, if None)."""
    if len(block) < _HEAD.size + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged block: the checksum differs")
    magic, size, lanes, every, checkpoints, words = _HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    if first >= checkpoints:
        return np.empty(0, np.uint32)
    places = np.frombuffer(block, np.uint32, checkpoints, _HEAD.size)
    at = _HEAD.size + 4 * checkpoints
    states = np.frombuffer(block, np.uint64, lanes, at + 8 * lanes * first).copy()
    stream = np.frombuffer(block, np.uint32, words, at + 8 * lanes * checkpoints)
    begin = first * every * lanes
    end = size if last is None else min(size, last * every * lanes)
    out = np.empty(max(0, end - begin), np.uint32)
    place = int(places[first])
    for done in range(0, len(out), lanes):
        x = states[: len(out) - done]
        slot = x & MASK
        symbol = table.symbol[slot]
        out[done : done + lanes] = symbol
        x = table.frequency[symbol] * (x >> SCALE) + slot - table.start[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | stream[place : place + len(low)]
        place += len(low)
        states[: len(x)] = x
    return out

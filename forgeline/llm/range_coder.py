"""Context-mixing range coder for sequences of token ids.

A block is cut into lanes of equal length that are coded side by side, one id
per lane and round, by one model that starts empty with every block.  The
model mixes three predictions of the next id:

* order 2: the id that last followed the two previous ids,
* order 1: the id that last followed the previous id,
* order 0: how often each id occurred.

How much weight each order gets is learned per context, where a context is how
often the two predictions were right lately and whether they agree.  All lanes
of a round see the model as the earlier rounds left it, so the decoder can
follow the encoder with the same array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
_HEADER = struct.Struct("<4sIIII")  # magic, ids, ids' upper bound, rounds, crc32 of the ids
_MAGIC = b"CMR1"
_PAIRS = 18  # bits of the hashed order-2 contexts
_REFRESH = 8  # rounds between two updates of the order-0 table
_STEP, _FULL = 8, 1 << 20  # what an id adds to its count; the sum at which counts are halved
_SCALE = 12  # bits of the orders' weights
_U32, _BITS = np.uint64(32), np.uint64(_SCALE)
_FETCH = "wrap"  # how arrays are read at places known to be inside: the fastest mode of numpy's take
_WORD, _MOST = np.uint64(2**32), np.uint64(2**64 - 1)


class _Model:
    """Ids that followed each context are kept as ``4 * id + trust``, with a trust of 0 to 3."""

    def __init__(self, bound: int, lanes: int):
        self.after1, self.after2 = np.zeros(bound, np.int32), np.zeros(1 << _PAIRS, np.int32)
        self.seen = np.ones((32, 4), np.int64)
        self.seen[:, 2:] = 4, 0
        self.counts = np.ones(bound, np.int64)
        self.waiting: list[np.ndarray] = []
        self.last = self.before = np.zeros(lanes, np.int64)
        self._mix()
        self._sum()

    def _mix(self) -> None:
        """Weights of the three orders in each context; they sum up to 2 ** _SCALE."""
        spare = (1 << _SCALE) - 3
        ends = np.cumsum(self.seen, 1) * spare // self.seen.sum(1, keepdims=True) + (1, 2, 3, 3)
        starts = np.concatenate((np.zeros((32, 1), np.int64), ends[:, :3]), 1)
        self.start, self.width = starts.ravel().astype(np.uint64), (ends - starts).ravel().astype(np.uint64)

    def _sum(self) -> None:
        ends = np.cumsum(self.counts)
        self.total = ends[-1].astype(np.uint64)
        self.below, self.count = (ends - self.counts).view(np.uint64), self.counts.copy().view(np.uint64)
        self.owner = None

    def id_at(self, places: np.ndarray) -> np.ndarray:
        """The ids that own these places of the order-0 table."""
        if self.owner is None:
            bound = len(self.counts)
            self.owner = np.repeat(np.arange(bound, dtype=np.min_scalar_type(bound)), self.counts)
        return self.owner.take(places.view(np.int64), mode=_FETCH)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids that order 1 and order 2 expect in the first ``n`` lanes."""
        self.before, self.last = self.before[:n], self.last[:n]
        self.at2 = (self.before * 40503 + self.last * 2654435761 >> 7) & ((1 << _PAIRS) - 1)
        self.found1 = self.after1.take(self.last, mode=_FETCH)
        self.found2 = self.after2.take(self.at2, mode=_FETCH)
        one, two = self.found1 >> 2, self.found2 >> 2
        self.context = ((self.found2 & 3) << 5 | (self.found1 & 3) << 3 | (one == two) << 2).astype(np.int64)
        return one, two

    def learn(self, ids: np.ndarray, one: np.ndarray, two: np.ndarray, slot: np.ndarray,
              new: np.ndarray) -> None:
        """``slot``: context and right order of each lane; ``new``: ids that order 0 coded."""
        self.seen += np.bincount(slot, minlength=128).reshape(32, 4)
        fresh = ids << 2
        for at, said, found, after in ((self.last, one, self.found1, self.after1),
                                       (self.at2, two, self.found2, self.after2)):
            # Sums of products with 0 or 1 choose faster than a branch for each lane.
            wrong = fresh + (found >> 1 & 1) * (found - 2 - fresh)
            after[at] = wrong + (said == ids) * (np.minimum(found + 1, found | 3) - wrong)
        self.waiting.append(new)
        if len(self.waiting) == _REFRESH:
            self.counts += _STEP * np.bincount(np.concatenate(self.waiting), minlength=len(self.counts))
            self.waiting.clear()
            if self.counts.sum() > _FULL:
                self.counts = (self.counts >> 1) + 1
            self._sum()
            self._mix()
        self.before, self.last = self.last, ids.astype(np.int64)


class _Writer:
    """A range coder per lane; carries are settled when the lanes are joined."""

    def __init__(self, lanes: int, rounds: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, _MOST, np.uint64)
        self.words = np.zeros((2 * rounds + 1, lanes), np.uint64)
        self.used = np.zeros(lanes, np.int64)

    def put(self, at, part: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        """Narrow the lanes ``at`` to ``width`` parts of their range from ``start`` on."""
        old = self.low[at]
        low = old + part * start
        carry = (low < old).nonzero()[0]
        self.low[at] = low
        self.range[at] = part = part * width
        if len(carry):
            lanes = carry if isinstance(at, slice) else at[carry]
            self.words[self.used[lanes] - 1, lanes] += np.uint64(1)
        short = (part < _WORD).nonzero()[0]
        lanes = short if isinstance(at, slice) else at[short]
        low = low[short]
        used = self.used[lanes]
        self.words[used, lanes] = low >> _U32
        self.used[lanes] = used + 1
        self.low[lanes] = low << _U32
        self.range[lanes] = part[short] << _U32

    def join(self) -> bytes:
        lanes = np.arange(len(self.used))
        up = (self.low & (_WORD - np.uint64(1))) > 0
        self.words[self.used, lanes] += (self.low >> _U32) + up
        self.used += 1
        for row in range(len(self.words) - 1, 0, -1):
            self.words[row - 1] += self.words[row] >> _U32
        kept = np.arange(len(self.words)) < self.used[:, None]
        return self.used.astype("<u4").tobytes() + self.words.T[kept].astype("<u4").tobytes()


class _Reader:
    def __init__(self, data: bytes, lanes: int):
        used = np.frombuffer(data, "<u4", lanes).astype(np.int64)
        words = np.frombuffer(data, "<u4", offset=4 * lanes)
        ends = np.cumsum(used + 1)  # a zero follows the words of each lane
        self.words = np.zeros(ends[-1] + 1, np.uint64)
        self.words[np.arange(len(words)) + np.repeat(np.arange(lanes), used)] = words
        first = ends - used - 1
        self.value = self.words[first] << _U32 | self.words[first + 1]
        self.at = first + 2
        self.range = np.full(lanes, _MOST, np.uint64)

    def take(self, at, part: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        value = self.value[at] - part * start
        self.value[at], self.range[at] = value, (part := part * width)
        short = (part < _WORD).nonzero()[0]
        lanes = short if isinstance(at, slice) else at[short]
        place = self.at[lanes]
        self.value[lanes] = value[short] << _U32 | self.words.take(place, mode=_FETCH)
        self.at[lanes] = place + 1
        self.range[lanes] = part[short] << _U32


def _shape(n: int) -> tuple[int, int]:
    rounds = max(-(-n // LANES), min(n, 64))
    return rounds, -(-n // rounds) if n else 0


def encode_block(ids: np.ndarray) -> bytes:
    """Code one block of ids (integers from 0 to below 2**29) with a model of its own."""
    n = len(ids)
    bound = int(ids.max()) + 1 if n else 1
    rounds, lanes = _shape(n)
    head = _HEADER.pack(_MAGIC, n, bound, rounds, zlib.crc32(ids.astype("<u4").tobytes()))
    if not n:
        return head
    grid = np.zeros(rounds * lanes, np.int32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, rounds).T)
    last = n - (lanes - 1) * rounds
    model, out = _Model(bound, lanes), _Writer(lanes, rounds)
    for t in range(rounds):
        at = slice(0, lanes if t < last else lanes - 1)
        now = grid[t, at]
        one, two = model.predict(len(now))
        other = now != two
        slot = model.context + other + (other & (now != one))
        out.put(at, out.range[at] >> _BITS, model.start.take(slot, mode=_FETCH), model.width.take(slot, mode=_FETCH))
        new = (slot & 2 > 0).nonzero()[0]
        ids = now[new]
        out.put(new, out.range[new] // model.total, model.below.take(ids, mode=_FETCH),
                model.count.take(ids, mode=_FETCH))
        model.learn(now, one, two, slot, ids)
    return head + out.join()


def decode_block(data: bytes) -> np.ndarray:
    """Ids of a block; ``ValueError`` if it is damaged."""
    magic, n, bound, rounds, crc = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    if not n:
        return np.zeros(0, np.uint32)
    lanes = -(-n // rounds)
    grid, last = np.zeros((rounds, lanes), np.int32), n - (lanes - 1) * rounds
    model, code = _Model(bound, lanes), _Reader(data[_HEADER.size:], lanes)
    for t in range(rounds):
        at = slice(0, lanes if t < last else lanes - 1)
        one, two = model.predict(lanes if t < last else lanes - 1)
        part, value = code.range[at] >> _BITS, code.value[at]
        order = ((value >= part * model.start.take(model.context + 1, mode=_FETCH)).astype(np.int64)
                 + (value >= part * model.start.take(model.context + 2, mode=_FETCH)))
        slot = model.context + order
        code.take(at, part, model.start.take(slot, mode=_FETCH), model.width.take(slot, mode=_FETCH))
        now = one + (order == 0) * (two - one)
        new = (order == 2).nonzero()[0]
        part = code.range[new] // model.total
        ids = model.id_at(code.value[new] // part)
        code.take(new, part, model.below.take(ids, mode=_FETCH), model.count.take(ids, mode=_FETCH))
        now[new] = ids
        model.learn(now, one, two, slot, ids)
        grid[t, at] = now
    ids = grid.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc:
        raise ValueError("checksum of a block of token ids differs")
    return ids

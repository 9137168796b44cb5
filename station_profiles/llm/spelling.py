"""A hierarchical Pitman-Yor model of how words are spelled.

Each context of up to ``ORDER`` bytes is a restaurant; its parent is the context
without the oldest byte.  A byte that sits down at a new table is passed on to the
parent as one customer.  Gibbs sweeps draw the tables of every restaurant again,
given those around it, and the predictive probabilities of the sweeps are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ORDER = 4
#: A context has its own restaurant if it sees at least this share of all bytes, so
#: there are at most 10,000 of each length; the rest sit in their parent's.
LEAST_SHARE = 1e-4
DISCOUNT, STRENGTH = 0.6, 1.0
SWEEPS, BURN_IN = 8, 3
END = 0x20  # no word holds a space


def grams(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and its end: the byte and up to ``ORDER`` bytes
    before it as one number (the latest lowest, a space before the first), and the
    number of the word."""
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    owner = np.cumsum(np.concatenate(([0], text[:-1] == END)))
    first = np.searchsorted(owner, np.arange(len(words)))
    place = np.arange(len(text)) - first[owner]
    gram = text.copy()
    for back in range(1, ORDER + 1):
        before = np.concatenate((np.zeros(min(back, len(text)), np.uint64), text[:-back]))
        before = np.where(place >= back, before, np.where(place == back - 1, np.uint64(END), np.uint64(0)))
        gram |= before << np.uint64(8 * back)
    return gram, owner


def contexts(gram: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes before the byte of each gram."""
    return (gram >> np.uint64(8)) & np.uint64((1 << 8 * length) - 1)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float | np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables each dish has after its customers sat down in turn.

    ``new_table`` is the weight of a new table for the dish.  Customers come one by
    one at first and later in groups of an eighth of those seated, within which the
    chance of a new table hardly changes."""
    tables = np.minimum(customers, 1).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    discount = np.broadcast_to(discount, customers.shape)
    seated = 1
    while len(left):
        group = max(1, seated // 8)
        weight = new_table[left]
        chance = weight / (weight + seated - discount[left] * tables[left])
        tables[left] += rng.binomial(np.minimum(group, customers[left] - seated), np.clip(chance, 0, 1))
        seated += group
        left = left[customers[left] > seated]
    return tables


@dataclass
class Spelling:
    """Predictive probabilities of the next byte, for every context with a restaurant.
    Bytes that no word holds are equally likely everywhere and share a column."""

    column: np.ndarray
    keys: list[np.ndarray]
    next_byte: list[np.ndarray]

    def log10_probability(self, words: Sequence[bytes]) -> np.ndarray:
        """Log10 probability of each word with its end."""
        gram, owner = grams(words)
        byte = self.column[(gram & np.uint64(255)).astype(np.int64)]
        p = self.next_byte[0][0, byte]
        for length in range(1, ORDER + 1):
            keys = self.keys[length]
            if len(keys):
                context = contexts(gram, length)
                at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
                p = np.where(keys[at] == context, self.next_byte[length][at, byte], p)
        return np.bincount(owner, np.log10(p), len(words))


def fit_spelling(cells: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], seed: int) -> Spelling:
    """``cells``: by length of context, the contexts, bytes and counts of the
    customers that have no longer restaurant of their own."""
    rng = np.random.default_rng(seed)
    keys = [np.unique(c) for c, _, _ in cells]
    for length in range(ORDER, 0, -1):  # a parent has a restaurant even if all its customers come from below
        keys[length - 1] = np.union1d(keys[length - 1], keys[length] & np.uint64((1 << 8 * (length - 1)) - 1))
    used = np.unique(np.concatenate([byte for _, byte, _ in cells])).astype(np.int64)
    column, width = np.full(256, len(used)), len(used) + 1
    column[used] = np.arange(len(used))
    own = [np.zeros((len(k), width), np.int64) for k in keys]
    for counts, k, (context, byte, n) in zip(own, keys, cells):
        np.add.at(counts, (np.searchsorted(k, context), column[byte.astype(np.int64)]), n.astype(np.int64))
    parent = [None] + [np.searchsorted(keys[i - 1], keys[i] & np.uint64((1 << 8 * (i - 1)) - 1)) for i in range(1, ORDER + 1)]
    even = np.full((1, width), 1 / 256, np.float32)
    tables = [(c > 0).astype(np.int32) for c in own]
    predictive = [np.repeat(even, len(k), 0) for k in keys]
    mean = [np.zeros((len(k), width), np.float32) for k in keys]
    for sweep in range(SWEEPS):
        passed_on = None
        customers = [None] * (ORDER + 1)
        for length in range(ORDER, -1, -1):
            customers[length] = own[length] if passed_on is None else own[length] + passed_on
            rows, bytes_ = np.nonzero(customers[length])
            base = predictive[length - 1][parent[length][rows], bytes_] if length else 1 / 256
            weight = (STRENGTH + DISCOUNT * tables[length].sum(axis=1))[rows] * base
            drawn = seat(customers[length][rows, bytes_], weight, DISCOUNT, rng)
            tables[length][rows, bytes_] = drawn
            if length:
                passed_on = np.zeros_like(own[length - 1])
                np.add.at(passed_on, (parent[length][rows], bytes_), drawn)
        for length in range(ORDER + 1):
            base = predictive[length - 1][parent[length]] if length else even
            total = customers[length].sum(axis=1, keepdims=True) + STRENGTH
            passed = ((STRENGTH + DISCOUNT * tables[length].sum(axis=1, keepdims=True)) / total).astype(np.float32)
            predictive[length] = ((customers[length] - DISCOUNT * tables[length]) / total).astype(np.float32) + passed * base
            if sweep >= BURN_IN:
                mean[length] += predictive[length] / np.float32(SWEEPS - BURN_IN)
    return Spelling(column, keys, mean)

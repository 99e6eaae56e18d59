"""The arithmetic of a context-mixing text model: symbols, contexts, bit predictors and their mixing.

Text is read as bytes, A-Z as a-z, with an end mark after each text. A byte
belongs to one of 64 classes; most common bytes have a class of their own, the
others add the cost of telling them from their class. A class is coded as a path
of yes/no decisions through a binary tree in which common classes lie near the
root. For every decision several predictors, each keyed by a hashed context,
give a probability. A logistic mixer weighs them, with a set of weights chosen
by how well known the longest contexts are, and corrects the weights while it
reads on.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from panelspark.llm.textblocks import FOLD_TABLE, SPACE_TABLE, TextBlock, mix, power_tables

CLASSES = 64
END = 63
# Contexts and the bits of their slots: the last four characters, the last six, the word so far.
# The longer ones take more values, and need more slots before unlike contexts share one.
SLOT_BITS = (16, 17, 17)
TABLE_ENDS = np.cumsum([CLASSES << bits for bits in SLOT_BITS])
SPAN = 2048
RATE = 0.5
CONFIDENCE = (2, 12, 80)
GATES = (len(CONFIDENCE) + 1) ** 2
# Characters for which weights are fitted together, and the steps that this takes.
STRETCH = 1 << 15
NEWTON_STEPS = 2
# Slots whose predictors are worked out together.
BUILT_SLOTS = 1 << 12

# Bytes with a class of their own, besides the letters a-z.
OWN_CLASS = b" \n.,|#*%$&!-@:\xc3"


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.int32)
    for byte in range(256):
        if ord("a") <= byte <= ord("z"):
            table[byte] = byte - ord("a")
        elif byte in OWN_CLASS:
            table[byte] = 26 + OWN_CLASS.index(byte)
        elif 0x30 <= byte <= 0x39:
            table[byte] = 41
        elif byte < 0x80:
            table[byte] = 42
        elif byte >= 0xC0:
            table[byte] = 43
        else:
            table[byte] = 44 + (byte & 0x3F) % 19
    return table


CLASS_OF = _class_table()


_LETTERS = mix(np.arange(1, CLASSES + 1, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Stream:
    """Texts of a block as classes, each followed by END, and the slot of every context at every position."""

    classes: np.ndarray
    raw: np.ndarray
    starts: np.ndarray
    slots: tuple[np.ndarray, ...]


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys * np.uint64(_STEP)) >> np.uint64(64 - bits)).astype(np.int32)


def read_stream(block: TextBlock) -> Stream:
    """Classes and context slots. Contexts never reach into another text."""
    folded = FOLD_TABLE[block.data]
    size = len(folded) + len(block)
    starts = block.offsets + np.arange(len(block.offsets))
    raw = np.zeros(size, np.uint8)
    text = np.ones(size, bool)
    text[starts[1:] - 1] = False
    raw[text] = folded
    classes = CLASS_OF[raw]
    classes[~text] = END
    symbols = classes.astype(np.uint64)
    one = np.full(size, END, np.uint64)
    one[1:] = symbols[:-1]
    two = one.copy()
    two[1:] |= one[:-1] << np.uint64(6)
    four = two.copy()
    four[2:] |= two[:-2] << np.uint64(12)
    six = four.copy()
    six[4:] |= two[:-4] << np.uint64(24)
    for step in range(6):
        at = starts[:-1] + step
        at = at[at < starts[1:]]
        own = np.uint64((1 << 6 * step) - 1)
        six[at] = (six[at] & own) | (np.uint64((1 << 36) - 1) & ~own)
    four = six & np.uint64((1 << 24) - 1)

    # The word so far, as a polynomial read off running sums that wrap around.
    gap = SPACE_TABLE[raw] | ~text
    begin = np.zeros(size, np.int32)
    spaces = np.flatnonzero(gap[:-1]) + 1
    begin[spaces] = spaces
    np.maximum.accumulate(begin, out=begin)
    up, down = power_tables(size + 1)
    sums = np.zeros(size, np.uint64)
    np.cumsum((_LETTERS[classes] * up[:size])[:-1], out=sums[1:])
    word = (sums - sums[begin]) * down[begin]
    return Stream(classes, raw, starts, tuple(_slot(keys, bits) for keys, bits in zip((four, six, mix(word)), SLOT_BITS, strict=True)))


def symbol_cells(stream: Stream) -> list[np.ndarray]:
    """For every context, the cell (slot and class) of its table that each character counts towards."""
    return [slots * np.int32(CLASSES) + stream.classes for slots in stream.slots]


def context_tables(counts: np.ndarray) -> list[np.ndarray]:
    """The tables of all contexts, stored one after another, as slots by classes."""
    return [table.reshape(-1, CLASSES) for table in np.split(counts, TABLE_ENDS[:-1])]


def code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A binary tree with common classes near the root: depth of each class, its nodes and its turns (Huffman)."""
    heap = [(float(count) + 1, leaf, (leaf,)) for leaf, count in enumerate(counts)]
    heapq.heapify(heap)
    nodes: list[list[int]] = [[] for _ in counts]
    turns: list[list[int]] = [[] for _ in counts]
    for node in range(len(counts) - 1):
        left, right = heapq.heappop(heap), heapq.heappop(heap)
        for turn, side in enumerate((left, right)):
            for leaf in side[2]:
                nodes[leaf].append(node)
                turns[leaf].append(turn)
        heapq.heappush(heap, (left[0] + right[0], len(counts) + node, left[2] + right[2]))
    depth = np.array([len(path) for path in nodes], np.int32)
    table, turn_table = np.zeros((2, len(counts), depth.max()), np.int32)
    for leaf, path in enumerate(nodes):
        table[leaf, : len(path)], turn_table[leaf, : len(path)] = path[::-1], turns[leaf][::-1]
    return depth, table, turn_table


def _doubt(weights: list[np.ndarray], guesses: list[np.ndarray], sign: np.ndarray) -> np.ndarray:
    """For every decision, how much likelier the other turn was held to be."""
    mixed = np.zeros(len(sign), np.float32)
    for weight, guess in zip(weights, guesses, strict=True):
        mixed += weight * guess
    return np.exp(-np.clip(mixed * sign, -20, 20))


@dataclass(frozen=True)
class MixingModel:
    """Predictors (a logit for each context slot and tree node), the code tree, and the mixer's first weights."""

    logits: list[np.ndarray]
    known: list[np.ndarray]
    depth: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    within: np.ndarray
    weights: np.ndarray

    @staticmethod
    def build(counts: np.ndarray, raw_counts: np.ndarray, in_place: bool = False) -> MixingModel:
        """From counts by context, slot and class (one table after another), and counts of raw bytes.

        With ``in_place`` the predictors overwrite the counts, which must be float32.
        """
        tables = context_tables(counts)
        depth, nodes, turns = code_tree(tables[0].sum(axis=0, dtype=np.float64))
        below = np.zeros((2, CLASSES, CLASSES), np.float32)
        for leaf in range(CLASSES):
            path = slice(0, depth[leaf])
            below[turns[leaf, path], leaf, nodes[leaf, path]] = 1
        logits, known = [], []
        for table in tables:
            known.append(np.searchsorted(CONFIDENCE, table.sum(axis=1)).astype(np.int8))
            no, yes = (table.sum(axis=0, dtype=np.float64) @ side for side in below)
            usual = ((yes + 5e-4) / (no + yes + 1e-3)).astype(np.float32)
            logit = table if in_place else np.empty(table.shape, np.float32)
            # A few slots at a time, as whole tables of every step would take several times the model's memory.
            for low in range(0, len(table), BUILT_SLOTS):
                part = slice(low, low + BUILT_SLOTS)
                no, yes = (table[part].astype(np.float32, copy=False) @ side for side in below)
                logit[part] = np.log((yes + 0.5 * usual + 0.02) / (no + 0.5 * (1 - usual) + 0.02))
            logits.append(logit.ravel())
        class_total = np.bincount(CLASS_OF, raw_counts[:256] + 0.01, CLASSES)
        within = np.log2((raw_counts[:256] + 0.01) / class_total[CLASS_OF])
        weights = np.full((GATES, len(tables)), 0.4, np.float32)
        return MixingModel(logits, known, depth, nodes, turns, within, weights)

    def _decisions(self, stream: Stream, at: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Of the characters ``at``: their gates and first decisions; of every decision its character, its turn (1 or -1) and each predictor's logit."""
        classes, slots = stream.classes[at], [slots[at] for slots in stream.slots]
        gate = self.known[1][slots[1]] * (len(CONFIDENCE) + 1) + self.known[2][slots[2]]
        # Positions are of NumPy's own index type, which spares a conversion at each of their uses.
        depth = self.depth[classes]
        where = np.repeat(np.arange(len(classes)), depth)
        begins = np.cumsum(depth, dtype=np.intp) - depth
        path = (classes * self.nodes.shape[1] - begins).take(where) + np.arange(len(where))
        node, sign = self.nodes.ravel().astype(np.intp).take(path), (2 * self.turns - 1).astype(np.float32).ravel().take(path)
        guesses = [logits.take((slot.astype(np.intp) * CLASSES).take(where) + node) for logits, slot in zip(self.logits, slots, strict=True)]
        return gate, begins, where, sign, guesses

    def read(self, block: TextBlock) -> np.ndarray:
        """Bits each text costs.

        All texts of the block advance together, SPAN characters at a time;
        each has weights of its own, so its cost does not depend on the others.
        """
        stream = read_stream(block)
        count = len(block)
        weights = np.tile(self.weights.T, count)
        length = np.diff(stream.starts)
        text_bytes = np.ones(len(stream.raw), bool)
        text_bytes[stream.starts[1:] - 1] = False
        bits = np.add.reduceat(np.where(text_bytes, -self.within[stream.raw], 0.0), stream.starts[:-1])
        for low in range(0, int(length.max()), SPAN):
            rows = np.flatnonzero(length > low)
            sizes = np.minimum(length[rows] - low, SPAN)
            at = np.arange(sizes.sum()) + np.repeat(stream.starts[rows] + low - (np.cumsum(sizes) - sizes), sizes)
            gate, begins, where, sign, guesses = self._decisions(stream, at)
            choice = np.repeat(rows * GATES, sizes) + gate
            doubt = _doubt([values.take(choice).take(where) for values in weights], guesses, sign)
            bits[rows] += np.add.reduceat(np.log1p(doubt), begins[np.cumsum(sizes) - sizes]) / np.log(2)
            # Weights of a text that ends here are not used again.
            if length.max() <= low + SPAN:
                break
            error = sign * doubt / (1 + doubt)
            chosen = choice.take(where)
            seen = np.bincount(chosen, minlength=weights.shape[1]) + 64.0
            for values, guess in zip(weights, guesses, strict=True):
                values += RATE * np.bincount(chosen, error * guess, len(values)) / seen
        return bits

    def evidence(self, block: TextBlock) -> np.ndarray:
        """What texts that the counts have not seen tell of the weights, to be added up over blocks.

        For every gate the curvature of the cost around the weights that suit
        a stretch of text best, and its product with these weights: the parts
        of a linear system whose solution suits all stretches together.
        """
        stream, inputs = read_stream(block), len(self.logits)
        total = np.zeros((GATES, inputs, inputs + 1))
        for low in range(0, len(stream.classes), STRETCH):
            gate, _, where, sign, guesses = self._decisions(stream, slice(low, low + STRETCH))
            gate = gate.take(where)
            weights = self.weights.astype(np.float64)
            for step in range(NEWTON_STEPS):
                doubt = _doubt([values.take(gate) for values in weights.astype(np.float32).T], guesses, sign)
                miss = doubt / (1 + doubt)
                error, bend = sign * miss, miss * (1 - miss)
                found = np.zeros_like(total)
                for one, guess in enumerate(guesses):
                    found[:, one, inputs] = np.bincount(gate, error * guess, GATES)
                    bent = bend * guess
                    for other in range(one + 1):
                        found[:, one, other] = found[:, other, one] = np.bincount(gate, bent * guesses[other], GATES)
                curve, pull = found[..., :inputs], found[..., inputs]
                if step < NEWTON_STEPS - 1:
                    weights += np.linalg.solve(curve + np.eye(inputs), (pull - weights + self.weights)[..., None])[..., 0]
            pull += (curve @ weights[..., None])[..., 0]
            total += found
        return total

    def weighted(self, evidence: np.ndarray) -> np.ndarray:
        """The weights that suit the summed ``evidence`` best; gates without any keep theirs."""
        inputs = len(self.logits)
        return np.linalg.solve(evidence[..., :inputs] + np.eye(inputs), evidence[..., inputs:] + self.weights[..., None])[..., 0].astype(np.float32)

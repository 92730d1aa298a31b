"""Find stretches of words that repeat the same few words at least three times over.

A run with a period between ``B`` and ``2B`` holds a whole block of ``B`` words
(blocks start at multiples of ``B``) and the same block again one period later. So at each
scale ``B`` = 8, 16, 32, ... every block is compared with the window of text that
follows, at all distances at once: the sum of squared differences of the words'
numbers is a convolution, computed in whole numbers modulo a prime. Where it is 0 the
block occurs again, and that distance is a candidate period. Each candidate is then
extended word by word in both directions, which also rules out chance zeros.

A run is as long as its period allows, and its period is the smallest one. Work
grows with the words and the logarithm of the longest text, so texts of any
length are searched whole. All texts of a batch are transformed together, a bounded
number of words at a time.

NULL texts count as empty, and texts without words have no runs. Repeated rows are
searched as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.words import text_ranges

LEAST_WORDS = 24
LEAST_PERIODS = 3
SMALLEST_BLOCK = 8
RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

# 7 * 2**20 + 1. Sums of 32 products of remainders stay exact in double precision.
PRIME = 7_340_033
GENERATOR = 3
RADIX = 32
# Words of a block that are transformed; longer blocks are found by their beginning.
LONGEST_PATTERN = 2**16
VALUES_AT_ONCE = 2**20


def remainder(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime for whole numbers below 2**51; multiples may give the prime itself."""
    whole = x * (1 / PRIME)
    np.floor(whole, out=whole)
    whole *= PRIME
    return np.subtract(x, whole, out=whole)


class Transform:
    """Number-theoretic transform of columns with ``size`` values, a power of two.

    Each stage multiplies by a small matrix of roots of unity.
    """

    def __init__(self, size: int, inverse: bool = False) -> None:
        self.stages = []
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        while size > 1:
            step = min(size, RADIX)
            rest = size // step
            powers = np.array([pow(root, i, PRIME) for i in range(size)], float)
            places = np.arange(step)
            matrix = powers[np.outer(places, places) * rest % size]
            self.stages.append((matrix, powers[np.outer(places, np.arange(rest))][:, :, None]))
            root, size = pow(root, step, PRIME), rest

    def __call__(self, x: np.ndarray) -> np.ndarray:
        size, columns = x.shape
        done = 1
        for matrix, twiddle in self.stages:
            step, rest = len(matrix), twiddle.shape[1]
            x = remainder(matrix @ x.reshape(step, -1)).reshape(step, rest, -1)
            if rest > 1:
                x = remainder(x * twiddle)
            x, done = x.transpose(1, 0, 2), done * step
        # Digits of the result's place now stand in reverse order of the stages, which is ascending.
        return x.reshape(size, columns)


class Convolver:
    """Sums of squared differences between blocks and every place of the windows after them."""

    def __init__(self) -> None:
        self.transforms: dict[int, tuple[Transform, Transform]] = {}

    def matches(self, pattern: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shifts and columns where ``pattern`` (n values) occurs in ``window`` (2n values)."""
        n = len(pattern)
        if 2 * n not in self.transforms:
            self.transforms[2 * n] = Transform(2 * n), Transform(2 * n, inverse=True)
        forward, back = self.transforms[2 * n]
        a = forward(np.concatenate([pattern, np.zeros_like(pattern)]))
        a = a[-np.arange(2 * n) % (2 * n)]  # the pattern backwards
        both = back(remainder(a * forward(window)))[:n]
        scale = pow(2 * n, -1, PRIME) * 2 % PRIME
        squares = np.cumsum(np.concatenate([np.zeros_like(window[:1]), remainder(window * window)]), axis=0)
        total = squares[n : 2 * n] - squares[:n] + remainder(pattern * pattern).sum(axis=0)
        left = remainder(total + PRIME * float(PRIME) - remainder(both * scale))
        return np.nonzero((left == 0) | (left == PRIME))


def equal_words(words: np.ndarray, i: int, j: int, end: int, step: int) -> int:
    """How many words from ``i`` and ``j`` on are equal, going forwards (``step`` 1) or backwards (-1); ``end`` ends the later one."""
    count, size, most = 0, 16, abs(end - (j if step > 0 else i))
    while count < most:
        size = min(size * 2, most - count)
        a, b = (words[k + count : k + count + size] if step > 0 else words[k - count - size + 1 : k - count + 1][::-1] for k in (i, j))
        differing = a != b
        if differing.any():
            return count + int(differing.argmax())
        count += size
    return count


def extended(words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int, runs: dict[tuple[int, int], int]) -> None:
    """Add the runs that grow from candidates ``words[at : at + size]`` = the same ``distance`` later to ``runs``.

    ``runs`` maps start and end to the smallest period.
    """
    order = np.lexsort([at, distance])
    at, distance = at[order], distance[order]
    known = list(runs.items())
    while len(at):
        done = 0
        if known:
            (start, end), period = known.pop()
            whole = period
        else:
            done = 1  # also where the words differ after all
            i, period = int(at[0]), int(distance[0])
            start = i - equal_words(words, i - 1, i - 1 + period, -1, -1)
            end = i + period + equal_words(words, i, i + period, len(words), 1)
            whole = period
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.setdefault((start, end), period)
            else:
                whole = 0  # only the same distance is explained by a stretch this short
        inside = (at >= start) & (at + distance + size <= end)
        same = distance % whole == 0 if whole else distance == period
        keep = ~(inside & same)
        keep[:done] = False
        at, distance = at[keep], distance[keep]


def find_runs(words: np.ndarray, starts: np.ndarray, convolver: Convolver) -> list[dict[tuple[int, int], int]]:
    """Runs of each text as ``{(start, end): period}``; ``words`` are numbers, ``starts`` the texts' limits."""
    found: list[dict[tuple[int, int], int]] = [{} for _ in starts[1:]]
    texts, lengths = np.arange(len(starts) - 1), np.diff(starts)
    block, first = SMALLEST_BLOCK, 1
    while True:
        enough = lengths >= max(LEAST_WORDS, LEAST_PERIODS * first)
        if not enough.any():
            return found
        if not enough.all():
            words = words[np.repeat(enough, lengths)]
            texts, lengths = texts[enough], lengths[enough]
        limits = np.concatenate([[0], np.cumsum(lengths)])
        size, blocks = min(block, LONGEST_PATTERN), len(words) // block
        padded = np.concatenate([words, np.zeros(first + block + 2 * size)]).astype(float)
        patterns = np.lib.stride_tricks.sliding_window_view(padded, size)[::block]
        at, distance = [], []
        for offset in range(first, first + block, size):
            windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * size)[offset::block]
            some = max(1, VALUES_AT_ONCE // (2 * size))
            for begin in range(0, blocks, some):
                stop = min(blocks, begin + some)
                shift, column = convolver.matches(patterns[begin:stop].T, windows[begin:stop].T)
                at.append((begin + column) * block)
                distance.append(offset + shift)
        at, distance = np.concatenate([[0][:0], *at]).astype(int), np.concatenate([[0][:0], *distance]).astype(int)
        text = np.searchsorted(limits, at, side="right") - 1
        inside = at + distance + size <= limits[text + 1]
        at, distance, text = at[inside], distance[inside], text[inside]
        order = np.argsort(text, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(text[order])) + 1):
            if len(group):
                t = text[group[0]]
                extended(words[limits[t] : limits[t + 1]], at[group] - limits[t], distance[group], size, found[texts[t]])
        block, first = (block, block) if first == 1 else (2 * block, 2 * block)


def collapsed(words: list[str], runs: dict[tuple[int, int], int]) -> str:
    """The words without those that repeat an earlier period of a run."""
    keep = np.ones(len(words), bool)
    for (start, end), period in runs.items():
        keep[start + period : end] = False
    return " ".join(w for w, k in zip(words, keep, strict=True) if k)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, ordered by start and period, and its text without their repetitions.

    Returns ``doc_id, n_words, runs`` (start and length in words) and ``collapsed``, whose words are joined by one space.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convolver = Convolver()
        for batch in batches:
            for a, b in text_ranges(batch["text"]):
                part = batch.slice(a, b - a)
                plain = pc.ascii_trim_whitespace(pc.fill_null(part["text"], ""))
                split = pc.ascii_split_whitespace(plain)
                offsets, coded = split.offsets.to_numpy(), split.values.dictionary_encode()
                empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
                sizes = np.where(empty, 0, np.diff(offsets))
                numbers = coded.indices.to_numpy()[np.repeat(~empty, np.diff(offsets))] + 1
                found = find_runs(numbers, np.concatenate([[0], np.cumsum(sizes)]), convolver)
                texts = pc.binary_join(split, " ").to_pylist()
                rows = [[{"start": s, "length": e - s, "period": p} for s, e, p in sorted((s, e, p) for (s, e), p in runs.items())] for runs in found]
                texts = [collapsed(t.split(" "), runs) if runs else t for t, runs in zip(texts, found, strict=True)]
                struct = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                columns = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(rows, struct), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, RUNS)


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first, then the one with the smaller period."""

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        first = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(first).cast("int")

    return F.get(F.array_sort(runs, order), 0)


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", strongest(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Find stretches of text that repeat themselves over and over, and collapse them to one copy.

A run is a stretch of words with a period: every word equals the one ``period`` words before it.
Texts are compressed first. Re-Pair joins the pair of neighbouring symbols that occurs most often
into a new symbol, until no pair occurs twice; what is left is joined pair by pair until each text
is one symbol. Every run lies across the middle of the smallest symbol that holds it, so runs are
looked for only there, once for each symbol however often it occurs, and then carried to all places
where the symbol stands. Of the stretches found this way, the maximal ones are the runs.

Texts never leave the task that reads them; symbols are shared by the texts of one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.common import text_slices

#: Bytes of text whose words are compressed together.
SLICE = 1 << 21

PRIME = (1 << 31) - 1
SCATTER = 0x9E3779B1
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Stretches:
    """Compares stretches of a sequence of word numbers by two polynomial hashes (62 bits)."""

    def __init__(self, ids: np.ndarray):
        draw = np.random.default_rng(20240603)
        self.ids, self.sums, self.powers = ids, [], []
        for base in draw.integers(1 << 20, PRIME, 2).tolist():
            powers = np.ones(1, np.int64)
            while len(powers) <= len(ids):
                powers = np.concatenate((powers, powers * pow(base, len(powers), PRIME) % PRIME))
            values = draw.integers(1, PRIME, ids.max() + 1)[ids] * powers[: len(ids)] % PRIME
            self.powers.append(powers)
            self.sums.append(np.concatenate(([0], np.cumsum(values))) % PRIME)

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the words from ``left`` on equal those from ``right`` on, ``left`` being the smaller."""
        same = np.ones(len(left), bool)
        for sums, powers in zip(self.sums, self.powers):
            moved = (sums[left + length] - sums[left]) % PRIME * powers[right - left] % PRIME
            same &= moved == (sums[right + length] - sums[right]) % PRIME
        return same

    def agreement(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words agree from ``left`` and ``right`` on, or before them; at most ``most``."""
        found = np.zeros(len(left), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = np.flatnonzero(found + step <= most)
            shift = -found[longer] - step if backwards else found[longer]
            found[longer[self.equal(left[longer] + shift, right[longer] + shift, step)]] += step
        return found


def frequent_pairs(weight: np.ndarray) -> np.ndarray:
    """Places of pairs to join: those with more weight than the pairs they overlap.

    Equal weights side by side are one symbol repeated; there every second pair is joined.
    """
    cuts = np.flatnonzero(np.diff(weight, prepend=-1))
    height = np.concatenate(([0], weight[cuts], [0]))
    peak = np.flatnonzero((height[1:-1] > height[:-2]) & (height[1:-1] > height[2:]))
    many = (np.append(cuts[1:], len(weight))[peak] - cuts[peak] + 1) // 2
    return np.repeat(cuts[peak] - 2 * (np.cumsum(many) - many), many) + 2 * np.arange(many.sum())


def joined_symbols(ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compress texts that lie end to end in ``ids``: per round, the symbols made and where they stand.

    Each round yields the start, middle and end of every new symbol's places, and the symbol's number.
    """
    begins = np.ones(len(ids) + 1, bool)
    symbol, start, stop = ids.astype(np.int64), np.arange(len(ids)), np.arange(1, len(ids) + 1)
    last = np.zeros(len(ids), bool)
    last[ends[ends > 0] - 1] = True
    names = int(symbol.max(initial=0)) + 1
    while len(symbol) > 1:
        pair = np.flatnonzero(~last[:-1])
        kind, kinds = pd.factorize(symbol[pair] * names + symbol[pair + 1])
        times = np.bincount(kind, minlength=len(kinds))
        # Ties are broken by scattered numbers: in a row of equally frequent pairs, many are then joined at once.
        weight, name = np.zeros((2, len(symbol)), np.int64)
        weight[pair] = np.where(times > 1, times << 32 | np.arange(len(kinds)) * SCATTER & 0xFFFFFFFF, 0)[kind]
        name[pair] = kind
        left = frequent_pairs(weight)
        if not len(left):
            break
        made = name[left]
        yield start[left], start[left + 1], stop[left + 1], made
        begins[start[left + 1]] = False
        symbol[left], stop[left], last[left] = names + made, stop[left + 1], last[left + 1]
        names += len(kinds)
        # A pair that occurs once never occurs more often later, so only symbols in repeated pairs go on.
        last |= weight == 0
        last[left] |= weight[left + 1] == 0
        going = np.ones(len(symbol), bool)
        going[left + 1] = False
        symbol, start, stop, last = symbol[going], start[going], stop[going], last[going]
        alone = last & np.concatenate(([True], last[:-1]))
        symbol, start, stop, last = symbol[~alone], start[~alone], stop[~alone], last[~alone]
    start, texts = np.flatnonzero(begins[:-1]), np.count_nonzero(np.diff(ends, prepend=0))
    text = np.searchsorted(ends, start, "right")
    while len(start) > texts:
        place = np.arange(len(start)) - np.searchsorted(text, text)
        left = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        stop = np.append(start, len(ids))[left + 2]
        yield start[left], start[left + 1], stop, np.arange(len(left))
        start, text = np.delete(start, left + 1), np.delete(text, left + 1)


def middle_runs(
    words: Stretches, start: np.ndarray, middle: np.ndarray, stop: np.ndarray, least: int, times: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the middle of symbols: the symbol's place in the input, first word, end and period.

    A run of ``times`` periods across the middle has at least two of them on one side of it, so a period
    is looked into only where the two periods before or after the middle are equal.
    """
    most = (stop - start) // times
    which = np.repeat(np.arange(len(start)), most)
    period = np.arange(len(which)) - np.repeat(np.cumsum(most) - most, most) + 1
    ids, found = words.ids, []
    at = middle[which]
    before = np.flatnonzero(at - 2 * period >= start[which])
    before = before[ids[at[before] - 1] == ids[at[before] - 1 - period[before]]]
    after = np.flatnonzero(at + 2 * period <= stop[which])
    after = after[ids[at[after]] == ids[at[after] + period[after]]]
    for side, shift in ((before, 1), (after, 0)):
        q, anchor = period[side], at[side] - shift * period[side]
        same = words.equal(anchor - shift * q, anchor + (1 - shift) * q, q)
        side, q, anchor = side[same], q[same], anchor[same]
        symbol = which[side]
        first = anchor - words.agreement(anchor, anchor + q, anchor - start[symbol], backwards=True)
        end = anchor + q + words.agreement(anchor, anchor + q, stop[symbol] - anchor - q)
        long = end - first >= np.maximum(least, times * q)
        found.append((symbol[long], first[long], end[long], q[long]))
    symbol, first, end, q = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((q, end, first, symbol))
    symbol, first, end, q = symbol[order], first[order], end[order], q[order]
    # Of the periods of one stretch, the smallest counts.
    new = np.ones(len(q), bool)
    new[1:] = (np.diff(symbol) != 0) | (np.diff(first) != 0) | (np.diff(end) != 0)
    return symbol[new], first[new], end[new], q[new]


def periodic_stretches(ids: np.ndarray, ends: np.ndarray, least: int = 6, times: int = 4) -> tuple[np.ndarray, ...]:
    """All runs of texts that lie end to end in ``ids``: first word, end and period, by first word and period."""
    pieces = [(np.zeros(0, np.int64),) * 3]
    words = Stretches(ids) if len(ids) else None
    for start, middle, stop, made in joined_symbols(ids, ends):
        long = np.flatnonzero(stop - start >= max(least, times))
        if not len(long):
            continue
        start, middle, stop, made = start[long], middle[long], stop[long], made[long]
        order = np.argsort(made, kind="stable")
        _, example, copies = np.unique(made[order], return_index=True, return_counts=True)
        one = order[example]
        symbol, first, end, period = middle_runs(words, start[one], middle[one], stop[one], least, times)
        # Carry each symbol's runs to all of its places.
        many = copies[symbol]
        place = np.repeat(example[symbol] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        moved = start[order[place]] - np.repeat(start[one[symbol]], many)
        pieces.append((np.repeat(first, many) + moved, np.repeat(end, many) + moved, np.repeat(period, many)))
    first, end, period = (np.concatenate(column) for column in zip(*pieces))
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    # A stretch that ends with its symbol, not with the run, lies within a longer one of the same period.
    reach = np.maximum.accumulate(np.concatenate(([-1], end + period * (len(ids) + 1))))
    whole = end + period * (len(ids) + 1) > reach[:-1]
    first, end, period = first[whole], end[whole], period[whole]
    order = np.lexsort((period, first))
    return first[order], end[order], period[order]


def collapse_texts(texts: list[bytes | None], least: int = 6, times: int = 4) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs, and texts without the repeats, of texts that are compressed together."""
    split = [(text or b"").split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(lengths)
    words = pa.array(list(chain.from_iterable(split)), pa.binary())
    ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first, end, period = periodic_stretches(ids, ends, least, times)
    text = np.searchsorted(ends, first, "right")
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    columns = first - (ends - lengths)[text], end - first, period
    runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN)))
    change = np.bincount(first + period, minlength=len(ids) + 1) - np.bincount(end, minlength=len(ids) + 1)
    repeat = np.cumsum(change) > 0
    for row in np.unique(text).tolist():
        gone = repeat[ends[row] - lengths[row] : ends[row]].tolist()
        split[row] = [word for word, drop in zip(split[row], gone) if not drop]
    return pa.array(lengths), runs, pa.array([b" ".join(words) for words in split], pa.binary())


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs (doc_id, text, ...)``.

    ``runs`` lists the maximal stretches of at least ``least`` words and ``times`` periods as
    ``(start, length, period)``, words counted from 0, by start and period; ``period`` is the stretch's
    smallest one. ``collapsed`` has the words, joined by single spaces, without those that a run holds after
    its first period. A null or empty text has no words, no runs and an empty collapsed text. Repeated rows
    are treated alike, other columns are ignored, and an empty table gives no rows.
    """
    if times < 4:
        raise ValueError("two equal periods on one side of a symbol's middle need runs of four periods or more")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_slices(b, 1, SLICE) for b in rows):
            n_words, runs, collapsed = collapse_texts(batch.column(1).cast(pa.binary()).to_pylist(), least, times)
            columns = [batch.column(0), n_words, runs, collapsed.cast(pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_words long, runs array<{run}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller period.
    """
    found = collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

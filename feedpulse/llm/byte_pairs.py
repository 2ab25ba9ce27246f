"""Byte-level BPE: encode texts to token ids by a table of merge ranks, and decode them again.

Texts are split into words by the vocabulary's split pattern, and each distinct word is encoded
once for all its occurrences in a task; texts are then put together from numbered words by array operations. The words of a task are encoded together: an index from
token pair to the positions where it stands gives, rank by rank, every place that a merge applies
to, and a merge touches only its two neighbours. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import list_slices, read_table, text_slices

#: Splits a text into the words that are encoded one by one; it covers every character.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text that are encoded together; their new words share one pair index.
SLICE = 1 << 21

#: Words and segments remembered between slices of a task.
MEMORY_WORDS = 1 << 16

#: Rank of pairs that do not merge.
NEVER = (1 << 31) - 1


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one ``base64(token) rank`` per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which pairs of tokens merge, and in which rank: every way to cut a token in two tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (left << 32 | right, rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        table = np.array(sorted([*found, (np.iinfo(np.int64).max, NEVER)]), np.int64)
        self.ranks, self.pairs, self.merged = ranks, table[:, 0].copy(), table[:, 1].astype(np.int32)
        self.bytes = np.array([ranks[bytes((byte,))] for byte in range(256)], np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, ``NEVER`` if it has none."""
        pair = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.merged[place], np.int32(NEVER))


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word, by the first of the lowest merges again and again."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


def _by_rank(rank: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(rank, kind="stable")
    rank, places = rank[order], places[order]
    cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
    return zip(rank[np.concatenate(([0], cuts))].tolist(), np.split(places, cuts))


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each word, as 32-bit numbers: all merges in rank order, over all words at once.

    An index tells where each merge applies. Applying one touches only the tokens beside the merged pairs, and
    the merges that these make possible go into the index.
    """
    if not words:
        return []
    # Words stand between separators, which merge with nothing.
    text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
    length = np.array([len(word) for word in words])
    start = np.cumsum(length + 1) - length
    between = np.append(0, start + length)
    ids = merges.bytes[text]
    ids[between] = NEVER
    after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
    both = merges.of(*(np.repeat(merges.bytes, 256), np.tile(merges.bytes, 256)))
    rank = np.append(both[text[:-1] * np.int32(256) + text[1:]], np.int32(NEVER))
    rank[between] = rank[between[1:] - 1] = NEVER
    open_pairs, index, odd = np.flatnonzero(rank < NEVER), {}, [np.zeros(0, np.int64)]
    if len(open_pairs):
        index = {merge: [places] for merge, places in _by_rank(rank[open_pairs], open_pairs)}
    waiting = list(index)
    heapify(waiting)
    while waiting:
        current = heappop(waiting)
        left = np.concatenate(index.pop(current))
        left = np.sort(left[rank[left] == current])
        chained = after[left[:-1]] == left[1:]
        if chained.any():  # one token several times in a row: every second pair merges
            number = np.arange(len(left))
            left = left[(number - np.maximum.accumulate(np.where(np.append(False, chained), 0, number))) % 2 == 0]
        if not len(left):
            continue
        right = after[left]
        following = after[right]
        ids[left], ids[right], rank[right] = current, -1, NEVER
        after[left], before[following] = following, left
        previous = before[left]
        rank[left] = merges.of(ids[left], ids[following])
        rank[previous] = merges.of(ids[previous], ids[left])
        # The pair between two places that merge now is reached from both; it counts once.
        changed = np.concatenate((left, previous[np.append(True, previous[1:] != left[:-1])]))
        changed = changed[rank[changed] < NEVER]
        if len(changed):
            for merge, places in _by_rank(rank[changed], changed):
                if merge < current:
                    odd.append(places)
                elif merge in index:
                    index[merge].append(places)
                else:
                    index[merge] = [places]
                    heappush(waiting, merge)
    ids[between] = -1
    ends = np.cumsum(ids >= 0)[start + length - 1].tolist()
    held, found = ids[ids >= 0].tobytes(), []
    for first, end in zip([0, *ends], ends):
        found.append(held[4 * first : 4 * end])
    # Where a merge makes an earlier one possible, the order within the word matters: such words go one by one.
    for word in set((np.searchsorted(start, np.concatenate(odd), "right") - 1).tolist()):
        found[word] = array("i", merge_word(words[word], merges.ranks)).tobytes()
    return found


SPACED = re.compile(r"\s ")
SEGMENT = re.compile(r"\s*\S+|\s+")


def segments(text: str) -> list[str]:
    """Cut a text before the white space that follows a word.

    No word of ``SPLIT_PATTERN`` reaches over such a place, so equal segments are encoded alike wherever they stand.
    """
    if "\0" in text or SPACED.search(text):
        return SEGMENT.findall(text)
    return text.replace(" ", "\0 ").split("\0")


class TextEncoder:
    """Encodes texts of one task, remembering the ids of words and segments it has met as 32-bit numbers."""

    def __init__(self, merges: Merges):
        self.merges, self.known, self.recent = merges, {}, {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def words(self, segment: str) -> list[str]:
        # Most segments are one word of letters, with or without a space before it.
        return [segment] if segment.removeprefix(" ").isalpha() else self.split(segment)

    def look_up(self, distinct: list[str]) -> list[bytes]:
        """The ids of each segment; those not known yet are encoded with one index for all their words."""
        known, recent = self.known, self.recent
        new = {segment: self.words(segment) for segment in distinct if segment not in known and segment not in recent}
        words = list({word for found in new.values() for word in found if word not in known and word not in recent})
        recent.update(zip(words, replay_merges([word.encode("utf-8") for word in words], self.merges)))
        for segment, found in new.items():
            if len(found) != 1:
                recent[segment] = b"".join([recent.get(word) or known[word] for word in found])
        return [recent.get(segment) or known.get(segment, b"") for segment in distinct]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text. Each distinct segment is looked up once; the rest is array work."""
        # Only one text at a time is held as Python strings, which take many times its bytes.
        parts = [pa.array([], pa.large_string()), *(pa.array(segments(text), pa.large_string()) for text in texts)]
        offsets = np.cumsum([len(p) for p in parts])
        coded = pa.concat_arrays(parts).dictionary_encode()
        del parts
        distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        held = self.look_up(distinct)
        # What has come twice is likely to come again; the rest is soon forgotten.
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        if len(self.recent) > MEMORY_WORDS:
            for often in np.flatnonzero(np.bincount(code, minlength=len(distinct)) > 1).tolist():
                self.known[distinct[often]] = held[often]
            self.recent.clear()
        # All places fit in 32 bits, as the offsets of the result do.
        ids, many = np.frombuffer(b"".join(held), np.int32), np.array([len(h) // 4 for h in held], np.int32)
        first, length = (np.cumsum(many, dtype=np.int32) - many)[code], many[code]
        ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        place = np.repeat(first - ends[:-1], length)
        place += np.arange(ends[-1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends[offsets]), pa.array(ids[place]))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text of ``docs (doc_id, text, ...)``.

    Special tokens are ordinary text. A null or empty text has no ids; repeated rows are encoded
    like any other, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(ranks))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in chain.from_iterable(text_slices(b, 1, SLICE) for b in rows):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add the UTF-8 bytes ``decoded`` of the ``ids`` to ``encoded (doc_id, ids)``; null ids are none."""
    by_rank = sorted((rank, token) for token, rank in ranks.items())
    shared = encoded.sparkSession.sparkContext.broadcast(by_rank)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.array([rank for rank, _ in shared.value], np.int32)
        tokens = pa.array([token for _, token in shared.value], pa.binary())
        for batch in chain.from_iterable(list_slices(b, 1, SLICE // 4) for b in rows):
            ids = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            found = tokens.take(pa.array(np.searchsorted(numbers, ids)))
            # The tokens' bytes lie end to end, so a text begins where its first token does.
            at = np.frombuffer(found.buffers()[1], np.int32) if len(found) else np.zeros(1, np.int32)
            many = np.asarray(pc.list_value_length(batch.column(1)).fill_null(0), np.int64)
            ends = at[np.concatenate(([0], np.cumsum(many)))]
            texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), found.buffers()[2]])
            yield pa.record_batch([*batch.columns, texts], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, ids array<int>, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(batches, columns)


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; digests of ids and decoded bytes show any difference."""
    ranks = load_ranks(ranks_path(tokenizer_dir))
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

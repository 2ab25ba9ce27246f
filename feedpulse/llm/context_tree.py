"""Language-model scores by context-tree weighting over bytes.

A text is its lower-case words, joined by single spaces, and an end. A byte is eight binary decisions.
Each is estimated after every context of 0 to ``DEPTH`` preceding bytes by the Krichevsky-Trofimov rule,
and a node of the tree weighs its own estimate against the joint one of its longer contexts by how
well each codes the whole training corpus. Every context that occurs has its nodes. The tree is
cut below the contexts of two bytes: each such subtree is weighed by one task from the counts of all
blocks of documents, and only what is above them, which does not grow with the corpus, is put together.

The scores stand beside those of a plain word-frequency model. For these, words are counted per block
of documents, so that a word reaches its counter once per block however often it occurs; the counter adds
the blocks up and sends the total back to the blocks that hold the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, read_table, text_slices

DEPTH = 5
#: Bytes of text per block of documents, and per piece whose bytes are scored together. A block asks
#: for the score of each distinct gram once.
BLOCK_BYTES, PIECE_BYTES = 1 << 24, 1 << 21
#: Grams of several blocks that are weighed together.
SUBTREE_GRAMS = 1 << 18
#: A text ends with this byte; no word can hold it.
END = b"\n"
LOG_GAMMA = {more: np.array([math.lgamma(count + more) for count in range(1 << 12)]) for more in (0.5, 1.0)}
#: Subtrees put together from all blocks, see ``merge_subtrees``.
MERGED_COLUMNS = (
    "gram array<long>, n array<long>, block array<long>, subtree array<int>, size array<int>, place array<int>, "
    "node array<int>, zeros array<double>, ones array<double>, longer array<double>"
)
KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
MERGED = pa.schema([(name, pa.list_(KINDS[kind[6:-1]])) for name, kind in map(str.split, MERGED_COLUMNS.split(", "))])


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text with its ``DEPTH`` predecessors, as one integer, and the text it is in.

    Zeros stand before a text. The nearest predecessor is the highest byte and the byte itself the lowest,
    so that sorted grams stand in the order of the tree.
    """
    coded = [bytes(DEPTH) + b" ".join((text or "").encode().lower().split()) + END for text in texts]
    flat = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64)
    sizes = np.array([len(c) for c in coded], np.int64)
    grams = flat.copy()
    for back in range(1, DEPTH + 1):
        grams[back:] |= flat[: len(flat) - back] << np.uint64(8 * (DEPTH + 1 - back))
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= DEPTH
    return grams[inside], text[inside]


def log_gamma(count: np.ndarray, more: float) -> np.ndarray:
    """Log of the gamma function of each ``count + more``: from a table, and by Stirling's series beyond it."""
    found = LOG_GAMMA[more][np.minimum(count, len(LOG_GAMMA[more]) - 1)]
    large = np.flatnonzero(count >= len(LOG_GAMMA[more]))
    x = count[large] + more
    found[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return found


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The log probability each node gives to its decisions, and the share of its own estimate in it.

    The own estimate is the Krichevsky-Trofimov rule's; ``longer`` is the joint one of the node's longer contexts.
    """
    own = log_gamma(zeros, 0.5) + log_gamma(ones, 0.5) - log_gamma(zeros + ones, 1.0) - math.log(math.pi)
    own[zeros + ones == 0] = 0.0
    if longer is None:
        return own, np.ones(len(own))
    weighted = np.logaddexp(own, longer) - math.log(2)
    return weighted, np.exp(own - math.log(2) - weighted)


def descend(above: tuple, zeros: np.ndarray, ones: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the root on, a node's chance of a one mixes the estimates after all its shorter contexts and its own.

    ``above`` and the result hold what is mixed so far, the weight still open, and the chance after the longest context known.
    """
    mixed, left, chance = above
    own = left * (ones + 0.5) / (zeros + ones + 1)
    return mixed + share * own, left * (1 - share), np.where(zeros + ones > 0, mixed + own, chance)


class Subtrees:
    """The tree below some contexts of two bytes: sorted distinct ``grams`` and how often training holds each."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts, self.byte = grams, counts, grams & 255
        self.levels = []  # of each context length: the grams in the order of its nodes, and the nodes' sorted numbers
        for depth in range(DEPTH, 1, -1):
            node = grams >> 8 * (DEPTH + 1 - depth) << 8 | self.byte
            order = np.argsort(node, kind="stable")
            self.levels.append((order, node[order]))

    def top(self, bit: int) -> np.ndarray:
        """Each gram's node of this decision after one byte of context: that byte, and the higher bits after a one."""
        return self.grams >> 8 * DEPTH << 8 | 1 << bit | self.byte >> 8 - bit

    def weighed(self, bit: int) -> list[tuple[np.ndarray, ...]]:
        """From the longest contexts up: each gram's node, a gram of each node, and the node's zeros, ones, log probability and share."""
        one, found = (self.byte >> 7 - bit & 1).astype(bool), []
        for order, sorted_nodes in self.levels:
            path = sorted_nodes >> 8 - bit
            new = np.append(True, path[1:] != path[:-1])
            node = np.empty(len(order), np.int32)
            node[order] = np.cumsum(new, dtype=np.int32) - 1
            first = order[new]
            every = np.bincount(node, self.counts, len(first)).astype(np.int64)
            ones = np.bincount(node, self.counts * one, len(first)).astype(np.int64)
            longer = np.bincount(node[found[-1][1]], found[-1][4], len(first)) if found else None
            found.append((node, first, every - ones, ones, *weigh(every - ones, ones, longer)))
        return found

    def summary(self) -> list[np.ndarray]:
        """Nodes after one byte of context that training reaches, their zeros and ones, and the log probability of what is below."""
        sums = np.zeros((3, 1 << 16))
        for bit in range(8):
            _, first, zeros, ones, weighted, _ = self.weighed(bit)[-1]
            for total, part in zip(sums, (zeros, ones, weighted)):
                total += np.bincount(self.top(bit)[first], part, 1 << 16)
        nodes = np.flatnonzero(sums[0] + sums[1])
        return [nodes, *sums[:, nodes]]

    def scores(self, above: tuple) -> np.ndarray:
        """Log10 probability of each gram's last byte. ``above`` holds what ``descend`` found for the nodes after one byte."""
        total = np.zeros(len(self.grams))
        for bit in range(8):
            state = tuple(part[self.top(bit)] for part in above)
            for node, _, zeros, ones, _, share in reversed(self.weighed(bit)):
                state = descend(state, zeros[node], ones[node], share[node])
            chance = np.clip(state[2], 1e-9, 1 - 1e-9)
            total += np.log10(np.where(self.byte >> 7 - bit & 1, chance, 1 - chance))
        return total


def whole_subtrees(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Put sorted rows together to tables that hold all rows of their subtrees and about ``SUBTREE_GRAMS`` grams."""
    held, many, last = [], 0, None
    for batch in rows:
        if not len(batch):
            continue
        subtree = np.asarray(batch["subtree"])
        end = np.searchsorted(subtree, last, "right") if held else 0
        if many >= SUBTREE_GRAMS and end < len(batch):
            yield pa.Table.from_batches([*held, batch.slice(0, end)])
            held, many, batch = [], 0, batch.slice(end)
        held.append(batch)
        many, last = many + len(batch["grams"].flatten()), subtree[-1]
    if held:
        yield pa.Table.from_batches(held)


def merge_subtrees(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what all blocks count in a subtree. A row has some subtrees whole, and where each block's grams are in them."""
    for table in whole_subtrees(rows):
        size = np.asarray(pc.list_value_length(table["grams"]), np.int64)
        low = np.asarray(table["grams"].combine_chunks().flatten()).astype(np.int64) + (1 << 31)
        grams, place = np.unique(np.repeat(np.asarray(table["subtree"], np.int64), size) << 32 | low, return_inverse=True)
        counts = np.bincount(place, np.asarray(table["n"].combine_chunks().flatten()), len(grams)).astype(np.int64)
        # Sorted numbers are kept as steps, which take less room.
        columns = [np.diff(grams, prepend=0), counts, table["block"], table["subtree"], size, np.diff(place, prepend=0)]
        columns += Subtrees(grams, counts).summary()
        yield pa.record_batch([pa.array([np.asarray(c)], f.type) for c, f in zip(columns, MERGED)], schema=MERGED)


def above_subtrees(merged: DataFrame) -> tuple[np.ndarray, ...]:
    """Weigh the tree's nodes after no and one byte of context, of which there are at most 65,280 whatever the corpus."""
    nodes = merged.select(F.explode(F.arrays_zip("node", "zeros", "ones", "longer")).alias("at")).groupBy("at.node")
    found = nodes.agg(F.sum("at.zeros"), F.sum("at.ones"), F.sum("at.longer")).toArrow()
    sums = np.zeros((3, 1 << 16))
    sums[:, np.asarray(found[0], np.int64)] = [np.asarray(column) for column in found.columns[1:]]
    zeros, ones = sums[:2].astype(np.int64)
    weighted, share = weigh(zeros, ones, sums[2])
    root = [part.reshape(256, 256).sum(0) for part in (zeros, ones, weighted)]
    state = descend((0.0, 1.0, 0.5), *root[:2], weigh(*root)[1])
    return descend(tuple(np.tile(part, 256) for part in state), zeros, ones, share)


def score_subtrees(asked: DataFrame, scratch: Scratch) -> DataFrame:
    """Weigh the tree of all grams ``asked (block, subtree, grams, n)`` and return ``block, subtree, scores``.

    A subtree has the grams with the same two last bytes of context. ``grams`` are the sorted other four bytes, less 2^31, and ``n``
    how often the block's training texts hold each; the scores stand in the same order. Grams that training never
    holds do not change the tree; each of their decisions has the chance after the longest context known for it.
    """
    sorted_rows = asked.select("block", "subtree", "grams", "n").repartition("subtree").sortWithinPartitions("subtree")
    merged = scratch.save(sorted_rows.mapInArrow(merge_subtrees, MERGED_COLUMNS), "subtrees")
    above = asked.sparkSession.sparkContext.broadcast(above_subtrees(merged))

    def answer(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in rows for i in range(len(batch))):
            steps, counts, block, subtree, size, place = (np.asarray(column.flatten()) for column in row.columns)
            scores = Subtrees(np.cumsum(steps), counts).scores(above.value)[np.cumsum(place)]
            ends = pa.array(np.append(0, np.cumsum(size)), pa.int32())
            yield pa.record_batch([pa.array(block), pa.array(subtree), pa.ListArray.from_arrays(ends, scores)], ["block", "subtree", "scores"])

    return merged.select(*MERGED.names[:6]).mapInArrow(answer, "block long, subtree int, scores array<double>")


def score_grams(grams: DataFrame, scratch: Scratch) -> DataFrame:
    """``gram`` and ``score`` of distinct ``grams (gram, n)``, as ``score_subtrees`` weighs them."""
    subtree = F.shiftright("gram", 32).cast("int").alias("subtree")
    rows = grams.groupBy(subtree).agg(F.sort_array(F.collect_list(F.struct("gram", "n"))).alias("asked"))
    low = F.transform("asked.gram", lambda gram: (gram.bitwiseAND(F.lit((1 << 32) - 1)) - (1 << 31)).cast("int"))
    scores = score_subtrees(rows.select(F.lit(0).cast("long").alias("block"), "subtree", low.alias("grams"), F.col("asked.n").alias("n")), scratch)
    both = rows.join(scores, "subtree").select(F.explode(F.arrays_zip(F.col("asked.gram").alias("gram"), F.col("scores").alias("score"))).alias("at"))
    return both.select("at.gram", "at.score")


def coded_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of some texts, the number of each byte's gram among them, and the text it is in."""
    grams, text = text_grams(texts.to_pylist())
    coded = pa.array(grams.view(np.int64)).dictionary_encode()
    return np.asarray(coded.dictionary), np.asarray(coded.indices), text


def coded_pieces(texts: pa.ChunkedArray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Sorted distinct grams of a block, and of each piece: its grams' places among them, each byte's gram, and the texts' bytes."""
    pieces, some = [], [np.zeros(0, np.int64)]
    for chunk in texts.chunks:
        for piece in text_slices(pa.record_batch([chunk], ["text"]), 0, PIECE_BYTES):
            grams, codes, text = coded_grams(piece.column(0))
            some.append(grams)
            pieces.append((codes, np.bincount(text, minlength=len(piece))))
    # Sorting is many times faster here than np.unique, which hashes integers.
    ordered = np.sort(np.concatenate(some))
    distinct = ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]
    return distinct, [(np.searchsorted(distinct, grams), *piece) for grams, piece in zip(some[1:], pieces)]


def block_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words of a block in byte order, the number of each word in its texts, and the text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("").combine_chunks()))
    text = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(split)))
    coded = split.flatten().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    words, number = coded.dictionary.take(order), np.empty(len(order), np.int64)
    number[np.asarray(order)] = np.arange(len(order))
    codes = number[np.asarray(coded.indices)] if len(order) else np.zeros(0, np.int64)
    if len(words) and not words[0].as_py():  # what stands before leading blanks
        words, text, codes = words[1:], text[codes > 0], codes[codes > 0] - 1
    return words, codes, text


def count_block(block: pa.Table) -> pa.Table:
    """How often the training texts of a block hold each word, and each gram of any of its texts, by subtree."""
    words, codes, text = block_words(block["text"])
    learned = ~np.asarray(block["held_out"])
    seen = np.bincount(codes, learned[text], len(words)).astype(np.int64)
    grams, pieces = coded_pieces(block["text"])
    counts, at = np.zeros(len(grams)), 0
    for place, codes, sizes in pieces:
        counts[place] += np.bincount(codes, np.repeat(learned[at : at + len(sizes)], sizes), len(place))
        at += len(sizes)
    subtree, first = np.unique(grams >> 32, return_index=True)
    ends = pa.array(np.append(first, len(grams)), pa.int32())
    low = ((grams & (1 << 32) - 1) - (1 << 31)).astype(np.int32)
    name = block["block"][0]
    by_word = pa.table({"code": pa.array(np.arange(len(words), dtype=np.int32)), "word": words.cast(pa.string()), "seen": seen})
    by_subtree = pa.table({
        "subtree": pa.array(subtree, pa.int32()), "grams": pa.ListArray.from_arrays(ends, low),
        "n": pa.ListArray.from_arrays(ends, counts.astype(np.int64)),
    })
    both = pa.concat_tables([by_word, by_subtree], promote_options="default")
    return both.add_column(0, "block", pa.repeat(name, len(both)))


def total_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of words that all came to this task, and answer every block that sent one."""
    table = pa.Table.from_batches(rows) if (rows := list(rows)) else None
    if table is None or not len(table):
        return
    word = table["word"].combine_chunks().dictionary_encode()
    word = np.asarray((word.combine_chunks() if isinstance(word, pa.ChunkedArray) else word).indices)
    seen = np.bincount(word, np.asarray(table["n"])).astype(np.int64)
    first = np.zeros(len(word), bool)
    first[np.unique(word, return_index=True)[1]] = True
    out = pa.table([table["block"], table["code"], pa.array(seen[word]), pa.array(first & (seen[word] > 0))], ["block", "code", "seen", "new"])
    yield from out.to_batches()


def score_texts(docs: DataFrame, held_out: Column, scratch: Scratch) -> DataFrame:
    """Score every text of ``docs (doc_id, text, ...)`` by a model of those that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Tokens are the
    words and one end. ``score`` is the log10 probability that the context tree gives the text;
    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over its tokens, with the token's count, all tokens and the
    distinct ones in training. A null text is empty; an empty text is one end. Repeated rows count
    each; other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES)))
    columns = "block long, code int, word string, seen long, subtree int, grams array<int>, n array<long>"
    counts = scratch.save(blocked.groupBy("block").applyInArrow(count_block, columns), "counts")
    words = counts.where("word is not null").select("block", "code", "word", F.col("seen").alias("n"))
    totals = words.repartition("word").mapInArrow(total_words, "block long, code int, seen long, new boolean")
    totals = scratch.save(totals, "words")
    known = score_subtrees(counts.where("subtree is not null"), scratch)
    scratch.drop("counts")
    answers = totals.unionByName(known, allowMissingColumns=True)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        totals, known = answers.filter(pc.is_valid(answers["code"])), answers.filter(pc.is_valid(answers["subtree"]))
        # In the order of their subtrees, the scores are in the order of the block's distinct grams.
        logs = np.asarray(known.sort_by("subtree")["scores"].combine_chunks().flatten())
        scores, sizes = [], []
        for place, codes, size in coded_pieces(block["text"])[1]:
            scores.append(np.bincount(np.repeat(np.arange(len(size)), size), logs[place][codes], len(size)))
            sizes.append(size)
        words, codes, text = block_words(block["text"])
        seen = np.zeros(len(words), np.int64)
        seen[np.asarray(totals["code"])] = np.asarray(totals["seen"])
        new = np.zeros(len(block), np.int64)
        new[:1] = np.asarray(totals["new"]).sum()
        columns = [
            np.bincount(text, minlength=len(block)), np.bincount(text, seen[codes] > 0, len(block)).astype(np.int64),
            np.bincount(text, np.log10(seen[codes] + 1), len(block)), np.concatenate(scores), np.concatenate(sizes), new,
        ]
        names = ["words", "known", "logs", "score", "bytes", "new"]
        return pa.table([block["doc_id"], block["held_out"], *map(pa.array, columns)], ["doc_id", "held_out", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, words long, known long, logs double, score double, bytes long, new long"
    scored = scratch.save(blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema), "scores")
    ends, tokens, distinct = scored.agg(
        F.count_if(~F.col("held_out")), F.sum(F.when(~F.col("held_out"), F.col("words") + 1)), F.sum("new")
    ).first()
    tokens, distinct = tokens or 0, (distinct or 0) + (ends > 0)
    base = F.col("logs") + F.log10(F.lit(ends + 1.0)) - (F.col("words") + 1) * F.log10(F.lit(tokens + distinct + 1.0))
    return scored.select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("bytes")).alias("bits_per_byte"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, learning from six sevenths of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), fold, Scratch(spark, "likelihood"))

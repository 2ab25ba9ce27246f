"""Corpus operators against brute force on small made-up texts, with nulls, blanks, ties and repeats."""

import math
import os
import random
import tracemalloc
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from feedpulse.llm import byte_pairs, context_tree, line_runs, mixing, repeated_spans, simhash, toxicity
from feedpulse.llm.common import Scratch, connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def corpus(spark, seed=1):
    """Made-up texts of a few words, so that lines and spans repeat, and odd rows."""
    draw = random.Random(seed)
    words = "a b c d e été 東京 the of".split()
    lines = [" ".join(draw.choices(words, k=draw.randint(1, 12))) for _ in range(12)]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 9))) for _ in range(40)]
    texts += [None, "", " \n\t", texts[3], texts[3], "x" * 5000, " ".join(draw.choices(words, k=3000)), "a " * 100]
    rows = [(i, t, None, draw.choice(["s1", "s2", None]), len(t or ""), "other") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA), [*rows, rows[5]]


@pytest.fixture(scope="module")
def sample(spark):
    docs, rows = corpus(spark)
    return docs.repartition(3), rows


def test_mix_takes_each_source_to_its_target(spark, sample):
    docs, rows = sample
    found = mixing.mix_sources(docs, Scratch(spark, "t")).collect()
    assert len(found) == len(rows)
    taken, target = Counter(), {}
    for row in found:
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    mixed = mixing.mixed_documents(docs, Scratch(spark, "t"))
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_near_duplicates_equal_brute_force(spark, sample):
    docs, rows = sample
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, Scratch(spark, "t")).collect()}
    prints = {r[0]: simhash.fingerprint(r[1]) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert {i: r.component_id for i, r in found.items()} == root
    kept = simhash.drop_near_duplicates(docs, Scratch(spark, "t"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_fingerprints_within_three_bits_are_all_linked(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(64) for _ in range(20)]
    codes = {b ^ sum(1 << i for i in draw.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 3, 4)}
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    expected = {frozenset(p) for p in combinations(codes, 2) if (p[0] ^ p[1]).bit_count() <= 3}
    assert {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links} == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "t"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 140)}


def kept_lines(rows, min_words):
    seen, out = {}, {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}):
        lines = [(n, line.split()) for n, line in enumerate(text.split("\n")) if line.split()]
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if sum(len(w) for _, w in lines[start:end]) >= min_words:
                    run = tuple(" ".join(w) for _, w in lines[start:end])
                    if run in seen:
                        gone |= {n for n, _ in lines[start:end]}
                    seen[run] = True
        left = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
        if not gone or left.split():
            out[doc_id] = left
    return out


@pytest.mark.parametrize("min_words", [1, 10, 25])
def test_repeated_line_runs_equal_brute_force(spark, sample, min_words):
    docs, rows = sample
    found = line_runs.drop_repeated_lines(docs, Scratch(spark, "t"), min_words)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in found.collect()} == kept_lines(rows, min_words)


def test_short_lines_at_the_end_of_a_repeated_run_go_with_it(spark):
    run = "one two three four five six seven eight nine ten eleven twelve\nand three more"
    docs = spark.createDataFrame([(1, run), (2, run), (3, f"before\n{run}\nafter"), (4, "and three more")], "doc_id long, text string")
    found = line_runs.drop_repeated_lines(docs, Scratch(spark, "t")).collect()
    assert {r.doc_id: r.text for r in found} == {1: run, 3: "before\nafter", 4: "and three more"}


def test_repeated_spans_equal_brute_force(spark, sample):
    docs, rows = sample
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}):
        words, gone = text.split(), set()
        for start in range(len(words) - 19):
            span = tuple(words[start : start + 20])
            if span in seen:
                gone |= set(range(start, start + 20))
            seen.add(span)
        expected[doc_id] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    found = repeated_spans.drop_repeated_spans(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_byte_pairs_equal_the_tokenizer_library_and_round_trip(spark, sample):
    docs, rows = sample
    ranks = byte_pairs.load_ranks(byte_pairs.ranks_path(os.environ["TOKENIZER_DIR"]))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(found) == len(rows)
    text = {r[0]: r[1] or "" for r in rows}
    for row in found:
        assert row.ids == library.encode_ordinary(text[row.doc_id])
        assert bytes(row.decoded).decode() == text[row.doc_id]


def test_encoding_holds_few_bytes_for_each_byte_of_text():
    encoder = byte_pairs.TextEncoder(byte_pairs.Merges(byte_pairs.load_ranks(byte_pairs.ranks_path())))
    # Made-up words; their texts are encoded in one piece.
    texts = [" ".join(f"w{i * j % 97}" for j in range(2000)) for i in range(1, 200)]
    encoder.encode(texts[:2])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 12 * sum(map(len, texts))


def test_toxicity_finds_unseen_misspellings(spark):
    # Made-up insults stand for toxic words.
    draw = random.Random(2)
    plain = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = draw.choices(plain, k=30) + (["blorgface", "snurkhead"] if toxic else [])
        rows.append((i, " ".join(draw.sample(words, len(words)))))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, "mild words blorgfase here"), (9001, None), (9002, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (9001, None)], "doc_id long, toxic int"))
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((score[i] >= 0.5) == bool(y) for i, y in labels)
    assert score[9000] >= 0.5 > score[9001] == score[9002]


def test_scratch_sends_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["bytes"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r.bytes for r in Scratch(spark, "t").save(texts.mapInArrow(sizes, "bytes long"), "sizes").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
    assert spark.conf.get(setting) == before


def tree_chances(texts):
    """Chance of a one at a node by context-tree weighting over every context, straight from its definition."""
    grams, counts, size = Counter(), Counter(), context_tree.DEPTH
    for text in texts:
        data = bytes(size) + " ".join(text.lower().split()).encode() + b"\n"
        grams.update(data[at - size : at + 1] for at in range(size, len(data)))
    for gram, n in grams.items():
        bits = f"{gram[-1]:08b}"
        for d in range(size + 1):
            for i in range(8):
                counts[gram[size - d : -1], bits[:i], bits[i]] += n
    below = {}
    for context, path, _ in counts:
        if context:
            below.setdefault((context[1:], path), set()).add(context)

    def own(context, path):
        a, b = counts[context, path, "0"], counts[context, path, "1"]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi), (b + 0.5) / (a + b + 1)

    @cache
    def weighted(context, path):
        if len(context) == context_tree.DEPTH:
            return own(context, path)[0]
        pair = own(context, path)[0], sum(weighted(c, path) for c in below[context, path])
        return max(pair) + math.log1p(math.exp(-abs(pair[0] - pair[1]))) - math.log(2)

    def chance(context, path):
        mixed, left, found = 0.0, 1.0, 0.5
        for d in range(context_tree.DEPTH + 1):
            node = context[len(context) - d :], path
            if not counts[(*node, "0")] + counts[(*node, "1")]:
                break
            log, one = own(*node)
            found = mixed + left * one
            share = math.exp(log - math.log(2) - weighted(*node)) if d < context_tree.DEPTH else 1
            mixed, left = mixed + left * share * one, left * (1 - share)
        return found

    return chance


def test_context_tree_keeps_every_context(spark):
    # Made-up texts: "qzxj" stands once among 300,000 bytes and must still predict what follows it.
    texts = ["the of and " * 9000, "qzxjk", "a b c " * 35000, "qzxjk", "qzxjv the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chance = tree_chances(texts[:3])
    for row in context_tree.score_texts(docs, docs["doc_id"] > 2, Scratch(spark, "t")).where("held_out").collect():
        data, expected = bytes(context_tree.DEPTH) + texts[row.doc_id].encode() + b"\n", 0.0
        for at in range(context_tree.DEPTH, len(data)):
            bits = f"{data[at]:08b}"
            for i in range(8):
                one = chance(data[at - context_tree.DEPTH : at], bits[:i])
                expected += math.log10(one if bits[i] == "1" else 1 - one)
        assert row.score == pytest.approx(expected, abs=1e-4)


def test_context_tree_is_the_same_in_pieces_and_parts(monkeypatch):
    # Made-up texts in two blocks; grams, counts and places must not depend on how they are cut for a task.
    draw = random.Random(5)
    texts = [" ".join(draw.choices("a b the of étude 東京 zebra".split(), k=draw.randint(0, 60))) for _ in range(80)]

    def merged():
        blocks = [
            pa.table({"block": pa.repeat(pa.scalar(b), 40), "text": texts[b::2], "held_out": [i % 7 == 2 for i in range(40)]}) for b in (0, 1)
        ]
        rows = pa.concat_tables([context_tree.count_block(block) for block in blocks])
        rows = rows.filter(rows["subtree"].is_valid()).sort_by([("subtree", "ascending"), ("block", "ascending")])
        rows = rows.select(["block", "subtree", "grams", "n"]).combine_chunks().to_batches(max_chunksize=7)
        found, parts = {}, list(context_tree.merge_subtrees(iter(rows)))
        for part in parts:
            steps, counts, block, subtree, size, place = ([*column[0].as_py()] for column in part.columns[:6])
            grams, place = np.cumsum(steps), np.cumsum(place)
            for b, t, end, many in zip(block, subtree, np.cumsum(size), size):
                found[b, t] = [(int(grams[i]), counts[i]) for i in place[end - many : end]]
        return len(parts), found

    parts, whole = merged()
    monkeypatch.setattr(context_tree, "PIECE_BYTES", 500)
    monkeypatch.setattr(context_tree, "SUBTREE_GRAMS", 20)
    more, cut = merged()
    learned = [t for b in (0, 1) for i, t in enumerate(texts[b::2]) if i % 7 != 2]
    expected = Counter(context_tree.text_grams(learned)[0].tolist())
    assert parts == 1 and more > 5 and cut == whole
    assert all(expected[gram] == n for pairs in cut.values() for gram, n in pairs)
    assert {gram for pairs in cut.values() for gram, _ in pairs} == {*context_tree.text_grams(texts)[0].tolist()}


def test_context_tree_is_a_distribution_and_beats_no_model(spark, sample):
    docs, rows = sample
    grams = Counter(context_tree.text_grams([r[1] for r in rows])[0].tolist())
    after = context_tree.text_grams(["the of"])[0].tolist()[3]
    every = [after & ~0xFF | byte for byte in range(256)]
    asked = spark.createDataFrame([(g, grams[g]) for g in {*grams, *every}], "gram long, n long")
    scores = dict(context_tree.score_grams(asked, Scratch(spark, "t")).collect())
    assert sum(10 ** scores[g] for g in every) == pytest.approx(1)
    found = context_tree.score_texts(docs, docs["doc_id"] % 7 == 2, Scratch(spark, "t")).collect()
    tokens = {r[0]: (r[1] or "").lower().split() + ["\n"] for r in rows}
    training = Counter(w for r in rows if r[0] % 7 != 2 for w in tokens[r[0]])
    assert len(found) == len(rows)
    for row in found:
        assert row.n_tokens == len(tokens[row.doc_id]) and row.train_tokens == training.total()
        assert row.n_known == sum(w in training for w in tokens[row.doc_id])
        base = sum(math.log10((training[w] + 1) / (training.total() + len(training) + 1)) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(base)
    assert sum(r.score for r in found) > sum(r.base_score for r in found) * 2


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = byte_pairs.load_ranks(byte_pairs.ranks_path(os.environ["TOKENIZER_DIR"]))
    for result in (
        mixing.mix_sources(none, Scratch(spark, "t")),
        mixing.mixed_documents(none, Scratch(spark, "t")),
        simhash.near_duplicates(none, Scratch(spark, "t")),
        line_runs.drop_repeated_lines(none, Scratch(spark, "t")),
        repeated_spans.drop_repeated_spans(none),
        byte_pairs.encode_texts(none, ranks),
        context_tree.score_texts(none, none["doc_id"] == 1, Scratch(spark, "t")),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert result.collect() == []


def test_pipeline_keeps_the_columns_until_it_encodes(spark, sample, tmp_path):
    docs, rows = sample
    spark.createDataFrame([(r[0], int(r[0] == 1)) for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert all(r.n_tokens == len(r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())

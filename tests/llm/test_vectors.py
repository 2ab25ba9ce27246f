"""Vector searches and the archive audit against brute force on small made-up rows."""

import numpy as np

from feedpulse.llm import fixity, hamming_search, projection_forest
from feedpulse.llm.common import Scratch


def test_forest_finds_most_neighbours_and_scores_exactly(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 16)).astype(np.float32).astype(float)
    vectors[100:160] = vectors[100]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = projection_forest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), Scratch(spark, "t"), leaf_size=32)
    lengths, hits = np.linalg.norm(vectors, axis=1), 0
    rows = found.collect()
    for query in range(0, 600, 50):
        score = (vectors @ vectors[query] / lengths / lengths[query]).round(12)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - score[i]) < 1e-9 for _, i, s in mine)
        hits += len(set(best) & {m[1] for m in mine})
    assert len(rows) == 60 and hits >= 54


def test_code_search_is_exact(spark):
    draw = np.random.default_rng(2)
    codes = draw.integers(-(2**63), 2**63, 300)
    codes[50:90] = codes[50]
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[3], (None, 5), (999, None)], "vec_id long, code long")
    found = hamming_search.nearest_codes(table, table.where("vec_id % 50 = 0"), Scratch(spark, "t")).collect()
    for query in range(0, 300, 50):
        distance = [(int(codes[i] ^ codes[query]) % 2**64).bit_count() for i in range(300)]
        best = sorted((distance[i], i) for i in range(300) if i != query)[:5]
        assert sorted((r.distance, r.vec_id) for r in found if r.query_id == query) == best


def test_searches_take_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert projection_forest.nearest_neighbours(none, none, Scratch(spark, "t")).collect() == []
    codes = spark.createDataFrame([], "vec_id long, code long")
    assert hamming_search.nearest_codes(codes, codes, Scratch(spark, "t")).collect() == []


def test_audit_finds_exactly_the_damage(spark):
    rows = [(i, f"http://example.org/{i}", "x" * (i * 37 % 9000)) for i in range(400)] + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    record = fixity.warc_record(pages["page_id"], pages["url"], pages["html"]).alias("record")
    index = fixity.archive_index(pages.select("page_id", record), 3).cache()
    assert index.where("page_id is null").count() == 1
    assert fixity.audit_replicas(index, index, Scratch(spark, "t")).collect() == []
    # Deliberately corrupted: one record altered, one lost, one whole range of records lost.
    replica = index.where("page_id is null or page_id <> 17 and not page_id between 200 and 220").selectExpr(
        "volume", "offset", "length", "page_id", "if(page_id = 5, 'changed', digest) as digest"
    )
    found = {r.page_id: r.status for r in fixity.audit_replicas(index, replica, Scratch(spark, "t")).collect()}
    assert found == {5: "altered", 17: "missing"} | {i: "missing" for i in range(200, 221)}
    empty = index.where("false")
    assert fixity.audit_replicas(empty, empty, Scratch(spark, "t")).collect() == []


def test_audit_of_damaged_records_reports_no_moved_ones(spark):
    rows = [(i, f"http://example.org/{i}", "x" * (i * 37 % 9000)) for i in [*range(400), 7, 7, 8]] + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = pages.select("page_id", fixity.warc_record(pages["page_id"], pages["url"], pages["html"]).alias("record"))
    # Deliberately corrupted: one record altered, one cut short, one lost, one added; all later ones move.
    replica = records.where("page_id is null or page_id <> 2").selectExpr(
        "page_id", "case page_id when 5 then concat('w', substring(record, 2)) when 3 then left(record, 50) else record end as record"
    ).union(spark.createDataFrame([(1000, "new")], "page_id long, record string"))
    sides = [fixity.archive_index(side, 3) for side in (records, replica)]
    found = fixity.audit_replicas(*sides, Scratch(spark, "t")).collect()
    assert sorted((r.page_id, r.status) for r in found) == [(2, "missing"), (3, "altered"), (5, "altered"), (1000, "added")]

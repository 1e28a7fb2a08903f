"""Every corpus operator on odd rows, with clashing extra columns, and on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plumage.llm.search import largest_products
from plumage.llm.threads import ordered_turns, prefix_trie

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up documents: null, empty, blank, very long, repeated, tied and ordinary ones.
ROWS = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t\n ", "en", None, 5), (4, "1234 !?", None, "b", 7),
    (5, "the long tale of the sea " * 20_000, "en", "a", 500_000), (6, "word", "en", "a", 4), (7, "word", "fr", "b", 4),
    (8, "le chat est sur la table et le chien dort\n" * 5, "fr", "b", 210), (8, "le chat est sur la table", "fr", "b", 24),
    (8, "le chat est sur la table", "fr", "b", 24), (9, "the cat is on the table and the dog sleeps", "en", "", 42),
    (10, "ünïcödé \U0001f600 text\r\nwith odd signs ", "xx", "a", 30),
]
#: Names that the operators use inside or return.
CLASHING = ("id", "key", "class", "hash", "check", "size", "slot", "bucket", "words", "bits", "score", "covered", "_id",
            "lines", "kind", "shard", "batch", "cluster", "range", "quality", "target", "removed_lines", "vector")


def with_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))


def test_trie_of_odd_conversations(spark):
    """Made-up turns: null and repeated numbers, null role and text, and a row without a conversation."""
    rows = [(1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"), (2, 1, "", ""), (None, 1, "user", "x"), (-3, 0, "user", "")]
    said = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    wide = said.withColumns({c: F.lit("x") for c in ("turns", "depth", "a", "b", "span", "n_convs")})
    for turns in (said, wide):
        nodes = {(r.depth, r.conv_id): r for r in prefix_trie(ordered_turns(turns)).collect()}
        assert set(nodes) == {(0, -3), (1, -3), (1, 1), (2, 1), (3, 1)}
        assert (nodes[0, -3].n_convs, nodes[0, -3].n_children, nodes[0, -3].n_leaves) == (3, 2, 2)
        assert nodes[1, 1].n_convs == 2 and nodes[2, 1].parent_conv_id == 1
    assert prefix_trie(ordered_turns(said.limit(0))).count() == 0


def test_search_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, None), (3, []), (4, [None, 1]), (5, [3, 1]), (6, [3, 1]), (7, [1, 2, 3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns({c: F.lit(0) for c in ("n", "block")})
    got = largest_products(vectors, vectors, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 5, 5), (1, 2, 6, 5), (5, 1, 6, 10), (5, 2, 1, 5), (6, 1, 5, 10), (6, 2, 1, 5)]
    assert largest_products(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pipeline_stages(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_row_of_each_class_stays(spark):
    """Made-up rows: 1 twice over, its copy 2, two other texts under one key, and one without a key."""
    text = "the cat is on the table and the dog sleeps"
    rows = [(1, text), (1, text), (2, text), (3, "another tale of the sea"), (3, "le chat est sur la table"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], *rows[3:]], key=repr)


def test_texts_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(*row[:2], None, *row[3:]) for row in ROWS], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 7, 8, 8, 8, 9, 10]


def test_mix_keeps_documents_without_id(spark):
    # A single source gives each of its documents once.
    rows = [(None, "one two three", "en", None, 13), (None, "four five", "en", None, 9), (1, "six", "en", None, 3)]
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(rows, key=repr)

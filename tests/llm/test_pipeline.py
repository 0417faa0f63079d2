"""Every stage of the pipeline on odd tables. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from candlelake.llm import mixing

RNG = random.Random(11)
WORDS = "the house and river were quiet that night while people walked home over old bridge with their dogs under bright stars".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
KEEPING = corpus_pipeline.STAGES[:4]
#: Names that the stages use for columns of their own.
CLASHING = ["host", "declared", "p", "likelihood", "removed_bytes", "spans", "taken", "copy", "size", "extra", "component_id", "a b.c"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a table of 60 documents, some with NULL or empty texts, languages or sources."""
    texts = [" ".join(RNG.choices(WORDS, k=RNG.randint(20, 90))) for _ in range(57)] + [None, "", " ".join(RNG.choices(WORDS, k=30_000))]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def plain(spark, tables):
    """What each stage returns for the table as it is."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return {name: Counter(map(tuple, stage(spark, docs, tables).select(*docs.columns).collect())) for name, stage in KEEPING}


@pytest.mark.parametrize(("name", "stage"), KEEPING)
def test_extra_columns_are_carried_along(spark, tables, plain, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    wide = docs.selectExpr("*", *(f"concat(doc_id, ' {c}') as `{c}`" for c in CLASHING))
    out = stage(spark, wide, tables)
    rows = out.collect()
    assert out.columns == wide.columns
    assert Counter(tuple(r[: len(docs.columns)]) for r in rows) == plain[name]
    assert all(r[len(docs.columns) + i] == f"{r.doc_id} {c}" for r in rows for i, c in enumerate(CLASHING))


@pytest.mark.parametrize(("name", "stage"), KEEPING)
def test_repeated_rows_are_treated_alike(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = Counter(r.doc_id for r in stage(spark, docs.unionByName(docs), tables).collect())
    most = 2 * (mixing.MOST_COPIES if name == "mixing" else 1)
    assert found and all(n % 2 == 0 and n <= most for n in found.values())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_tables_give_empty_results(spark, tables, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0


def test_many_sources_are_routed_quickly():
    sizes = {(f"s{i}",): 10 for i in range(100_000)}
    taken = mixing.route(sizes, {s: 15 for (s,) in sizes})
    assert set(taken.values()) == {15}

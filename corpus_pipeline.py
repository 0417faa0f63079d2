"""From raw documents to packed training sequences, stage by stage.

Each stage is written as Parquet under the shared checkpoint folder and read again, so
a lost executor costs at most its stage. Rows that share a ``doc_id`` count as one document:
they stay, change or go together. NULL and empty texts have no known language, so the first
stage drops them; the others take them as they come. An empty table gives an empty result.
"""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import chunks, language, mixing, packing, simhash
from candlelake.llm.text import read_table
from candlelake.session import checkpoint_root, work_dir

#: What a table of documents holds; stages may see any other columns only as one struct.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_extra_columns(stage: Stage) -> Stage:
    """``stage``, keeping all further columns of its documents, so their names never clash with its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        extra = {c: f"x{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        if not extra:
            return stage(spark, docs, tables_dir)
        packed = F.struct(*(F.col(f"`{c}`").alias(x) for c, x in extra.items())).alias("extra")
        found = stage(spark, docs.select(*(c for c in docs.columns if c not in extra), packed), tables_dir)
        return found.select(*(F.col(f"extra.{extra[c]}").alias(c) if c in extra else F.col(c) for c in docs.columns))

    return run_stage


@carrying_extra_columns
def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` from the text, the declared language and the source's habits; texts of no known language go."""
    model = language.fit(read_table(spark, tables_dir, "documents"))
    evidence = docs.select("*", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("ending"))
    found = language.identify(evidence, model).filter(F.col("text_language") != language.UNKNOWN)
    return found.withColumn("lang", F.col("language")).select(docs.columns)


@carrying_extra_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


@carrying_extra_columns
def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that another document keeps; documents left empty go."""
    cut = chunks.remove_shared_passages(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text")])
    return cut.filter("removed_bytes = 0 or trim(text) != ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@carrying_extra_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    checkpoint_root(spark)
    sizes = mixing.sized(docs).checkpoint()
    _, quotas = mixing.source_targets(sizes)
    taken = mixing.mix(sizes, quotas).filter("taken > 0").groupBy("doc_id").agg(F.max("taken").cast("int").alias("taken"))
    return docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "taken"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of training sequences, a row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", drop_shared_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

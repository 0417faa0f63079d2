"""Language of texts from what they say and where they come from, fused by Bayes' rule."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.text import read_table
from candlelake.session import checkpoint_root

#: Labelled documents of each language that the text model is fitted to: all up to so many, else about so many.
TRAINING_ROWS = 1_000
#: Trigrams of bytes are counted in this many bins.
BINS = 1 << 16
#: Name of what is no known language: letters in no familiar order, or no letters.
UNKNOWN = "und"
#: How often a page's declared language and a domain ending tell the truth about the text, as odds weights.
DECLARED_TRUE = 0.9
#: Documents by which a host's, an ending's and the whole corpus's languages weigh against the level below.
SMOOTHING = 20.0
#: Up to so many hosts, their priors are sent to every task, so the texts need not be shuffled to them.
BROADCAST_HOSTS = 100_000
#: Overlapping trigrams count for this share of their log likelihood.
TEMPER = 0.33
LETTERS = re.compile(r"[^\W\d_]+")


def trigrams(text: str) -> np.ndarray:
    """Bins of the byte trigrams of a text's lower-cased runs of letters between single spaces."""
    data = np.frombuffer(f" {' '.join(LETTERS.findall(text.lower()))} ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and log likelihoods (bins x languages) of trigrams, the last column for ``UNKNOWN``.

    ``docs`` has ``doc_id``, ``text`` and its known ``lang``. Each language is sampled by
    itself, about ``rows`` documents picked by hash, so rare ones are in the model too.
    """
    known = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    picked = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = known.join(F.broadcast(shares), "lang").filter(picked).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.bincount(trigrams(text), minlength=BINS)
                totals[lang] = totals.get(lang, 0) + found
            for lang, found in totals.items():
                bins = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins)), pa.array(bins), pa.array(found[bins])], ["lang", "bin", "n"])

    counts = sample.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names, column = np.unique(counts["lang"].to_numpy(str), return_inverse=True)
    table = np.full((BINS, len(names) + 1), 0.05)
    table[counts["bin"].to_numpy(int), column] += counts["n"].to_numpy(float)
    table[:, -1] = 1.0
    return [*names.tolist(), UNKNOWN], np.log(table / table.sum(axis=0)).astype(np.float32)


def likelihoods(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``rows`` with ``likelihood``: tempered log likelihoods of the whole ``text``, by language of the model."""
    table = rows.sparkSession.sparkContext.broadcast(model[1])  # BINS rows, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("text"):
                bins, total = trigrams(value.as_py() or ""), np.zeros(table.value.shape[1])
                for i in range(0, len(bins), 1 << 20):
                    total += table.value[bins[i : i + (1 << 20)]].sum(axis=0, dtype=np.float64)
                found.append(TEMPER * total if len(bins) > 1 else np.zeros(len(total)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], [*batch.schema.names, "likelihood"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(score, f"{fields}, likelihood array<double>")


def _with_posterior(rows: DataFrame, logs: Column) -> DataFrame:
    """``rows`` with ``p``, the probabilities of an array of log weights."""
    rows = rows.withColumn("p", logs)
    rows = rows.withColumn("p", F.zip_with("p", F.array_repeat(F.array_max("p"), F.size("p")), lambda x, top: F.exp(x - top)))
    return rows.withColumn("p", F.zip_with("p", F.array_repeat(F.aggregate("p", F.lit(0.0), lambda a, x: a + x), F.size("p")), lambda x, total: x / total))


def _summed(column: str, n: int) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(n)))


def _smoothed(sums: Column, count: str, above: Column) -> Column:
    """Mean verdicts of a level, drawn towards those of the level above it."""
    return F.transform(sums, lambda x, i: (x + SMOOTHING * above[i]) / (F.col(count) + SMOOTHING))


def _best(names: Column, weights: Column) -> Column:
    return F.get(names, (F.array_position(weights, F.array_max(weights)) - 1).cast("int"))


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``rows`` with the fused ``language``, its ``confidence``, and ``text_language``, what the text alone says.

    ``rows`` has ``text``, and evidence that may be NULL: ``declared`` (language in the
    markup, ``de`` or ``de-AT``), ``ending`` (of the domain) and ``host``. A host's prior
    is the mean verdict on its texts, smoothed by that of its ending, which is smoothed by
    the corpus's. All other columns are kept. An empty text is decided by the other
    evidence, with ``text_language`` ``und``; a text of no known language is ``und``.
    """
    checkpoint_root(rows.sparkSession)
    names, n = model[0], len(model[0])
    known = F.array(*(F.lit(x) for x in names))
    scored = likelihoods(rows, model)
    verdicts = _with_posterior(scored.select("host", "ending", "likelihood"), F.col("likelihood"))
    hosts = verdicts.groupBy("host", "ending").agg(_summed("p", n).alias("sums"), F.count("*").alias("n"))
    hosts = hosts.withColumnsRenamed({"host": "of_host", "ending": "of_ending"})
    endings = hosts.groupBy(F.col("of_ending").alias("up")).agg(_summed("sums", n).alias("up_sums"), F.sum("n").alias("up_n"))
    corpus = endings.agg(_summed("up_sums", n).alias("all_sums"), F.sum("up_n").alias("all_n"))
    top = F.transform("all_sums", lambda x: (x + 1.0) / (F.col("all_n") + n))
    endings = endings.join(F.broadcast(corpus)).withColumn("above", _smoothed(F.col("up_sums"), "up_n", top))
    priors = hosts.join(endings, F.col("of_ending").eqNullSafe(F.col("up"))).select("of_host", "of_ending", _smoothed(F.col("sums"), "n", F.col("above")).alias("prior"))
    priors = priors.checkpoint()
    if priors.count() <= BROADCAST_HOSTS:
        priors = F.broadcast(priors)
    declared = F.lower(F.substring_index("declared", "-", 1))
    heard = F.transform(known, lambda x: F.when(~F.array_contains(known, declared) | declared.isNull() | (x == UNKNOWN), 1 / n).when(x == declared, DECLARED_TRUE).otherwise((1 - DECLARED_TRUE) / max(1, n - 2)))
    logs = F.zip_with(F.zip_with("likelihood", heard, lambda x, h: x + F.log(h)), "prior", lambda x, h: x + F.log(h))
    fused = _with_posterior(scored.join(priors, F.col("host").eqNullSafe(F.col("of_host")) & F.col("ending").eqNullSafe(F.col("of_ending"))), logs)
    alone = F.when(F.array_max("likelihood") < 0, _best(known, F.col("likelihood"))).otherwise(UNKNOWN)
    return fused.select(*(F.col(f"`{c}`") for c in rows.columns), _best(known, F.col("p")).alias("language"), F.array_max("p").alias("confidence"), alone.alias("text_language"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id``, visible ``text``, and the evidence of address and markup, from ``url`` and ``html``."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    return pages.select("page_id", F.nullif(host, F.lit("")).alias("host"), F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("ending"), F.nullif(declared, F.lit("")).alias("declared"), bare.alias("text"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all web pages, with a text model fitted to documents of known language."""
    model = fit(read_table(spark, tables_dir, "documents"))
    return identify(page_evidence(read_table(spark, tables_dir, "pages")), model).drop("text")

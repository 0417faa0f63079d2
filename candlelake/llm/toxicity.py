"""Toxicity scores from a weighted lexicon, matched through spelling tricks."""

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.text import read_table

#: Labelled documents the lexicon and its calibration are learnt from, at most.
TRAINING_ROWS = 20_000
#: Least log-likelihood ratio (G squared) between a term's toxic documents and chance; about 1 in 3 million.
LEAST_RATIO = 26.0
#: Harmless phrases whose words do not count as lexicon terms.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "scum of the pond")

#: Characters that stand in for Latin letters: Cyrillic and Greek lookalikes, digits and signs.
LOOKALIKES = str.maketrans(
    "авеёзікмнорѕстухαβεικνορτυχ0134578@$€",
    "abeesikmhopsctyxabeikvoptuxoieastbase",
)
WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower-cased words between single spaces, with lookalike characters as Latin letters."""
    return f" {' '.join(WORD.findall(text.lower().translate(LOOKALIKES)))} "


def terms(folded: str) -> set[str]:
    """Candidate terms of a folded text: every word, and every word beginning of 4 to 8 letters."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(4, min(9, len(w)))}


def automaton(weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Aho-Corasick automaton over folded terms and exception phrases (weight None)."""
    found = ahocorasick.Automaton()
    for term, weight in weights.items():
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    found.make_automaton()
    return found


def evidence(folded: str, lexicon: ahocorasick.Automaton) -> float:
    """Weights of the matched words, each word's best term once, without excepted ones."""
    best: dict[int, float] = {}
    excepted = []
    for end, (length, weight) in lexicon.iter(folded):
        if weight is None:
            excepted.append((end - length + 1, end))
        else:
            begin = end - length + 1
            best[begin] = max(weight, best.get(begin, 0.0))
    return sum(w for at, w in best.items() if not any(a <= at < b for a, b in excepted))


def features(total: float, length: int) -> list[float]:
    """Inputs of the calibration: any match, matched weight for the text's length, and a constant."""
    return [float(total > 0), total / (1 + length / 1000), 1.0]


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, least: float = LEAST_RATIO) -> tuple[dict[str, float], list[float]]:
    """Lexicon weights and calibration from at most ``rows`` labelled documents, picked by hashed id.

    A term's weight is the log odds of its document counts. Of a word and its beginnings
    only the shortest as telling as the longer ones is kept. Without labels the lexicon is
    empty and the calibration gives every text a low score.
    """
    chosen = labels.filter("toxic is not null").select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")).filter("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((t, y) for text, y in zip(*(c.to_pylist() for c in batch.columns), strict=True) for t in terms(fold(text)))
            yield pa.RecordBatch.from_pylist([{"term": t, "toxic": y, "n": n} for (t, y), n in seen.items()], pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))

    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = (F.sum(F.when(F.col("toxic") == y, F.col("n")).otherwise(0)) for y in (1, 0))
    odds = F.log((F.col("bad") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (sizes.get(0, 0) + 1))
    counted = texts.mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(toxic.alias("bad"), clean.alias("good"))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    ratio = 2 * (F.col("bad") * F.log(F.col("bad") / ((F.col("bad") + F.col("good")) * share)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / ((F.col("bad") + F.col("good")) * (1 - share)))).otherwise(0))
    # Terms this telling number less than the words of the bounded sample's toxic documents.
    telling = counted.filter("bad > 4 * good").filter(ratio >= least).select("term", odds.alias("weight")).collect() if 0 < share < 1 else []
    weights: dict[str, float] = {}
    for term, weight in sorted(telling, key=lambda x: (len(x[0]), x[0])):
        if not any(weights.get(term[:n], 0) >= weight - 0.7 for n in range(5, len(term))):
            weights[term] = weight

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = automaton(weights)
        for batch in batches:
            found = [features(evidence(fold(x), lexicon), len(x)) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.float64()), batch.column(1)], ["any", "density", "toxic"])

    sample = texts.mapInArrow(measure, "any double, density double, toxic int").toPandas()
    # A clean text without matches is always among the examples, so without labels nothing is called toxic.
    known = np.c_[sample["any"], sample["density"], np.ones(len(sample))].astype(float)
    return weights, _logistic(np.r_[known, [features(0.0, 0)]], np.r_[sample["toxic"].to_numpy(float), 0.0])


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Coefficients of a ridge logistic regression, by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (y - p) - 0.01 * beta)
    return beta.tolist()


def toxicity(docs: DataFrame, weights: dict[str, float], beta: list[float], exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and matched ``evidence`` of every document's whole text.

    NULL and empty texts have no evidence and get the score of a text without matches;
    repeated rows are scored repeatedly, other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = automaton(weights, exceptions)
        for batch in batches:
            totals, lengths = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                totals.append(evidence(fold(text), lexicon))
                lengths.append(len(text))
            x = np.array([features(t, n) for t, n in zip(totals, lengths, strict=True)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(beta), -30, 30)))), pa.array(totals, pa.float64())], ["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, evidence double")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents. One labelled document in five, by id, is held out of the learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights, beta = learn(docs, labels.filter(~held_out))
    return toxicity(docs, weights, beta).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")

"""Document fingerprints: threshold-scaled sketches of word shingles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.text import read_table

SHINGLE_WORDS = 5
#: One shingle hash in this many is retained.
SCALE = 4


def word_hashes(text: str) -> Column:
    """Hashes of a text column's lower-cased words."""
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(hashes: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Hashes of the shingles of a column of word hashes; fewer words are one shingle, none have none.

    The word hashes must be a column of their own, else they are computed again for every shingle.
    """
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(*(F.get(hashes, F.lit(k)) for k in range(shingle_words))))).otherwise(F.slice(hashes, 1, 0))
    firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - shingle_words + 1, F.lit(0)))
    each = F.transform(firsts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, shingle_words))))
    return F.when(F.size(hashes) <= shingle_words, whole).otherwise(each)


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the sorted distinct shingle hashes of ``text`` below the fraction 1 / ``SCALE``.

    What is retained depends on the hash alone, so the sketch of joined texts is the
    union of theirs, and containment can be estimated however unequal the texts are. A
    text without any such hash keeps its smallest one.
    """
    limit = F.lit(-(1 << 63) + (1 << 64) // SCALE)
    rows = rows.withColumn(name, word_hashes(text)).withColumn(name, shingle_hashes(name))
    low = F.filter(name, lambda h: h < limit)
    return rows.withColumn(name, F.when(F.exists(name, lambda h: h < limit), F.array_sort(F.array_distinct(low))).when(F.size(name) > 0, F.array(F.array_min(name))).otherwise(F.slice(name, 1, 0)))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two sketched texts; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def containment(a: str, b: str) -> Column:
    """Estimated share of the first sketched text's shingles that the second one has."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_heads(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of ``doc_id``, each with a copy (``head``) of the document below it.

    The ids are cut at quantiles into as many ranges as there are shuffle partitions, so
    that every document finds the next one by descending id in its own range. The lowest
    range gets a copy of the highest document.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    place = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    highest = docs.groupBy(place.alias("range")).agg(F.max("doc_id").alias("doc_id")).filter("doc_id is not null").orderBy("range").collect()
    # One row per range.
    heads = [(highest[i - 1].doc_id, highest[i].range) for i in range(len(highest))]
    rows = docs.select("*", place.alias("range"), F.lit(False).alias("head"))
    if not heads:
        return rows
    below = docs.sparkSession.createDataFrame(heads, "doc_id long, range int")
    return docs.join(F.broadcast(below), "doc_id").withColumn("head", F.lit(True)).unionByName(rows)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    The edited text has its last third replaced by as many characters from the start of
    the next document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, the fingerprints
    as lists of numbers, ``near_edited`` and ``near_next`` (likeness to the edited text
    and to the next document), and ``kept_in_edited`` (containment in the edited text).
    A NULL text counts as empty; an empty table gives an empty result; repeated ids follow
    one another in any order; other columns are ignored.
    """
    rows = with_sketch(with_heads(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))), "text", "sketch")
    order = Window.partitionBy("range").orderBy(F.desc("head"), "doc_id")
    rows = rows.withColumn("next", F.lag(F.struct("text", "sketch")).over(order)).filter("not head")
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), third))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", F.coalesce("next.sketch", F.slice("sketch", 1, 0)).alias("next_sketch"))
    rows = with_sketch(rows.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", _text("sketch").alias("fingerprint"), _text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"), containment("sketch", "edited_sketch").alias("kept_in_edited"),
    )


def _text(sketch: str) -> Column:
    return F.array_join(F.col(sketch).cast("array<string>"), " ")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))

"""Phrases that occur often in a corpus and hold together, found by rolling fingerprints of word sequences."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.text import read_table
from candlelake.session import checkpoint_root

#: Occurrences that make a phrase frequent, and the words of the longest phrases.
LEAST, LONGEST = 30, 4
#: A phrase goes if a longer one that contains it occurs at least this often, in percent of its own occurrences.
COVERED_PERCENT = 80
#: Phrases kept for each language, and the score of two parts that only occur together.
KEPT, FULL_SCORE = 2000, 2_000_000
NO_LANGUAGE = "und"
#: Text bytes hashed in one go.
BLOCK_BYTES = 1 << 22
#: Frequent fingerprints are sent to the tasks as one bit each in a table of 2 ** FILTER_BITS bits (16 MB), whatever the corpus.
FILTER_BITS = 27
#: Bits of a fingerprint that are sent to be counted. The few phrases that seem frequent for a collision drop out when texts are counted.
SENT_BITS = 40
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

#: What ends a piece of text; no phrase reaches beyond it.
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ENDS_PIECE = np.array([bool(PIECE_END.match(bytes([i]))) for i in range(256)])
IN_WORD = ~ENDS_PIECE
IN_WORD[[9, 32]] = False


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (count - 1)``, modulo 2 ** 64 like all sums here."""
    powers = np.full(max(count, 1), base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp fingerprints of the stretches ``values[start:end]``, wherever they stand.

    One prefix polynomial over all values gives each stretch by a difference, which the
    inverse of the odd ``base`` moves to the origin.
    """
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix[1:])
    mixed = (prefix[ends] - prefix[starts]) * _powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(WORD_BASE)
    return mixed ^ mixed >> np.uint64(32)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts in lists of about ``BLOCK_BYTES``; longer texts are parted after the end of a piece."""
    langs: list[str] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for lang, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text, start = value.as_py(), 0
            while start < len(text):
                end = PIECE_END.search(text, start + BLOCK_BYTES)
                stop = end.end() if end else len(text)
                langs.append(lang)
                texts.append(text[start:stop])
                size, start = size + stop - start, stop
                if size >= BLOCK_BYTES:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class Words:
    """The lower-cased words of a block of texts, known by their places, with fingerprints of their sequences."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data = LOWER[np.frombuffer(b"".join(texts), np.uint8)]
        firsts = np.cumsum([0, *map(len, texts)])
        inside = IN_WORD[self.data]
        apart = np.ones(len(inside) + 1, bool)
        apart[1:-1] = ~(inside[1:] & inside[:-1])
        apart[firsts] = True
        self.starts, self.ends = np.flatnonzero(inside & apart[:-1]), np.flatnonzero(inside & apart[1:]) + 1
        text = np.searchsorted(firsts, self.starts, "right") - 1
        self.pieces = np.cumsum(ENDS_PIECE[self.data])[self.starts] + text
        names = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        self.langs, self.names = np.array([names[x] for x in langs])[text], list(names)
        self.seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in names], np.uint64)
        self.hashes = stretch_hashes(self.data + np.uint64(1), self.starts, self.ends, BYTE_BASE)

    def sequences(self, length: int) -> np.ndarray:
        """Places (first words) of the sequences of ``length`` words within a piece."""
        last = len(self.starts) - length + 1
        return np.flatnonzero(self.pieces[: max(last, 0)] == self.pieces[length - 1 :])

    def fingerprints(self, places: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the sequences at ``places``, different for each language."""
        return stretch_hashes(self.hashes, places, places + length, WORD_BASE) ^ self.seeds[self.langs[places]]

    def identities(self) -> np.ndarray:
        """A number for each word, equal only for words whose bytes are the same."""
        _, first, group = np.unique(self.hashes, return_index=True, return_inverse=True)
        like, size = first[group], self.ends - self.starts
        word = np.repeat(np.arange(len(size)), size)
        offset = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        other = np.minimum(self.starts[like][word] + offset, len(self.data) - 1)
        wrong = (size != size[like]) | (np.bincount(word, self.data[self.starts[word] + offset] != self.data[other], len(size)) > 0)
        return np.where(wrong, len(size) + np.arange(len(size)), like)


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each fingerprint, as it has for all frequent ones."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent(texts: DataFrame, lengths: Sequence[int], least: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """Filter bits of the fingerprints that occur ``least`` times, among sequences of the given lengths.

    With ``pairs``, the filter of frequent pairs, only sequences made of these are counted.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(*block)
            if pairs is not None:
                places = words.sequences(2)
                often = np.zeros(len(words.starts), bool)
                often[places] = is_set(pairs, words.fingerprints(places, 2))
            for length in lengths:
                places = words.sequences(length)
                if pairs is not None:
                    places = places[np.all([often[places + i] for i in range(length - 1)], axis=0)]
                found, counts = np.unique(words.fingerprints(places, length) >> np.uint64(64 - SENT_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["hash", "n"])

    often = texts.mapInArrow(tally, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    bit = F.shiftright("hash", SENT_BITS - FILTER_BITS) + 1
    parts = often.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for part, bits in parts.toLocalIterator():
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def frequent_sequences(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all sequences of up to ``longest`` words that occur ``least`` times in a language.

    Two passes count fingerprints, first of words and pairs, then of longer sequences made of
    frequent pairs. A third one goes back to the places where frequent fingerprints occur,
    compares the words there, and counts by the text itself, so that colliding
    fingerprints never add up. Only frequent sequences ever become text.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``words`` and ``n``; the row of
    each language with zero words has the number of all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)), F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    pairs = _frequent(texts, [n for n in (1, 2) if n <= longest], least)
    known = pairs | _frequent(texts, range(3, longest + 1), least, pairs) if longest > 2 else pairs

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words(*block)
            text, ids = words.data.tobytes(), words.identities()
            totals = np.bincount(words.langs, minlength=len(words.names))
            yield pa.RecordBatch.from_pydict({"lang": words.names, "phrase": [""] * len(totals), "words": np.zeros(len(totals), np.int32), "n": totals})
            for length in range(1, longest + 1):
                places = words.sequences(length)
                hashes = words.fingerprints(places, length)
                often = is_set(known, hashes)
                places = places[often]
                _, first, group = np.unique(hashes[often], return_index=True, return_inverse=True)
                like = places[first][group]
                same = np.all([ids[places + i] == ids[like + i] for i in range(length)], axis=0) & (words.langs[places] == words.langs[like])
                found = np.r_[places[first], places[~same]]
                counts = np.r_[np.bincount(group[same], minlength=len(first)), np.ones((~same).sum(), np.int64)]
                spans = zip(words.starts[found].tolist(), words.ends[found + length - 1].tolist(), strict=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(words.names, pa.string()).take(pa.array(words.langs[found])),
                    "phrase": pa.array([b" ".join(text[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string()),
                    "words": np.full(len(found), length, np.int32), "n": counts,
                })

    counted = texts.mapInArrow(cut, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | (F.col("words") == 0))


def _big(count: str) -> Column:
    """A count as a number whose products are exact however large."""
    return F.col(count).cast("decimal(20,0)")


def collocations(sequences: DataFrame, kept: int = KEPT) -> DataFrame:
    """The phrases of each language that hold together best, from the counts of ``frequent_sequences``.

    A phrase of two words or more is cut in two at its weakest place, the one where its
    occurrences are the smallest part of those of both halves. Phrases that mostly
    occur within a longer one go. Of equal scores the more frequent phrase comes first, then
    the one first in byte order.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of
    its halves), ``n`` (all words of the language) and ``score``.
    """
    phrases = sequences.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    half = sequences.filter("words > 0")
    first, rest = (half.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)) for part, count in (("first", "l"), ("rest", "r")))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    score = F.call_function("div", _big("a") * FULL_SCORE, _big("l") + _big("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(weakest)

    word = F.split("phrase", " ")
    inner = phrases.filter("words > 2").select("lang", "a", "words", word.alias("word"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1), lambda i: F.array_join(F.slice("word", i, F.col("size")), " "))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (_big("longer") * 100 < _big("a") * COVERED_PERCENT)

    totals = sequences.filter("words = 0").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.join(longer, ["lang", "phrase"], "left").filter(free).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= kept)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, kept: int = KEPT) -> DataFrame:
    """The best collocations of each language in ``docs``, with its columns ``lang`` and ``text``.

    NULL languages form one, named ``und``; a NULL text counts as empty; a repeated row counts
    as often as it stands; an empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    return collocations(frequent_sequences(docs, least, longest).checkpoint(), kept)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))

"""Phrase mining against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candlelake.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def _texts():
    """Texts of few words, so that phrases repeat, with odd spacing, marks, scripts, NULLs and a very long one."""
    rng = random.Random(8)
    words = ["New", "york", "City", "the", "of", "ÀB", "àb", "日本", "x y", "a", "1", "\x00"]
    marks = [" "] * 12 + ["  ", "\t", ".", ", ", "\n", "\r\n", " ; ", "!?"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [*texts, *["new york city hall"] * 12, "", None, " \t ", "...", "the of " * 3000, texts[0], "solo"]


def _brute_force(rows, least, longest, kept):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        inside = [b for (other, longer), b in counts.items() if other == lang and len(longer) > len(phrase) and b >= least and 100 * b >= 80 * a
                  and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))]
        cuts = [(2_000_000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        if not inside:
            found.append((lang, -score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= kept:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("weak_hash", [False, True])
def test_phrases_match_brute_force(spark, monkeypatch, weak_hash):
    rows = [(i, t, ["en", None, "und", "fr"][i % 4], "other", 1) for i, t in enumerate(_texts())]
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    if weak_hash:  # nearly all fingerprints collide, so only the texts themselves tell phrases apart
        whole = phrases.stretch_hashes
        monkeypatch.setattr(phrases, "stretch_hashes", lambda *a: whole(*a) & np.uint64(0xE000000000000000))
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=9, kept=40).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == _brute_force(rows, 9, 4, 40)


def test_empty_tables_and_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(1, None, None, "", 0), (2, "", "en", "", 0)], SCHEMA)).count() == 0


def test_scores_are_exact_for_huge_counts(spark):
    rows = [("en", "", 0, 9 * 10**18), ("en", "a b", 2, 6 * 10**18), ("en", "a", 1, 6 * 10**18 + 1), ("en", "b", 1, 6 * 10**18)]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", 6 * 10**18, 6 * 10**18 + 1, 6 * 10**18, 9 * 10**18, 999_999)]

"""The licence scan against a scan of every block. All texts are made up for the tests."""

import random
import re
from math import ceil

from candlelake.llm import licences

SCHEMA = "doc_id long, text string, label string, start int"


def _texts():
    rng = random.Random(4)
    notices = [*licences.NOTICES, *licences.PHRASES]
    texts = []
    for _ in range(60):
        words = rng.choices(["code", "und", "the", "license", "ÜBER"], k=rng.randint(0, 80))
        for notice in rng.choices(notices, k=2):
            part = [w for w in notice.split() if rng.random() > 0.12]
            for _ in range(rng.randint(0, 5)):
                part.insert(rng.randint(0, len(part)), rng.choice(["17", "acme", "inc"]))
            at = rng.randint(0, len(words))
            words[at:at] = part
        texts.append(rng.choice([" ", ", ", "\n* "]).join(words).upper() if rng.random() < 0.3 else " ".join(words))
    return [*texts, texts[0], "", None, "...", "MIT-License", "mit"]


def _brute_force(text):
    """Labels and places by looking at the block from every word on."""
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    for notice, label in licences.NOTICES.items():
        length, distinct = max(licences.BLOCK_WORDS, ceil(licences.SPREAD * len(notice.split()))), set(notice.split())
        need = ceil(licences.CONTAINMENT * len(distinct) - 1e-9)
        if any(len(distinct.intersection(words[i : i + length])) >= need for i in range(len(words))):
            labels.add(label)
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})), ",".join(sorted(labels))


def test_findings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(licences, "SECTION_WORDS", 16)
    texts = _texts()
    rows = licences.licence_report(spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert len(rows) == len(texts) and found == {i: _brute_force(t) for i, t in enumerate(texts)}
    assert sum(".full" in f[5].replace("-full", ".full") for f in found.values()) > 5


def test_text_of_many_phrases(spark):
    row = licences.licence_report(spark.createDataFrame([(1, "mit license " * 200_000)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (400_000, 200_000, 0, 399_998, "mit")

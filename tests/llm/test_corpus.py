"""Text-corpus operators against brute force, round trips and held-out labels. All texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from candlelake.llm import chunks, language, licences, mixing, neighbours, packing, simhash, sketches, toxicity
from candlelake.llm.token_files import token_counts

SCHEMA = "doc_id long, text string, source string, lang string, start string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abdeghiklmnoprstuvz", k=RNG.randint(2, 9))) for _ in range(900)]


def _prose(words):
    return " ".join(RNG.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def texts():
    """Plain, copied, near-copied, empty, NULL, one-word, symbol-only and very long texts."""
    plain = [_prose(RNG.randint(3, 200)) for _ in range(60)]
    near = [" ".join(plain[0].split()[:-1] + [w]) for w in VOCABULARY[:5]]
    return [*plain, plain[1], plain[1], *near, "", None, " \n ", "word", "!!! ??", "Ünïcode ßtraße 日本語 " * 9, _prose(40_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_match_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    values = np.array([simhash.fingerprint((t or "").encode()) for t in texts], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= simhash.MAX_BITS
    label = np.arange(len(texts))
    for _ in texts:
        label = np.array([label[row].min() for row in near])
    assert [got[i].component_id for i in range(len(texts))] == label.tolist()
    assert got[texts.index("")].fingerprint == "0" * 16
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_large_groups_are_compared_in_tiles(spark):
    chain = [(sum(1 << b for b in range(i)),) for i in range(60)]
    links = simhash.similar_fingerprints(spark.createDataFrame(chain, "fp long"), 4, tile=8)
    assert {r.component for r in simhash.connected_components(links).collect()} == {0}


def test_shared_passages_go_once(spark, empty):
    passage = _prose(60)
    rows = [(i, f"{_prose(80)} {passage} {_prose(80)}") for i in range(4)] + [(9, _prose(200)), (10, None), (11, "")]
    out = {r.doc_id: r for r in chunks.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i].shared_bytes > 100 for i in range(4)) and sum(out[i].removed_bytes > 100 for i in range(4)) == 3
    assert (out[9].text, out[9].shared_bytes, out[10].text, out[11].text) == (rows[4][1], 0, None, "")
    assert chunks.remove_shared_passages(empty).count() == 0
    text = ("é" * 3000).encode()
    assert b"".join(text[a:b] for a, b in zip([0, *chunks.chunk_ends(text)], chunks.chunk_ends(text), strict=False)).decode() == "é" * 3000


def test_every_shared_passage_is_found(spark):
    passages = [_prose(51) for _ in range(200)]
    rows = [(4 * i + j, f"{_prose(RNG.randint(1, 90))} {p} {_prose(60)}") for i, p in enumerate(passages) for j in range(4)]
    out = {r.doc_id: r for r in chunks.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(sum(out[4 * i + j].removed_bytes > 100 for j in range(4)) == 3 for i in range(200))
    assert sum(len(r.text) + r.removed_bytes for r in out.values()) == sum(len(text) for _, text in rows)


def test_phrases_from_different_documents_are_no_passage(spark):
    source = _prose(3000).encode()
    ends = chunks.chunk_ends(source)
    phrases = [source[a:b].decode() for a, b in zip(ends, ends[1:], strict=False) if 40 <= b - a < 100][:80]
    pairs = [f"{_prose(30)} {a}{b}{_prose(30)}" for a, b in zip(phrases[::2], phrases[1::2], strict=True)]
    rows = list(enumerate([*pairs, *(f"{_prose(30)} {p}{_prose(30)}" for p in phrases)]))
    out = chunks.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(phrases) == 80 and {r.doc_id: r.text for r in out} == dict(rows)


def test_passages_are_found_in_texts_without_spaces(spark):
    def signs(n):
        return "".join(chr(RNG.randint(0x4E00, 0x9FFF)) for _ in range(n))

    passage = signs(200)
    rows = [(i, signs(101 + 37 * i) + passage + signs(150)) for i in range(4)]
    out = chunks.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.removed_bytes > 300 for r in out) == [False, True, True, True]


def test_packing_holds_every_token_once(docs, texts, empty):
    rows = packing.pack(docs, TOKENIZER, lane_bytes=100_000).collect()
    model = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        assert ids == np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    sizes = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_full_sequences_hold_each_source_in_its_share(spark):
    """One source is a single very long document, the others are many short ones."""
    rows = [(0, _prose(60_000), "book"), *((i, _prose(150), f"s{i % 2}") for i in range(1, 1600))]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), TOKENIZER, lane_bytes=600_000).collect()
    tokens, book = {}, {}
    for p in pieces:
        tokens[p.sequence_id] = tokens.get(p.sequence_id, 0) + p.length
        book[p.sequence_id] = book.get(p.sequence_id, 0) + p.length * (p.doc_id == 0)
    share = sum(book.values()) / sum(tokens.values())
    shares = [book[s] / n for s, n in tokens.items() if n == 2048]
    assert len({s >> 32 for s in tokens}) > 2 and len(shares) > 100
    assert np.mean(np.abs(np.array(shares) - share)) < 0.1 and np.mean(np.array(shares) == 0) < 0.05


def test_mixture_meets_its_targets(docs, empty):
    sized = mixing.sized(docs)
    sizes, quotas = mixing.source_targets(sized)
    rows = mixing.mix(sized, quotas).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 for r in rows)
    for source, quota in quotas.items():
        largest = max(r["size"] for r in rows if r.member == [source])
        assert abs(sum(r.taken * r["size"] for r in rows if r.member == [source]) - quota) <= largest / 2 + 1
    assert mixing.mix(mixing.sized(empty), {}).count() == 0


def test_flow_serves_overlapping_sources():
    assert mixing.route({("a", "b"): 10, ("a",): 4}, {"a": 10, "b": 4}) == {("a", "b"): 10, ("a",): 4}


def test_licence_places_match_brute_force(spark, docs, empty):
    text = "GNU General Public License, the MIT\nlicense; cc by-nc cc-by. Apache licenses " + _prose(100) + " apache license"
    row = licences.licence_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_base, row[0].first_word, row[0].last_word, row[0].base_labels) == (5, 0, 114, "apache,cc-by,gpl,mit")
    assert (row[1].n_words, row[1].n_base, row[1].first_word, row[1].score) == (0, 0, None, 0.0)
    assert licences.licence_report(docs).count() == docs.count() and licences.licence_report(empty).count() == 0


def test_spread_notices_are_found_wherever_they_stand(spark):
    notice = " 17 17 ".join("subject to the terms of the mozilla public license".split())
    rows = [(i, "word " * i + notice + " word" * 40) for i in range(32)]
    found = licences.licence_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.labels, r.score) for r in found} == {("mpl", 1.0)}


def test_fingerprints_estimate_similarity(docs, texts, empty):
    got = {r.doc_id: r for r in sketches.edited_fingerprints(docs).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[1].fingerprint == got[60].fingerprint and got[61].near_next == 1.0
    assert abs(got[len(texts) - 1].kept_in_edited - 2 / 3) < 0.03
    assert sketches.edited_fingerprints(empty).count() == 0


def test_toxicity_on_held_out_documents(spark):
    marked = [(i, _prose(60) + (" what an idiotic mess " if i % 5 == 0 else " "), int(i % 5 == 0)) for i in range(600)]
    rows = spark.createDataFrame(marked, "doc_id long, text string, toxic int")
    weights, beta = toxicity.learn(rows.select("doc_id", "text"), rows.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r.score for r in toxicity.toxicity(rows, weights, beta).collect()}
    assert all((scored[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    tricks = toxicity.toxicity(spark.createDataFrame([(1, "an 1d1οtic plan"), (2, None)], "doc_id long, text string"), weights, beta).orderBy("doc_id").collect()
    assert tricks[0].score >= 0.5 > tricks[1].score
    assert toxicity.evidence(toxicity.fold("a trash can"), toxicity.automaton({" tras": 3.0})) == 0


def test_without_labels_nothing_is_toxic(spark, docs, empty):
    weights, beta = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert weights == {} and all(r.score < 0.1 for r in toxicity.toxicity(docs, weights, beta).collect())
    assert toxicity.toxicity(empty, weights, beta).count() == 0


def test_language_fuses_text_and_origin(spark):
    sample = {"en": "the house and the river were quiet that night", "de": "das haus und der fluss waren in der nacht still"}
    known = spark.createDataFrame([(i, t, k) for i in range(20) for k, t in sample.items()], "doc_id int, text string, lang string")
    model = language.fit(known)
    rows = [(1, "the river and the night", None, "com", "a"), (2, "der fluss und die nacht", "en", "de", "b"), (3, "", "de", "de", "b"), (4, None, None, None, None), (5, "qxzj wqkv zzxq jjqw xkcd", None, "com", "a")]
    got = {r.i: r for r in language.identify(spark.createDataFrame(rows, "i int, text string, declared string, ending string, host string"), model).collect()}
    assert [got[i].language for i in (1, 2, 3)] == ["en", "de", "de"] and got[5].text_language == got[4].text_language == "und"


def test_rare_languages_are_in_the_model(spark):
    common = spark.range(60_000).selectExpr("id as doc_id", "concat('the house and the river ', id) as text", "'en' as lang")
    rare = spark.createDataFrame([(70_000, "სახლი და მდინარე ღამით მშვიდი იყო", "ka")], "doc_id long, text string, lang string")
    assert language.fit(common.unionByName(rare))[0] == ["en", "ka", "und"]


def test_neighbours_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((1500, 24)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = []
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits.append(len(set(best) & set(got[q].values())) / 20)
    assert len(got) == 75 and np.mean(hits) >= 0.9


def test_copies_do_not_hide_neighbours(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 12))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[2000:] = vectors[1999]
    scores = vectors[:1999] @ vectors.T
    better = (scores[:, :1999] > scores[:, 1999:2000]).sum(axis=1)
    asking = np.flatnonzero((better > 20) & (better < 60)).tolist()  # the copies come just behind the 20 nearest
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {q: set() for q in asking}
    for r in neighbours.nearest(table, table.filter(table.vec_id.isin(asking))).collect():
        got[r.query_id].add(r.vec_id)
    for q in asking:
        best = [i for i in np.argsort(-scores[q]).tolist() if i != q][:20]
        assert len(got[q] & set(best)) >= 18


def test_small_tables_give_all_neighbours(spark):
    vectors = np.random.default_rng(6).standard_normal((22, 24))
    for n in (10, 22):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:n])], "vec_id long, embedding array<double>")
        assert neighbours.nearest(table, table).count() == n * min(20, n - 1)


def test_equal_products_are_ranked_by_id():
    vectors = np.random.default_rng(8).integers(0, 2, (400, 16)).astype(float)
    block = {"id": np.r_[np.arange(400), np.arange(40)], "query": np.arange(440) >= 400, "vector": [*vectors.tolist(), *vectors[:40].tolist()]}
    found = neighbours._best(5)(pa.table(block)).to_pylist()
    for q in range(40):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == best


def test_token_files_are_stitched_across_blocks(spark, tmp_path):
    lengths = [3, 0, 17, 1, 8, 0, 5]
    ids = np.concatenate([np.r_[np.full(n, 4), 9] for n in lengths] + [np.full(6, 4)]).astype("<u2")
    (tmp_path / "tokens.bin").write_bytes(ids.tobytes())
    got = token_counts(spark, str(tmp_path), 9, block_tokens=4, range_tokens=10).orderBy("document").collect()
    assert [r.tokens for r in got] == [*lengths, 6] and [r.document for r in got] == list(range(8))
    assert zlib.crc32(ids[got[2].start :][:17].tobytes()) == zlib.crc32(np.full(17, 4, "<u2").tobytes())


def test_token_files_may_exceed_two_gigabytes(spark, tmp_path):
    size = (1 << 31) + 10
    with open(tmp_path / "tokens.bin", "wb") as file:  # the zeros between take no room on the disk
        file.write(np.array([4, 9], "<u2").tobytes())
        file.truncate(size - 2)
        file.seek(size - 2)
        file.write(np.array([9], "<u2").tobytes())
    got = token_counts(spark, str(tmp_path), 9).orderBy("document").collect()
    assert [(r.start, r.tokens) for r in got] == [(0, 1), (2, size // 2 - 3)]

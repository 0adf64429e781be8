"""Each operator against a plain version of what it computes, on small texts made up for
the tests: nulls, blank and long texts, repeated rows, ties, and columns with clashing names."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketlift.llm import components, exact_topk, language_id, near_dedup, piece_segmentation, quality_rules, sharding
from basketlift.llm import source_mixing, substring_dedup, token_counts, warc
from basketlift.session import work_path
from corpus_pipeline import cut_repeats, keep_first_of_group

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, component string"


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def made_up_texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(70))
    texts = [None, "", "  \n\t ", "one", "One", "two words", "x" * 5000, "a b c\x1cd", passage, passage, passage.upper()]
    for i in range(60):
        own = [rng.choice(vocabulary) for _ in range(rng.randint(1, 150))]
        texts.append(" ".join(own))
        if i % 5 == 0:
            texts.append(" ".join(own[: len(own) // 2]) + "\n" + passage + "  " + " ".join(own[len(own) // 2 :]))
        if i % 4 == 0:  # near copies, each with another word changed
            texts += [" ".join([*own[:k], "changed", *own[k + 1 :]]) for k in range(0, len(own), 40)]
    texts.append("\n".join([passage] * 30))
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 + 1, text, ["en", "fr", None][i % 3], ["a", "b", "b", None][i % 4], "x", "y") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, rows, no_docs):
    found = {r.doc_id: r for r in quality_rules.document_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        own, at = words(text), defaultdict(list)
        for i in range(len(own) - 4):
            at[tuple(own[i : i + 5])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r.base_failed and r.kept)
    assert quality_rules.document_quality(no_docs).count() == 0
    kept = {r.doc_id for r in quality_rules.good_documents(docs).collect()}
    assert kept == {i for i, r in found.items() if r.kept}


def test_rules_that_agree_outvote_one(spark):
    """Made-up votes: two rules always agree, a third votes at random."""
    rng = random.Random(1)
    votes = Counter()
    for _ in range(5000):
        good = rng.random() < 0.8
        votes[(1 if good else -1, (1 if good else -1) if rng.random() < 0.95 else 0, rng.choice([-1, 1]))] += 1
    table = spark.createDataFrame([(*v, n) for v, n in votes.items()], "a int, b int, c int, n long")
    weights, prior = quality_rules.estimated(table, ["a", "b", "c"])
    p = {tuple(r)[:3]: r.p for r in table.select("a", "b", "c", quality_rules.probability(["a", "b", "c"], weights, prior).alias("p")).collect()}
    assert p[(1, 1, -1)] > 0.9 and p[(-1, -1, 1)] < 0.1


def test_source_mix(docs, rows, no_docs):
    mix = source_mixing.mixed(docs, [3, 1, 2], block=16, slots=8)
    found = source_mixing.words_taken(mix).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    taken, target, sizes = Counter(), {}, Counter()
    for r in found:
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 1 and target[source] <= 2 * sizes[source]
    texts = source_mixing.mixed_documents(docs, mix)
    assert texts.columns == docs.columns
    assert sum(len(words(r.text)) for r in texts.collect()) == sum(taken.values())
    again = source_mixing.words_taken(source_mixing.mixed(docs.repartition(5), [3, 1, 2], block=16, slots=8))
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in found}
    assert source_mixing.words_taken(source_mixing.mixed(no_docs, [1])).count() == 0


def test_mixed_documents_are_cut_from_their_texts(spark):
    """Made-up texts of numbered words, so that words which did not follow one another show."""
    made = [(i, "  " + "".join(f"{i}w{k}" + ["\n\n", "\t", "  "][k % 3] for k in range(200)), "ab"[i % 2]) for i in range(12)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    mix = source_mixing.mixed(table, [3, 1], share=1.2, block=16, slots=8)
    text_of = {i: text for i, text, _ in made}
    found = source_mixing.mixed_documents(table, mix).collect()
    assert all(r.text in text_of[r.doc_id] for r in found)
    assert any(r.text == text_of[r.doc_id] for r in found) and any(len(words(r.text)) < 200 for r in found)
    assert sum(len(words(r.text)) for r in found) == sum(r.taken for r in source_mixing.words_taken(mix).collect())


def test_equal_rows_are_mixed_one_by_one(spark):
    """Made-up texts, of which one stands in three equal rows."""
    made = [(i, " ".join(f"{i}w{k}" for k in range(40)), "ab"[i % 2]) for i in range(6)]
    table = spark.createDataFrame([*made, made[1], made[1]], "doc_id long, text string, source string")
    mix = source_mixing.mixed(table, [3, 1], share=1.6, block=16, slots=8)
    found = source_mixing.words_taken(mix).collect()
    assert len(found) == 8 and all(r.taken <= 2 * r["size"] for r in found)
    for source in "ab":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    taken, given = Counter(), Counter()
    for r in found:
        taken[r.doc_id] += r.taken
    for r in source_mixing.mixed_documents(table, mix).collect():
        given[r.doc_id] += len(words(r.text))
    assert given == taken


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation(size):
    assert sorted(source_mixing.permuted(np.arange(size), size, 99)) == list(range(size))


def test_languages(spark, no_docs):
    rng = random.Random(2)
    letters = {"aa": "abcde ", "bb": "vwxyz ", "cc": "дежзи "}
    made = [(i, "".join(rng.choice(letters[lang]) for _ in range(300)), lang) for i, lang in enumerate(list(letters) * 30)]
    table = spark.createDataFrame([*made, (1000, None, "aa"), (1001, "12 - 7!", None), (1002, "", "bb")], "doc_id long, text string, lang string")
    samples = language_id.language_samples(table.where("doc_id < 60"))
    found = {r.doc_id: r for r in language_id.languages(table, samples).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in made)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    assert language_id.languages(no_docs, samples).count() == 0
    assert {r.lang_pred for r in language_id.languages(table, {}).collect()} == {"und"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(400)]
    vectors += [(400 + i, [1.0] * 6) for i in range(50)]  # ties
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_topk.top_scores(table, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    for query in range(0, 450, 50):
        best = sorted(((-int(whole[query] @ v), i) for i, v in whole.items() if i != query))[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(found) == 45


def test_token_counts(docs, rows, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.token_counts(docs, path).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id].n_bytes == len((text or "").encode())
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_equal_rows_are_counted_one_by_one(spark, tokenizer_dir):
    made = [(1, "some words here"), (1, "some words here"), (1, "others"), (None, None), (None, None)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in made)
    assert Counter(tuple(r) for r in token_counts.token_counts(table, path).collect()) == expected


def test_pieces_of_text_count_like_the_whole(tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b's", "é", " ", " ", "\n", "\t", "　", "\x1c", "1", "!", "<|endoftext|>", "\r\n"]) for _ in range(rng.randint(0, 12)))
        parts = [token_counts.original(p) for p in token_counts.cut(text, [])]
        assert "".join(parts) == text
        assert sum(len(library.encode(p, add_special_tokens=False).ids) for p in parts) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("bucket_rows", [2000, 2])
def test_repeated_passages(docs, rows, no_docs, monkeypatch, bucket_rows):
    """With two rows to a bucket, the shared passages take the way of the common ones."""
    monkeypatch.setattr(substring_dedup, "BUCKET_ROWS", bucket_rows)
    first = {}
    for doc_id, text, *_ in sorted(rows):
        own = words(text)
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i : i + 50]), doc_id)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    lost = 0
    for doc_id, text, *_ in rows:
        own = words(text)
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < doc_id for j in range(i, i + 50)}
        assert found[doc_id].n_removed == len(gone)
        assert (found[doc_id].kept_text or "") == " ".join(w for j, w in enumerate(own) if j not in gone)
        lost += len(gone)
    assert lost > 500
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0


def test_removed_passages_leave_the_layout(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    made = [(1, passage), (2, f"one\n  two\n  {passage}\n\tthree  four\n"), (3, f"{passage} five\n six"), (4, f" {passage}\n"), (5, " a\n\tb ")]
    table = spark.createDataFrame(made, "doc_id long, text string")
    found = {r.doc_id: r.kept_text for r in substring_dedup.remove_repeated_passages(table, layout=True).collect()}
    assert found == {1: passage, 2: "one\n  two\n\n\tthree  four\n", 3: "five\n six", 4: "", 5: " a\n\tb "}


def test_shards(spark, docs, rows, no_docs):
    path = work_path(spark, "shard-map")
    found = sharding.sharded(docs, path, 4).collect()
    places = defaultdict(list)
    for r in found:
        places[r.shard].append(r.place)
    assert len(found) == len(rows) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.ShardMap(spark, path).versions() == [1]
    assert sharding.sharded(no_docs, work_path(spark, "shard-map"), 4).count() == 0


def test_rebalancing_moves_few_bytes():
    rng = random.Random(5)
    sizes = {slot: rng.randint(50, 150) for slot in range(2000)}
    before = sharding.balanced(sizes, 10)
    after = sharding.balanced(sizes, 11, before)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot]
    assert max(load.values()) < 1.02 * sum(sizes.values()) / 11
    assert sum(size for slot, size in sizes.items() if before[slot] != after[slot]) < 0.12 * sum(sizes.values())


def test_segmentations(docs, rows, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    found = {r.doc_id: r for r in piece_segmentation.segmentations(docs, path).collect()}
    library = SentencePieceProcessor(model_file=path)
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        assert r.decoded and library.decode(r.ids) == (text or "")
        assert r.alternatives == sorted(r.alternatives, reverse=True)
        assert not text or r.alternatives[0] == pytest.approx(r.log_prob)
    assert piece_segmentation.segmentations(no_docs, path).count() == 0


def test_all_segmentations_decode_to_the_text(docs, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    with open(path, "rb") as file:
        pieces = piece_segmentation.Pieces(file.read())
    score = {i: pieces.scores[piece] for piece, i in pieces.ids.items()}
    found = piece_segmentation.segmentations(docs, path)
    written = defaultdict(dict)
    for r in piece_segmentation.decoded_texts(piece_segmentation.all_segmentations(found), path).collect():
        written[r.doc_id][r["rank"]] = r
    text_of = {doc_id: text for doc_id, text, *_ in rows}
    for r in found.collect():
        own = written[r.doc_id]
        assert len(own) == len(r.alternatives) == len({tuple(s.ids) for s in own.values()})
        assert not own or own[0].ids == r.ids
        for s in own.values():
            assert s.text == text_of[r.doc_id]
            if all(i in score for i in s.ids):
                assert s.log_prob == pytest.approx(sum(score[i] for i in s.ids))


def test_n_best_is_exact(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_segmentation.Pieces(file.read())
    segmenter = piece_segmentation.Segmenter(pieces, 4)

    def every(text):
        if not text:
            return [0.0]
        out = [pieces.scores[text[:i]] + s for i in range(1, len(text) + 1) if text[:i] in pieces.scores for s in every(text[i:])]
        return out or [pieces.byte_score * len(text[0].encode()) + s for s in every(text[1:])]

    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["th", "e", "er", " ", "  ", "é", "x", "ing"]) for _ in range(rng.randint(1, 6)))
        ranked = segmenter([text])[3][0]
        assert ranked == pytest.approx(sorted(every(" " + text), reverse=True)[:4])


def test_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 4000)
    monkeypatch.setattr(warc, "ROLL_BYTES", 500)
    shared = "<p>é</p>" * 200
    pages = [(i, f"http://example.org/{i} x", shared if i % 7 == 0 else f"<p>{i}</p>" * (i % 50)) for i in range(120)]
    pages += [(500, None, None), (501, "u", ""), (502, "u", "\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")

    def written():
        path = work_path(spark, "warc")
        return path, [tuple(r) for r in warc.write_archives(table, path).orderBy("name").collect()]

    path, files = written()
    assert len(files) > 3 and written()[1] == files
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        r, payload = found[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if html == shared and page_id != 119:
            assert (r.record_type, r.refers_to, r.html) == ("revisit", 119, None)
        else:
            assert (r.record_type, r.refers_to, r.html) == ("response", None, html or "")
    assert warc.write_archives(table.limit(0), work_path(spark, "warc")).count() == 0


def test_pages_crawled_twice_keep_both_payloads(spark):
    """Made-up pages: page 1 has three payloads, of which larger ids share two."""
    a, b, c = ("<p>a</p>" * 200, "<p>b</p>" * 200, "<p>c</p>" * 200)
    table = spark.createDataFrame([(1, "u", a), (1, "u", b), (1, "u", c), (2, "v", a), (3, "w", b)], "page_id long, url string, html string")
    path = work_path(spark, "warc")
    warc.write_archives(table, path)
    found = {(r.page_id, r.payload_digest): (r.refers_to, r.html) for r in warc.read_archives(spark, path).collect()}
    digest = {text: hashlib.sha1(text.encode()).hexdigest() for text in (a, b, c)}
    assert found == {(1, digest[a]): (2, None), (1, digest[b]): (3, None), (1, digest[c]): (None, c), (2, digest[a]): (None, a), (3, digest[b]): (None, b)}


def test_repeated_ids_lose_only_copies(spark):
    """Made-up rows: ids 2 and null have several texts, and some rows stand twice."""
    def text(name, n=80):
        return " ".join(f"{name}{k}" for k in range(n))

    made = [(1, text("a")), (2, text("a") + " more"), (2, text("b")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("d")), (None, text("a"))]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in made], "doc_id long, text string, n_chars long")
    kept = keep_first_of_group(spark, table, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, text("a")), (2, text("b")), (3, text("c")), (None, text("d"))])

    made = [(1, text("a")), (2, text("a") + " own\n" + text("e", 9)), (2, text("b")), (2, text("a") + " own\n" + text("e", 9))]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in made], "doc_id long, text string, n_chars long")
    cut = cut_repeats(spark, table, "")
    assert Counter((r.doc_id, r.text) for r in cut.collect()) == Counter([(1, text("a")), (2, "own\n" + text("e", 9)), (2, text("b"))])


@pytest.mark.parametrize("small_bucket", [32, 1])
@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates(docs, rows, no_docs, monkeypatch, shingle, small_bucket):
    """With a small bucket of one, all comparisons across groups are made in blocks."""
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small_bucket)
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[i : i + shingle]) for i in range(max(1, len(own) - shingle + 1))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle=shingle).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in found.items())
    assert near_dedup.near_duplicates(no_docs, shingle=shingle).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}

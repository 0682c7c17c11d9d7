"""Classifiers, language model, token counts, mixtures, leaks and archives; all texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitcast.llm import archive, decontaminate, language_model, mixture, quality, token_counts, toxicity, words
from rows import ODD, documents


def sentences(rng, n, vocabulary=tuple(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10))):
    return " ".join(rng.choices(vocabulary, k=n))


def test_word_hashes_match_plain_words(monkeypatch):
    monkeypatch.setattr(words, "STEP_BYTES", 64)
    texts = ["A b  c", None, "", "É b b", "x" * 500 + " b " + "y z " * 100, " c"]
    seen = {}
    for first, after, data, offsets in words.text_runs(pa.array(texts), 64):
        hashes, bounds = words.word_hashes(data, offsets)
        for row in range(first, after):
            plain = (texts[row] or "").encode().lower().split()
            own = hashes[bounds[row - first]:bounds[row - first + 1]].tolist()
            assert len(own) == len(plain)
            for word, value in zip(plain, own):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("score, label, good, bad", [
    (quality.score_quality, "quality", lambda t: t, lambda t: t.upper().replace(" ", "!! ")),
    (toxicity.score_toxicity, "toxic", lambda t: t.replace(" ", " awfulness ", 1), lambda t: t)])
def test_classifiers_tell_held_out_texts_apart(spark, score, label, good, bad):
    rng = random.Random(3)
    texts = [(good if i % 2 else bad)(sentences(rng, rng.randrange(20, 80))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], f"doc_id long, {label} int")
    rows = score(documents(spark, texts), labels, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in rows) >= 95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7) for r in rows)


def test_base_score_and_counts_are_exact(spark, monkeypatch):
    """Also with few frequent words, so that most counts come from the join."""
    rng = random.Random(5)
    texts = [sentences(rng, 30) + f" own{i} Own{i}" for i in range(60)] + [None, "", "new\x0bnew x"]
    training = [t or "" for i, t in enumerate(texts) if i % 3]
    tokens = lambda t: [*(w for w in (t or "").encode().lower().split()), None]
    counts = Counter(w for t in training for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for limit in (1 << 20, 50):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", limit)
        rows = language_model.score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = tokens(texts[r["doc_id"]])
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
            assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_model_is_a_distribution_and_prefers_its_language(spark):
    rng = random.Random(6)
    vocabulary = ("a", "b", "c", "d", "e", "f")
    texts = [" ".join(vocabulary[(s + i) % 6] if rng.random() < 0.8 else rng.choice(vocabulary) for i in range(40))
             for s in (rng.randrange(6) for _ in range(100))]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    model, *_ = language_model.train(frame)
    lookup = language_model.Lookup(model.vocabulary.words)
    for context in model.vocabulary.words:
        if context == language_model.END:
            continue
        total = 0.0
        for word in model.vocabulary.words:
            pair = np.array([context, word], np.uint64)
            total += 10 ** model.score(lookup, pair, np.array([language_model.START, context]))[1][1]
        assert 0.85 < total < 1.01  # counts are rounded down to their level
    docs = documents(spark, ["a b c d e f a b c d", "a c e b f d a f c e"])
    ordered, mixed = (r["score"] - r["base_score"] for r in
                      language_model.score_documents(docs.union(documents(spark, texts, 10)), F.col("doc_id") >= 10)
                      .where("doc_id < 10").orderBy("doc_id").collect())
    assert ordered > 2 > mixed


@pytest.mark.parametrize("frequent_pairs", [1 << 27, 200, 1])
@pytest.mark.parametrize("frequent_words", [1 << 20, 50, 1])
def test_scores_equal_those_of_a_plain_model(spark, monkeypatch, frequent_words, frequent_pairs):
    """Whatever share of words every task holds, and whether pairs are in the filter or joined."""
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent_words)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", frequent_pairs)
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 64)  # hardly any pair is taken for another
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    rng = random.Random(12)
    texts = [sentences(rng, 30, ("a", "b", "c", "d", *(f"w{i}" for i in range(60)))) for _ in range(60)] + ["", "new a b"]
    chains = [[None, *t.split(), None] for t in texts]
    training = [c for i, c in enumerate(chains) if i % 3]
    counts = Counter(w for c in training for w in c[1:])
    total = sum(counts.values())
    rare = {w for w in {w for c in chains for w in c} if counts[w] < max(1, total / frequent_words)}
    symbol = lambda w: "rare" if w in rare else w
    members = Counter()
    for w, n in counts.items():
        members[symbol(w)] += n
    pairs = Counter((symbol(a), symbol(b)) for c in training for a, b in zip(c, c[1:]))
    floors = [int(1.25 ** k) for k in range(60)]
    kept = {p: max(f for f in floors if f <= n) - language_model.DISCOUNT for p, n in pairs.items()}
    weight = {s: members[s] + 0.5 for s in members}
    weight["rare"] = sum(counts[w] + 0.5 for w in counts if w in rare) + 0.5
    share = lambda s: weight[s] / (total + 0.5 * (len(counts) + 1))

    def probability(context, word):
        c, s = symbol(context), symbol(word)
        within = (counts[word] + 0.5) / weight["rare"] if s == "rare" else 1
        if (c, s) in kept:
            return within * kept[c, s] / members[c]
        after = [x for y, x in pairs if y == c]
        given = sum(kept[c, x] for x in after) / (members[c] or 1)
        return within * share(s) * (1 - given) / (1 - sum(map(share, after)))

    for r in language_model.score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0).collect():
        chain = chains[r["doc_id"]]
        assert r["score"] == pytest.approx(sum(math.log10(probability(*p)) for p in zip(chain, chain[1:])))


def test_log_bloom_filter_returns_levels():
    rng = np.random.default_rng(7)
    keys = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    levels = rng.integers(1, 12, len(keys))
    found = language_model.LogBloomFilter(keys, levels)
    assert (found.levels(keys) >= levels).all() and (found.levels(keys) == levels).mean() > 0.98
    assert (found.levels(rng.integers(0, 1 << 63, 20_000).astype(np.uint64)) > 0).mean() < 0.02


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, normalizers
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    count = token_counts.text_counter(*token_counts.read_pieces(file))
    rng = random.Random(8)
    texts = [t for t in ODD if t and len(t) < 1000] + ["  two  blanks ", "▁ ▁x", "漢字かな混じり 文", "กข zz\n\nq"]
    texts += ["".join(rng.choices("aeinrst the,.é\n 漢😀-", k=rng.randrange(1, 200))) for _ in range(500)]
    for text in texts:
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_equally_good_paths_take_the_longest_last_piece():
    count = token_counts.piece_counter([("a", -1.0), ("b", -1.0), ("ab", -2.0), ("c", -1.0), ("bc", -2.0), ("abc", -3.0)], -3.0)
    assert count("ab") == 1 and count("abc") == 1 and count("abé") == 3


def test_water_filling_respects_caps():
    shares = mixture.water_fill(np.array([100.0, 10, 1, 0]), np.array([1.0, 2, 3, 1]), 111, 3)
    assert shares.tolist() == [78, 30, 3, 0]
    assert mixture.water_fill(np.array([1.0, 1]), np.array([1.0, 1]), 100, 3).tolist() == [3, 3]
    assert mixture.cycled_weights([None, "b", "Z", "é", "a"]) == [2, 3, 1, 1, 2]


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(9)
    texts = [sentences(rng, rng.randrange(1, 200)) for _ in range(600)]
    docs = documents(spark, texts, sources=[rng.choice(["a", "a", "a", "b", None]) for _ in texts])
    sized = mixture.sized_documents(docs)
    taken = mixture.with_repeats(sized, mixture.mixture_plan(sized))
    rows = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"),
                                       F.first("source_size").alias("most"), F.max("repeats").alias("times")).collect()
    assert sum(r["target"] for r in rows) == pytest.approx(sum(len(t.split()) for t in texts))
    assert all(abs(r["taken"] - r["target"]) < 25 and r["times"] <= 3 and r["target"] <= 3 * r["most"] for r in rows)
    mixed = mixture.mix_sources(docs)
    assert mixed.count() == taken.agg(F.sum("repeats")).first()[0]
    assert sorted(mixed.collect(), key=str) == sorted(mixture.mix_sources(docs).collect(), key=str)


def test_leaks_equal_a_search_of_all_items(spark):
    rng = random.Random(10)
    items = [(f"i{n}", sentences(rng, rng.randrange(8, 60)), sentences(rng, rng.randrange(1, 20))) for n in range(60)]
    texts, expected = [], set()
    for d in range(150):
        text = sentences(rng, rng.randrange(0, 400)).split()
        for name, question, answer in rng.sample(items, d % 3):
            at = rng.randrange(len(text) + 1)
            text[at:at] = [f"{question}, {answer}.".upper() if d % 2 else f"{question} {answer}"]
            expected.add((d, name))
        texts.append("  ".join(text))
    plain = {(d, n) for d, t in enumerate(texts) for n, q, a in items
             if f" {q} {a} " in f" {' '.join(t.lower().replace(',', '').replace('.', '').split())} "}
    frame = spark.createDataFrame(items, "item_id string, question string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents(spark, texts), frame).collect()}
    assert found == plain and len(plain) > 100


def test_question_without_its_answer_is_no_leak(spark):
    items = spark.createDataFrame([("q", "how many legs does an old spider have in all", "eight of them it has")],
                                  "item_id string, question string, answer string")
    docs = documents(spark, ["how many legs does an old spider have in all", "how many legs does an old spider have in all eight of them it has"])
    assert [r["doc_id"] for r in decontaminate.find_leaks(docs, items).collect()] == [1]


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "FRAME_BYTES", 4000)
    monkeypatch.setattr(archive, "BUNDLE_BYTES", 20_000)
    rng = random.Random(11)
    html = [sentences(rng, rng.randrange(1, 700)) + " ü" for _ in range(120)]
    html = [rng.choice(html) for _ in range(300)]
    pages = spark.createDataFrame([(i, f"http://host/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archive.write_archive(pages, str(tmp_path / "warc")).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    last = {h: i for i, h in enumerate(html)}
    payloads = {}
    for r in index.collect():
        data = dict(archive.bundle_frames(r["bundle"], {r["frame"]}))[r["frame"]]
        head, payload, end = archive.parse_record(data, r["offset"])
        assert end == r["offset"] + r["length"]
        payloads[r["page_id"]] = (head["WARC-Type"], payload.decode())
    for r in archive.read_archive(index).collect():
        text = html[r["page_id"]]
        repeated = len(text.encode()) >= 1000 and last[text] != r["page_id"]
        assert r["payload_bytes"] == len(text.encode())
        assert (r["record_type"], r["refers_to"]) == (("revisit", last[text]) if repeated else ("response", None))
        assert payloads[r["page_id"]] == (r["record_type"], "" if repeated else text)
    assert len(payloads) == 300


def test_archive_keeps_payloads_of_pages_that_share_an_id(spark, tmp_path):
    a, b, c = (x * 2000 for x in "abc")
    pages = spark.createDataFrame([(1, "u", a), (1, "u", b), (1, "u", c), (2, "u", a), (3, "u", b)],
                                  "page_id long, url string, html string")
    archive.write_archive(pages, str(tmp_path / "warc")).write.parquet(str(tmp_path / "index"))
    rows = archive.read_archive(spark.read.parquet(str(tmp_path / "index"))).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"] or 0) for r in rows) == [
        (1, "response", 0), (1, "revisit", 2), (1, "revisit", 3), (2, "response", 0), (3, "response", 0)]


@pytest.mark.parametrize("score, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_fits_do_not_depend_on_how_rows_are_dealt(spark, score, label):
    rng = random.Random(13)
    docs = documents(spark, [sentences(rng, 30) + (" awfulness" if i % 2 else "") for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], f"doc_id long, {label} int")
    found = [{r.doc_id: r.score for r in score(docs.repartition(n, order), labels).collect()}
             for n, order in ((2, "text"), (7, "doc_id"))]
    assert found[0] == found[1]

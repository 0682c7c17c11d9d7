"""Near-duplicates, repeated lines and multiset fingerprints against plain Python versions."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fitcast.llm import components, multiset_hash, repeats, simhash
from fitcast.llm.words import hash_pieces
from rows import documents


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "one", "One two THREE", "a b c", "É a\x0bb\x1cc d É a b", "again " * 9 + "and again"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def plain_components(values, distance=2):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= distance:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_golay_segments_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 23, 500)
    where, index = simhash.codeword_indices(values)
    own = [set(index[where == i]) for i in range(len(values))]
    assert {len(x) for x in own} == {1, 6}
    for bit in range(23):
        where, index = simhash.codeword_indices(values ^ (1 << bit))
        assert all(own[i] & set(index[where == i]) for i in range(len(values)))


def test_links_connect_what_differs_in_two_bits(spark):
    """Both ways of linking, by pairs and by stars, find the components of a comparison of all pairs."""
    rng = random.Random(4)
    values = [0]
    for _ in range(400):
        value = rng.choice(values) if rng.random() < 0.7 else rng.getrandbits(64)
        values.append(value ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))}))
    values = sorted(set(values))
    expected = plain_components(values)
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    for bucket in (64, 1):
        found = {r["node"]: r["component"] for r in
                 components.connected_components(simhash.near_links(frame, bucket)).collect()}
        groups = {}
        for v, e in zip(signed, expected):
            groups.setdefault(e, set()).add(found.get(v, v))
        assert all(len(g) == 1 for g in groups.values())
        assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_near_copies_keep_the_smallest_id(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, ["something else entirely here", text, text, text + " more", None, ""], first=5)
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[7] == groups[6] == 6 and groups[5] == 5 and groups[9] == groups[10] == 9
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == set(groups.values())


def test_repeated_lines_go_but_the_first(spark):
    shared = "this line of seven words is shared"
    texts = [f"first own line of the document\n{shared}\nshort one", f"{shared.upper()}  \nthe other document has this line",
             f"{shared}\n{shared}", None, "short one"]
    out = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [out[i]["text"] for i in range(5)] == [texts[0], "the other document has this line", "", None, "short one"]
    for i, row in out.items():
        for span in row["removed"] or []:
            kept = texts[span["kept_doc_id"]]
            assert repeats.normalise(texts[i][span["start"]:span["end"]]) == repeats.normalise(
                kept[span["kept_start"]:].split("\n")[0])


def test_repeated_short_lines_go_together(spark):
    verse = "a short line\nand one more\n\nthen the end\n"
    own = "this line stands in the second document only\n"
    texts = [verse, own + verse + own.replace("second", "other"), "a short line\n" + own.upper()]
    out = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert out == {0: verse, 1: own + own.replace("second", "other"), 2: "a short line\n"}


def test_paragraph_units():
    text = "one two three four five\nsix\n\n \nseven eight nine ten eleven"
    assert [text[a:b] for a, b, _ in repeats.units(text, "paragraph")] == [text[:31], text[31:]]


def vectors(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return frame.select("id", multiset_hash.fingerprint(F.col("text")).alias("v"))


def test_fingerprints_add_up_over_paragraphs(spark):
    a, b = "the first paragraph of it all\nand the second", "a third paragraph\n\nand the second"
    rows = vectors(spark, [a + "\n" + b, b + "\n" + a, a, b, None, "", a + "!"]).collect()
    v = {r["id"]: r["v"] for r in rows}
    assert v[0] == v[1] != v[2] and v[4] == v[5] == [0] * multiset_hash.LANES and v[6] != v[2]
    pair = spark.createDataFrame([(v[0], v[2], v[3])], "whole array<bigint>, a array<bigint>, b array<bigint>")
    added, removed = pair.select(multiset_hash.combine(F.col("a"), F.col("b")),
                                 multiset_hash.combine(F.col("whole"), F.col("b"), -1)).first()
    assert added == v[0] and removed == v[2]


def test_likeness_follows_shared_text(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[:1500]), " ".join(words[:999] + words[2000:2501]), " ".join(words[1500:])]
    v = [r["v"] for r in sorted(vectors(spark, texts).collect())]
    frame = spark.createDataFrame([(v[0], v[0]), (v[0], v[1]), (v[0], v[2])], "a array<bigint>, b array<bigint>")
    same, near, far = (r[0] for r in frame.select(multiset_hash.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.45 < near < 0.9 and far < 0.4


def test_inserted_word_leaves_texts_alike(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = vectors(spark, [text, "new " + text, text.replace("w200", "new w200")]).orderBy("id").collect()
    frame = spark.createDataFrame([(rows[0]["v"], r["v"]) for r in rows[1:]], "a array<bigint>, b array<bigint>")
    assert all(r[0] > 0.95 for r in frame.select(multiset_hash.likeness(F.col("a"), F.col("b"))).collect())


def test_next_row_by_descending_id(spark, monkeypatch):
    monkeypatch.setattr(multiset_hash, "ROWS_PER_RANGE", 10)
    ids = random.Random(2).sample(range(-1000, 10**12), 150) + list(range(100))
    frame = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    order = sorted(set(ids), reverse=True)
    expected = {a: str(b) for a, b in zip(order, order[1:] + order[:1])}
    found = multiset_hash.with_next(frame.distinct(), ["text"]).collect()
    assert {r["doc_id"]: r["next_text"] for r in found} == expected and len(found) == len(expected)


def plain_removal(texts):
    """Texts without the passages that an earlier text or an earlier place has, by comparing words one by one."""
    first, out = {}, []
    for i, text in enumerate(texts):
        words, starts = text.split(), []
        for word in words:
            starts.append(text.index(word, starts[-1] + len(words[len(starts) - 1]) if starts else 0))
        lower = [w.lower() for w in words]
        edges, gone, here = [0], set(), {}
        for k in range(1, len(words) + 1):
            raw = np.frombuffer(lower[k - 1].encode(), np.uint8)
            picked = int(hash_pieces(raw, np.array([0]), np.array([len(raw)]))[0]) % repeats.PICKED == 0
            if picked or k == len(words) or k - edges[-1] == repeats.LONGEST:
                edges.append(k)
        for a in edges[:-1]:
            b = next((b for b in edges if b >= a + repeats.PASSAGE_WORDS), None)
            if b is None:
                continue
            passage = tuple(lower[a:b])
            if passage in first:
                gone |= {*range(a, b)}
            elif passage in here:
                gone |= {*range(max(a, here[passage]), b)}
            else:
                here[passage] = b
        first |= here
        starts.append(len(text))
        out.append("".join(text[starts[k]:starts[k + 1]] for k in range(len(words)) if k not in gone))
    return out


def test_passages_inside_lines_go_as_in_plain_version(spark):
    draw = random.Random(8)
    def prose(n):
        return [f"{draw.choice('aAbcd')}{draw.randrange(40)}" for _ in range(n)]
    shared = [prose(60), prose(150), ["again"] * 90]
    texts = []
    for _ in range(60):
        at = draw.choice(shared)
        middle = draw.choice([at, at[7:], at + prose(4) + at, []])
        texts.append(" ".join(prose(draw.randint(0, 80)) + middle + prose(draw.randint(1, 60))))
    rows = repeats.remove_repeats(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == plain_removal(texts)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    for text, row in zip(texts, rows):
        assert repeats.cut(text, [s.asDict() for s in row["removed"] or []]) == row["text"]


def test_passage_goes_however_lines_are_broken(spark):
    words = [f"word{i}" for i in range(70)]
    texts = ["an opening " + " ".join(words) + " and an end",
             "other first line\nthen " + "\n".join(" ".join(words[i:i + 9]) for i in range(0, 70, 9)) + " with more after it"]
    kept, cut = (r["text"] for r in repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect())
    assert kept == texts[0]
    assert cut.startswith("other first line\nthen ") and cut.endswith(" with more after it")
    assert sum(word in cut.split() for word in words) < 25

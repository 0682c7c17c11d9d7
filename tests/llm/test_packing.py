"""Packing keeps every token once, fills windows, and token ids equal those of whole texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitcast.llm import packing
from fitcast.llm.word_tokens import WordTokenizer
from rows import DOCUMENTS, odd_documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_whole_texts(model_file):
    with open(model_file, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    draw = random.Random(1)
    parts = ["a", "B", "ß", "İ", "'s", "'", "s", "S", " ", "\n", ".", "—", "1", "é", "̸", "=", "Σ", "漢", "😀",
             "　", "\x85", "'LL", "word", "ſ", "<|"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)] + [None, ""]
    for batch in (texts, [*texts[:50], "an <|endoftext|>end"]):
        for text, ids in zip(batch, tokenizer.encode(pa.array(batch)), strict=True):
            assert ids.tolist() == tokenizer.model.encode(text or "", add_special_tokens=False).ids, text


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 300), max_size=80), st.sampled_from([8, 64, 100]))
def test_windows_are_full_and_hold_everything(lengths, capacity):
    docs = [(i, np.arange(n, dtype=np.uint32)) for i, n in enumerate(lengths)]
    windows = list(packing.pack(iter(docs), capacity))
    sizes = [sum(len(p.ids) for p in window) for window in windows]
    assert all(s == capacity or s < capacity and s & (s - 1) == 0 for s in sizes)
    pieces = defaultdict(list)
    for window in windows:
        for p in window:
            pieces[p.doc_id].append((p.start, p.ids.tolist()))
    assert {i: [x for _, ids in sorted(found) for x in ids] for i, found in pieces.items()} == \
        {i: ids.tolist() for i, ids in docs}


def test_differencing_is_nearly_even():
    draw = random.Random(3)
    sizes = [draw.randint(1, 900) for _ in range(300)]
    sums = [sum(sizes[i] for i in window) for window in packing.differencing(sizes, 40)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 40
    assert sorted(map(sorted, packing.differencing([8, 7, 6, 5, 4], 2))) in ([[0, 1], [2, 3, 4]], [[0, 3], [1, 2, 4]],
                                                                             [[0, 4], [1, 2, 3]], [[0, 2], [1, 3, 4]])


def test_odd_tables(spark, model_file):
    docs = odd_documents(spark)
    found = packing.pack_documents(docs, model_file, capacity=256).collect()
    assert {r.doc_id for r in found} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert sum(r.length for r in found if r.start == 0) <= sum(r.length for r in found)
    windows = defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length
        windows[r.sequence_id].append((r.offset, r.length))
    for places in windows.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    empty = [r for r in found if r.doc_id == 1]
    assert all((r.doc_tokens, r.length, r.ids) == (1, 1, b"\1\0\0\0") for r in empty) and len(empty) == 2
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENTS), model_file).count() == 0

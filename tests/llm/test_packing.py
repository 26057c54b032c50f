import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm.packing import CONTEXTS, pack, packed_sequences, steps
from rollcall.llm.spaced_words import SpacedWords

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "Zé", " ", " ", "\n", "'s", "'", ".", "<|endoftext|>", "<", "|", "12", "五", " ", "\u0085", "　", "×", "É", "\t", "\x00", "»", "..", "don't"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), max_size=6))
def test_words_give_the_ids_of_whole_texts(texts):
    ids, counts = WORDS.encode([t.encode() for t in texts])
    whole = [x.ids for x in WORDS.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert WORDS.by_word and counts.tolist() == [len(x) for x in whole]
    assert ids.tolist() == [i for x in whole for i in x]


WORDS = SpacedWords(VOCABULARY)


def test_other_vocabularies_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, counts = SpacedWords(path).encode([b"A b", b""])
    assert ids.tolist() == Tokenizer.from_file(path).encode("A b", add_special_tokens=False).ids and counts.tolist() == [2, 0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 40), st.integers(1, 5000), st.just(1024), st.just(513)), max_size=80))
def test_each_token_is_packed_once_without_padding(lengths):
    sequences = list(pack(lengths))
    held = defaultdict(list)
    for s in sequences:
        size = sum(p.length for p in s)
        assert size & (size - 1) == 0 and 0 < size <= 1024 and all(p.length > 0 for p in s)
        for p in s:
            held[p.document].append((p.start, p.start + p.length))
    for document, n in enumerate(lengths):
        ranges = sorted(held[document])
        assert ranges[0][0] == 0 and ranges[-1][1] == n and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    # Only what is left at the end may be shorter than the contexts.
    assert sum(s for s in (sum(p.length for p in x) for x in sequences) if s not in CONTEXTS) < CONTEXTS[-1]


def test_steps_have_about_equal_tokens():
    sizes = [1024] * 50 + [512] * 31 + [128] * 77
    tokens = np.bincount(steps(sizes, 8192), sizes)
    assert len(tokens) == 9 and tokens.max() - tokens.min() <= 128


def test_packed_documents(spark):
    # Made-up texts: none, empty, very long, repeated numbers, clashing columns.
    texts = [None, "", "one two", "one two", "word, " * 30_000, *(f"text {i} " * (i % 90) for i in range(300))]
    rows = [(i if i != 3 else 2, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no number", "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, step string, start string").repartition(3)
    packed = packed_sequences(documents, VOCABULARY, end_id=9).collect()
    of, sequences = defaultdict(dict), defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append(p)
        if p.doc_id != 2:
            of[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
    for doc_id, text, _, _ in rows:
        if doc_id != 2:
            ids = [i for _, part in sorted(of[doc_id].items()) for i in part]
            assert ids == [*WORDS.tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
    assert sum(p.length for p in packed if p.doc_id == 2) == 2 * (len(WORDS.tokenizer.encode("one two").ids) + 1)
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        assert [p.offset for p in s] == np.cumsum([0, *(p.length for p in s[:-1])]).tolist()
        assert {p.context for p in s} == {sum(p.length for p in s)} and len({p.step for p in s}) == 1
    assert packed_sequences(documents.limit(0), VOCABULARY).collect() == []


def test_contexts_must_be_powers_of_two(spark):
    with pytest.raises(ValueError, match="powers"):
        packed_sequences(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, contexts=(1000,))

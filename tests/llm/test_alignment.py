"""Token alignment against a plain version that compares all byte ranges of a text."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelframe.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Texts made up for the tests: white space of all kinds, marks of special tokens, accents, and signs that a tokenizer changes.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b \n  c", "a\n b", "a \nb", "\n", "\n\n x\t\ty \r\n", "it's o'clock 12ab!!",
    "<|endoftext|> </s><s> <0x0A>", "one▁two", "naïve café ÉÈ é", "日本語 テキスト 😀 👩‍👩‍👧", "x y 　 z w \x1c q", "\x00 \x7f",
    "The theatre theatres, theatrical", "aaaaaaaaaaaaa aaaa", "don 't", "1,000.50 %",
]


def mixed(seed):
    rng = np.random.default_rng(seed)
    return "".join(rng.choice(list("aeinrst  \n\t.,'sÉ1"), 60))


def plain(texts):
    """Per text its tokens, groups and links, by comparing the byte ranges of all tokens."""
    ours, theirs = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    ours.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    for text in texts:
        a = ours.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = theirs.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in ours.id_to_token(i)) for i in a]
        names = [theirs.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(x[3:5], 16)]) if theirs.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, names)]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            yield 0, 0, [], []
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        groups, last = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            inside = [[x for x, e in zip(ids, ends) if last < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, ids)) for ids in inside))
            last = end
        links = [
            (x, y)
            for x, x_end, x_bytes in zip(a, a_ends, a_bytes)
            for y, y_end, y_bytes in zip(b, b_ends, b_bytes)
            if max(x_end - len(x_bytes), y_end - len(y_bytes)) < min(x_end, y_end)
        ]
        yield len(a), len(b), groups, links


@pytest.fixture(scope="module")
def texts():
    return ODD + [mixed(i) for i in range(60)] + [mixed(3), "word " * 3000]


def test_alignment_equals_comparing_all_byte_ranges(spark, texts):
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "the end", "clash", 1), (4, "a", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, pairs int").repartition(3)
    found = alignment.aligned(docs, *FILES)
    found.cache()
    got = alignment.rated(found, alignment.link_counts(found, *FILES)).collect()
    expected = list(plain([text for _, text, *_ in rows]))
    holders = defaultdict(int)
    for *_, links in expected:
        for link in set(links):
            holders[link] += 1
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    wanted = [
        (
            key, n_a, n_b, len(groups), len(links), sum(holders[x] == most[x[0]] for x in links), sum(holders[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for (key, *_), (n_a, n_b, groups, links) in zip(rows, expected)
    ]
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted([tuple(r[c] for c in columns) for r in got], key=str) == sorted(wanted, key=str)
    found.unpersist()


def test_words_are_aligned_anew_when_the_memory_is_full(monkeypatch, texts):
    whole = alignment.Aligner(*FILES).align(texts)
    monkeypatch.setattr(alignment, "MAX_WORDS", 5)
    small = alignment.Aligner(*FILES)
    for at in range(0, len(texts), 7):
        part = small.align(texts[at : at + 7])
        assert (part[0] == whole[0][at : at + 7]).all() and part[1] == whole[1][at : at + 7]


def test_no_texts_give_no_links(spark):
    found = alignment.aligned(spark.createDataFrame([], "doc_id string, text string"), *FILES)
    links = alignment.link_counts(found, *FILES)
    assert links.count() == 0 and alignment.rated(found, links).count() == 0

"""Token alignment against a comparison of all tokens byte by byte."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from linkdex.llm.token_alignment import align_tokens, byte_symbols, link_scores, load_vocabularies
from tests.llm.conftest import docs_df, prose

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def model(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    symbols, found = byte_symbols(), []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
        names = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], []))
            continue
        span_a, span_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, x in zip(ids_a, span_a) for j, y in zip(ids_b, span_b) if x[0] < y[1] and y[0] < x[1]]
        groups, at = [], 0
        for end in sorted({e for _, e in span_a} & {e for _, e in span_b}):
            inside = [[str(i) for i, (s, e) in zip(*x) if at <= s and e <= end] for x in ((ids_a, span_a), (ids_b, span_b))]
            groups.append("|".join(map(",".join, inside)))
            at = end
        found.append((ids_a, ids_b, links, groups))
    counts = Counter(link for x in found for link in x[2])
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    for ids_a, ids_b, links, *groups in found:
        groups = groups[0] if groups else []
        best = sum(counts[x] == most[x[1]] for x in links)
        yield len(ids_a), len(ids_b), len(groups), len(links), best, sum(counts[x] for x in links), ";".join(groups)


TEXTS = [
    None, "", " ", "\n", "a", "  two  blanks ", "tab\tand\r\nlines\n\n", "naïve café ½ ① ﬁ", "日本語のテキスト", "\U0001f600\U0001f680 é",
    "<|endoftext|> <s> </s> <0x41> <unk>", "▁ a▁b", "x\x00y \x85 ​  　", "don't won't 1234567 !!!???", "z" * 900,
    prose(1, 120), prose(1, 120), prose(2, 90, "aeinrst"), "The cat sat on the mat. " * 9,
]


@pytest.mark.parametrize("sent_pairs", [2_000_000, 25, 0])
def test_against_all_byte_ranges(spark, sent_pairs):
    vocabularies = load_vocabularies()
    docs = docs_df(spark, [(i // 2, t, None, None) for i, t in enumerate(TEXTS)])
    got = link_scores(align_tokens(docs, vocabularies), vocabularies, sent_pairs)
    rows = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got.collect()]
    assert sorted(rows) == sorted((i // 2, *x) for i, x in enumerate(model(TEXTS)))


def test_very_long_text_and_no_rows(spark):
    vocabularies = load_vocabularies()
    long = prose(3, 200_000) + "y" * 100_000
    docs = docs_df(spark, [(1, long, None, None), (2, None, None, None)])
    row = link_scores(align_tokens(docs, vocabularies), vocabularies).orderBy("doc_id").first()
    assert row.n_links == row.n_a + row.n_b - row.n_groups and row.groups.count(";") == row.n_groups - 1
    assert link_scores(align_tokens(docs.limit(0), vocabularies), vocabularies).collect() == []

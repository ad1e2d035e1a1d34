"""Alignment of two tokenizers against token-by-token comparison of byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
import tokenizers

from txnlens.llm import alignment


def _files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def _expected(texts):
    """Groups, and linked pairs with their number, of each text by comparing every pair of tokens."""
    _, model_file, json_file = _files()
    a = tokenizers.Tokenizer.from_file(json_file)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=model_file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in A's vocabulary
    byte_of = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    out = []
    for text in texts:
        coded = a.encode(f" {text}", add_special_tokens=False)
        sides = [[(i, bytes(byte_of[c] for c in token)) for i, token in zip(coded.ids, coded.tokens)],
                 [(i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            out.append(("", Counter(), 0, 0))
            continue
        spans = []
        for side in sides:
            at, own = 0, []
            for i, token in side:
                own.append((at, at + len(token), i))
                at += len(token)
            spans.append(own)
        cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
        groups = [[[str(i) for first, end, i in own if low <= first and end <= high] for own in spans] for low, high in zip([0, *cuts], cuts)]
        links = Counter((i, j) for first, end, i in spans[0] for low, high, j in spans[1] if first < high and low < end)
        out.append((";".join("|".join(map(",".join, group)) for group in groups), links, len(spans[0]), len(spans[1])))
    return out


def test_groups_and_links_match_all_pairs(spark, odd_docs, no_docs):
    texts = ["Unbelievably, tokenization differs.", "  two  spaces\n\nand lines ", "naïve café 中文 🙂🙂 <s> <|endoftext|>", "a▁b", "", None, "x", " ", "1234567 $#@!!!",
             "Unbelievably, it differs.", "differs " * 300, "\x00\x7f"]
    ranks_file, model_file, _ = _files()
    for docs in (spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), odd_docs.where("length(text) < 1000 or text is null")):
        got = sorted(map(tuple, alignment.align(docs, ranks_file, model_file).select("doc_id", "groups", "n_a", "n_b", "n_groups").collect()), key=repr)
        rows = docs.select("doc_id", "text").collect()
        expected = _expected([r["text"] or "" for r in rows])
        assert got == sorted(((r["doc_id"], groups, a, b, groups.count(";") + (groups != "")) for r, (groups, _, a, b) in zip(rows, expected)), key=repr)

        n_docs = Counter(pair for _, links, _, _ in expected for pair in links)
        best = {i: max(n for (a, _), n in n_docs.items() if a == i) for i, _ in n_docs}
        weighed = alignment.weigh_links(alignment.align(docs, ranks_file, model_file)).select("doc_id", "n_links", "n_best", "count_sum").collect()
        assert sorted(map(tuple, weighed), key=repr) == sorted((
            (r["doc_id"], sum(links.values()), sum(n for pair, n in links.items() if n_docs[pair] == best[pair[0]]), sum(n * n_docs[pair] for pair, n in links.items()))
            for r, (_, links, _, _) in zip(rows, expected)), key=repr)
    assert alignment.weigh_links(alignment.align(no_docs, ranks_file, model_file)).collect() == []


def test_very_long_texts(odd_docs):
    ranks_file, model_file, _ = _files()
    rows = alignment.align(odd_docs, ranks_file, model_file).collect()
    assert len(rows) == odd_docs.count() and max(r["n_a"] for r in rows) > 70_000

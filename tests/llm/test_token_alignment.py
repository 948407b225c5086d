"""Token alignment against plain byte offsets of both tokenizers, over small made-up texts."""

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from vecframe.llm import token_alignment
from vecframe.llm.token_alignment import align_tokens, alignment_report

# made-up text parts: spaces of all kinds, accents, special tokens' strings, characters that only bytes can spell
_PARTS = ["a", "The", " ", "  ", "\n", "\t", "'s", "é", "日本", "▁", "42", "...", "<|endoftext|>", "<s>", " word", " naïve", "😀", "\x00"]


def _tokens(text, tokenizer_dir):
    """(id, bytes) of each token on both sides; none where the bytes differ from those of the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    hidden = [*range(33), *range(127, 161), 173]
    byte_of = {chr(256 + hidden.index(x)) if x in hidden else chr(x): x for x in range(256)}
    for t in text:
        left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + t, add_special_tokens=False).ids] if t else []
        right = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(t or "")]
        want = (" " + t).encode() if t else b""
        yield (left, right) if all(b"".join(x for _, x in side) == want for side in (left, right)) else ([], [])


def _expected(texts, tokenizer_dir):
    groups = []
    for left, right in _tokens(texts, tokenizer_dir):
        ends = []
        for side in (left, right):
            total, own = 0, {}
            for n, (_, spelled) in enumerate(side):
                total += len(spelled)
                own[total] = n + 1
            ends.append(own)
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        groups.append([([i for i, _ in left[p:r]], [i for i, _ in right[q:s]]) for (p, q), (r, s) in zip(cuts, cuts[1:])])
    count = collections.Counter((g[0][-1], g[1][-1]) for doc in groups for g in doc)
    most = collections.Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = []
    for d, doc in enumerate(groups):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in doc)
        links = [(a[-1], b[-1]) for a, b in doc]
        rows.append((d, sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), len(doc),
                     sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest() if doc else ""))
    return rows


@pytest.mark.parametrize("common_pairs", [1 << 20, 20])
def test_alignment_matches_byte_offsets(documents, tokenizer_dir, monkeypatch, common_pairs):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    rng = random.Random(6)
    texts = [None, "", " ", "  two", "word " * 3000] + ["".join(rng.choice(_PARTS) for _ in range(rng.randint(1, 20))) for _ in range(300)]
    files = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    want = _expected(texts, tokenizer_dir)
    assert sum(r[3] > 0 for r in want) > 100 and sum(r[3] == 0 for r in want) > 10
    assert sorted(map(tuple, alignment_report(documents(texts), *files).collect())) == want


def test_no_documents_and_repeated_ids(documents, spark, tokenizer_dir):
    files = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    assert alignment_report(documents(["x"]).limit(0), *files).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    got = alignment_report(rows, *files).collect()
    assert len(got) == 3 and {r.count_sum for r in got} == {6} and align_tokens(rows, *files).first().groups.count(";") == 1


def test_links_of_many_documents_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(token_alignment, "LINK_BYTES", 80)
    links = [np.array([[i % 3, 7]] * 5, dtype=np.uint32).tobytes() for i in range(30)]
    batch = pa.RecordBatch.from_arrays([pa.array(links, pa.binary())], ["links"])
    parts = [part.to_pydict() for part in token_alignment._counted(iter([batch]))]
    assert max(sum(part["n"]) for part in parts) <= 10
    total = collections.Counter()
    for part in parts:
        total.update(dict(zip(part["pair"], part["n"])))
    assert total == {(a << 32) | 7: 50 for a in range(3)}

"""Token files, token counts, chat text and source mixes: exact round trips and limits."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vecframe.llm.chat_format import format_conversations, learned_text, read_turns
from vecframe.llm.encoding import Encoder
from vecframe.llm.source_mix import mix_sources, mixed_documents
from vecframe.llm.token_counts import count_tokens, ranked_vocabulary
from vecframe.llm.token_files import encoded_documents, pack_ids, unpack_ids

_PARTS = ["a", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "é", "日本", " ", "\x85", "\x1d", "42", "...", "<|endoftext|>", " word"]


def _odd_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(_PARTS) for _ in range(rng.randint(0, 20))) for _ in range(n)]


def _encoded(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


def test_cached_encoding_equals_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    with open(file, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts, plain = _odd_texts(3000), Tokenizer.from_file(file)
    assert _encoded(encoder, texts) == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoding_stays_right_when_rare_pieces_are_forgotten(tokenizer_dir):
    from tokenizers import Tokenizer
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    with open(file, encoding="utf-8") as f:
        encoder = Encoder(f.read(), plain_specials=True, remembered=300)
    texts = [f"{t} w{i} common," for i, t in enumerate(_odd_texts(600))]
    got = [ids for at in range(0, 600, 20) for ids in _encoded(encoder, texts[at:at + 20])]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert _encoded(encoder, [None, ""]) == [[], []]


def test_blocks_unpack_to_the_same_ids():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        ids = (rng.zipf(1.3, n) % (1 << 32)).astype(np.uint32)
        packed = pack_ids(ids)
        assert (unpack_ids(packed, n) == ids).all()
        if n > 600:
            assert (unpack_ids(packed, 600, 1, 3)[:344] == ids[256:600]).all()


def test_words_with_accents_and_marks_encode_like_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    words = ["na\u00efve", "Gr\u00f6\u00dfe!!", "l'\u00e9t\u00e9", "it's,", "a\u00d7b", "x\u00f7", "don't.", "(\u010dl\u00e1nek)", "e\u0301,", "\u0395\u03bb.", "C3PO;", "_a_", "\u00ad", "w\u024f#$%"]
    texts = [" ".join(words[i:] + words[:i]) for i in range(len(words))]
    assert _encoded(encoder, texts) == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_hold_all_documents_in_order(documents, tokenizer_dir):
    from tokenizers import Tokenizer
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts, plain = [None, ""] + _odd_texts(60), Tokenizer.from_file(file)
    want, start = [], 0
    for i, t in enumerate(texts):
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in encoded_documents(documents(texts), file).collect()) == want
    assert encoded_documents(documents(["x"]).limit(0), file).count() == 0


def test_token_counts_equal_the_unigram_tokenizer(documents, tokenizer_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = ranked_vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    plain.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [None, "", " ", "▁a ▁", "☃☃ ☃a"] + _odd_texts(500)
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(texts), vocabulary).collect()}
    assert got == {i: len(plain.encode(t or "").ids) for i, t in enumerate(texts)}


def test_turns_read_back_exactly_and_share_messages(spark):
    # made-up turns that imitate the template's markers
    said = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "user", "\\0<|turn|>\\1<"), (1, 2, "assistant", "|\\"),
            (1, 3, "assistant", "two"), (1, 4, "a\nb", None), (2, 1, None, "b"), (2, None, "user", "a"), (2, 1, None, "b")]
    df = format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in df.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("pieces"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for c, _, r, t in said if c == 1]
    assert got[1].learned == "|\\two" and got[1].formatted.count("<|im_start|>") == 3
    assert [tuple(t) for t in got[2].turns] == [("user", "a"), ("", "b"), ("", "b")] and got[2].learned == ""


def test_mix_comes_near_its_targets(documents):
    rng = random.Random(3)
    texts = [" ".join("w" * rng.randint(1, 200)) for _ in range(600)] + [None, "", " "]
    docs = documents(texts, {i: None if i % 50 == 0 else "abcd"[min(i % 9, 3)] for i in range(603)})
    rows = mix_sources(docs).collect()
    assert len(rows) == 603 and all(0 <= r.copies <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.02 * own[0].target
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-3
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def _direct_targets(words):
    """Targets by source: weights 5, 2, 1 in order, none above twice its source, the excess shared again."""
    names = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(words.values()), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share >= 2 * words[s]}
        for s in full or open_:
            target[s] = 2.0 * words[s] if full else weight[s] * share
        left -= sum(2 * words[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_rates_match_a_direct_solver(documents):
    from vecframe.llm.source_mix import _balanced
    rng = random.Random(11)
    sizes = [int(rng.lognormvariate(3.5, 0.8)) + 1 for _ in range(400)]
    sources = {i: [None, "a", "b", "c", "d"][i % 5] for i in range(400)}
    docs = documents(["w " * n for n in sizes], sources)
    words = {s: sum(n for i, n in enumerate(sizes) if sources[i] == s) for s in set(sources.values())}
    target = _direct_targets(words)
    solved = {r.of[1:] or None: r for r in _balanced(docs.select("source", F.size(F.split(F.trim("text"), " ")).cast("long").alias("size"))).collect()}
    tilted = 0
    for s, r in solved.items():
        assert abs(r.target - target[s]) < 1e-6 * target[s]
        own = np.array([n for i, n in enumerate(sizes) if sources[i] == s], float)
        if r.tilt is not None:
            x = np.sqrt(own / own.mean())
            low, high = -50.0, 50.0
            for _ in range(200):
                middle = (low + high) / 2
                low, high = (middle, high) if (own * 2 / (1 + np.exp(-middle * x))).sum() < target[s] else (low, middle)
            assert abs(r.tilt - low) < 1e-4
            tilted += 1
        else:
            assert target[s] == 2 * words[s]
    assert tilted >= 2
    rows = mix_sources(docs).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))

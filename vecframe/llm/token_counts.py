"""Token counts of texts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word; a Viterbi pass keeps the best score and its number of
pieces for each end. As the tokenizer never joins characters across a space,
each distinct word is counted once and texts add up their words.

Ties follow the tokenizer: of equal scores the one with the longest last piece
stays, a character without a piece of its own costs the lowest score less 10,
and neighbouring unknown characters are one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.words import WordRule, find_words, text_slices

#: Stands for a space before a word, and counts as one in texts.
MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Counted words that a Python worker remembers from task to task; then it starts afresh.
REMEMBERED = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[0x20] = True
_SPACED = WordRule(_SPACE, None)


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model file whose pieces stand in order of frequency, with Zipf log-probabilities.

    Control, unknown and single-byte pieces are left out.
    """
    import sentencepiece

    with open(model_file, "rb") as f:
        model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(ids))))
    return [(model.id_to_piece(i), -math.log(r + 1) - total) for r, i in enumerate(ids)]


class PieceCounter:
    """Number of tokens of single words."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Tokens of the best segmentation."""
        n = len(word)
        score, tokens, open_end = [0.0] + [-math.inf] * n, [0] * (n + 1), [False] * (n + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for last, match in self.pieces.iter(word):
            matches[last].append(match)
        for end in range(1, n + 1):
            best, found, unknown = -math.inf, 0, False
            for length, own in sorted(matches[end - 1], reverse=True):
                if score[end - length] + own > best:
                    best, found = score[end - length] + own, tokens[end - length] + 1
            if not any(length == 1 for length, _ in matches[end - 1]) and score[end - 1] + self.unknown > best:
                best, unknown = score[end - 1] + self.unknown, True
                found = tokens[end - 1] + (not open_end[end - 1])
            score[end], tokens[end], open_end[end] = best, found, unknown
        return tokens[n]


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> tuple[PieceCounter, dict[int, int]]:
    """The counter and the words it has counted, by hash."""
    return PieceCounter(vocabulary), {}


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_tokens) for every document, over its whole text.

    A space marks the word after it and a text starts with a mark; only spaces
    part words, other white space belongs to them. Null and empty texts have no
    tokens. Each input row gives one row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(shared.value)
        lone = counter.count(MARK)
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = batch.slice(low, high - low)
                words = find_words(pc.replace_substring(part.column("text"), MARK, " "), _SPACED)
                distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                if len(known) > REMEMBERED:
                    known.clear()
                sizes = np.empty(len(distinct), dtype=np.int64)
                for i, (h, at) in enumerate(zip(distinct.tolist(), first.tolist())):
                    if h not in known:
                        word = words.data[words.starts[at]:words.ends[at]].tobytes().decode()
                        known[h] = counter.count(MARK + word)
                    sizes[i] = known[h]
                total = np.concatenate([[0], np.cumsum(sizes[place])])
                spaces = np.concatenate([[0], np.cumsum(words.data == 0x20)])
                full = words.offsets[1:] > words.offsets[:-1]
                starts = np.zeros(len(part), dtype=np.int64)
                starts[full] = words.data[words.offsets[:-1][full]] != 0x20
                marks = np.diff(spaces[words.offsets]) + starts - np.diff(words.bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(total[words.bounds]) + lone * marks, pa.int64())],
                    ["doc_id", "n_tokens"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(count, "doc_id long, n_tokens long"))

"""Token counts of a unigram tokenizer, computed once per distinct pre-token and shared prefix.

A unigram tokenizer splits a word into the pieces with the highest summed
score. The best score of a prefix doesn't depend on what follows, so the words
of a batch form a trie whose nodes each need one score. Sorted words are that
trie in depth-first order: of each word, only what goes beyond the prefix it
shares with the word before is computed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame

from pulsegrid.llm.rows import each_batch, id_and_text

WORD_START = "▁"
_REMEMBERED = 64 << 20  # bytes of words that a task remembers
_ENTRY = 100  # bytes that a word takes beside its characters


@dataclass(frozen=True)
class Pieces:
    """Scores by piece. Characters that no piece has become one token per UTF-8 byte, at ``unknown`` score."""

    scores: dict[str, float]
    unknown: float
    longest: int


def ranked_pieces(pieces: Iterable[str]) -> Pieces:
    """Score pieces listed by falling frequency with Zipf's law: the logarithm of 1 / rank, normalised."""
    listed = list(dict.fromkeys(pieces))
    total = math.log(sum(1 / r for r in range(1, len(listed) + 1)))
    scores = {p: -math.log(r) - total for r, p in enumerate(listed, 1)}
    return Pieces(scores, min(scores.values()) - 10, max(map(len, listed)))


def read_pieces(model_file: str | None = None) -> Pieces:
    """Pieces of a SentencePiece model, whose order is that of their frequency.

    The file defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    single = [i for i in range(len(model)) if not special(i)]
    return ranked_pieces(model.id_to_piece(i) for i in single)


def count_pieces(words: Iterable[str], pieces: Pieces) -> dict[str, int]:
    """Tokens of each distinct word. Of equally good splits, the one with fewer tokens counts."""
    scores, longest = pieces.scores, pieces.longest
    find = scores.get
    counts: dict[str, int] = {}
    before = ""
    best: list[tuple[float, int]] = [(0.0, 0)]  # by prefix length: its score, and minus its tokens
    for word in sorted(set(words)):
        marked = WORD_START + word
        shared = len(os.path.commonprefix((before, marked)))
        del best[shared + 1:]
        for end in range(shared + 1, len(marked) + 1):
            last = marked[end - 1]
            top = (-math.inf, 0)
            if last not in scores:
                score, tokens = best[end - 1]
                top = (score + pieces.unknown, tokens - len(last.encode()))
            for start in range(max(0, end - longest), end):
                score = find(marked[start:end])
                if score is not None:
                    option = (best[start][0] + score, best[start][1] - 1)
                    if option > top:
                        top = option
            best.append(top)
        counts[word] = -best[-1][1]
        before = marked
    return counts


class TokenCounter:
    """Counts words and tokens of batches of texts; remembers the words of recent ones, up to a fixed size.

    Each Spark task works with its own copy.
    """

    def __init__(self, pieces: Broadcast[Pieces]):
        self.pieces = pieces
        self.known: dict[bytes, int] = {}
        self.size = 0

    def __call__(self, texts: list[str]) -> list[tuple[int, int]]:
        split = [text.encode().split() for text in texts]
        if self.size > _REMEMBERED:
            self.known, self.size = {}, 0
        new = set().union(*split).difference(self.known)
        counted = count_pieces([w.decode() for w in new], self.pieces.value)
        self.known |= {w.encode(): n for w, n in counted.items()}
        self.size += sum(len(w) + _ENTRY for w in new)
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


def count_tokens(
    docs: DataFrame, pieces: Pieces, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of every whole text: one row per input row with its id, ``n_words`` and ``n_tokens``.

    Words are runs of anything but ASCII white space; the first piece of each carries
    the mark of a word's start. Null and empty texts have 0 of both. Other columns are
    ignored, repeated rows stay. One pass, without a shuffle.
    """
    counter = TokenCounter(docs.sparkSession.sparkContext.broadcast(pieces))  # as large as the vocabulary
    out = each_batch(id_and_text(docs, id_column, text_column), "n_words bigint, n_tokens bigint", counter)
    return out.withColumnRenamed("id", id_column)

"""Line rules and token counts against plain versions."""

import itertools
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm.quality_rules import LineRules, clean_lines, failed_rule, failed_rules, repeated_words
from pulsegrid.llm.token_counts import WORD_START, count_pieces, count_tokens, ranked_pieces
from tests.llm.odd_rows import no_docs, odd_docs


@given(st.lists(st.sampled_from("ab"), max_size=30))
def test_repeated_words_by_brute_force(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert repeated_words([w.encode() for w in words]) == len(covered)


def test_line_rules():
    rules = LineRules()
    assert failed_rule("Home | News | Sport | Contact", rules) == "navigation"
    assert failed_rule("© 2020 All rights reserved.", rules) == "boilerplate"
    assert failed_rule("Read more", rules) == "punctuation"
    assert failed_rule("BUY THIS GREAT THING NOW AND HERE!", rules) == "capitals"
    assert failed_rule("It was a quiet day.", rules) is None and failed_rule("", rules) is None


def test_verse_and_scripts_without_spaces_stay(spark):
    rules = LineRules()
    verse = "The wind came late\nAcross the hill\nAnd no one spoke\nUntil it slept.\n\nÜber den Bäumen,\nHoch am Berg\nSchlief der Wind."
    assert failed_rules(verse.split("\n"), rules) == [None] * 8
    menu = "Home\nLatest News\nContact Us\nIt was a quiet day.\nread on\n\nThe end."
    assert failed_rules(menu.split("\n"), rules) == ["punctuation"] * 3 + [None, "punctuation", None, None]
    thai = "\n".join("วันนี้อากาศดีมากและเราเดินไปตลาดด้วยกัน" + end for end in "กขคงจฉชซญดตถ")
    chinese = "\n".join("今天天气很好我们一起去市场买了很多新鲜的蔬菜和水果" + end for end in "一二三四五六七八九十百千")
    rows = clean_lines(odd_docs(spark, [verse, thai, chinese, "首页\n新闻\n" * 6])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, True, False]
    assert [r.lost_share for r in rows] == [0, 0, 0, 1]


def test_clean_lines(spark):
    prose = "It was a quiet day and nobody spoke of the storm."
    texts = [None, "", prose, f"Home | News | Sport\n{prose}", "Home | News | Sport | Weather | Shop | More | Help\n" * 2 + "Oh no.",
             prose + "\n" + prose, "\x1c  a b é", "word " * 50_000]
    rows = clean_lines(odd_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False, False, True, True, False, False, False, False]
    assert rows[3].cleaned_text == prose
    assert (rows[5].n_dup_lines, rows[5].n_repeat_words, rows[5].n_words) == (1, 22, 22)
    assert (rows[6].n_words, rows[6].word_chars) == (3, 6)  # only ASCII white space splits words
    assert rows[7].n_repeat_words == 50_000 and rows[0].n_words == 0
    assert clean_lines(no_docs(spark)).count() == 0


PIECES = ranked_pieces([WORD_START, "a", "b", "ab", "ba", WORD_START + "a", "abab", "aab", "bb", WORD_START + "ba"])


@settings(max_examples=50)
@given(st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=8))
def test_tokens_by_trying_every_split(words):
    def best(word):
        marked = WORD_START + word
        options = []
        for cuts in itertools.product((0, 1), repeat=len(marked) - 1):
            parts, start = [], 0
            for i, cut in enumerate([*cuts, 1], 1):
                if cut:
                    parts.append(marked[start:i])
                    start = i
            known = [p in PIECES.scores for p in parts]
            if all(k or len(p) == 1 for k, p in zip(known, parts)):
                score = 0.0
                for k, p in zip(known, parts):
                    score += PIECES.scores[p] if k else PIECES.unknown
                options.append((score, len(parts)))
        top = max(s for s, _ in options)
        return {n for s, n in options if math.isclose(s, top, rel_tol=1e-9)}

    for word, n in count_pieces(words, PIECES).items():
        assert n in best(word)


def test_count_tokens(spark):
    rng = random.Random(0)
    texts = [None, "", " \n ", "ab é", *[" ".join("".join(rng.choices("ab", k=5)) for _ in range(9)) for _ in range(20)]]
    rows = count_tokens(odd_docs(spark, texts), PIECES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows[:3]] == [(0, 0)] * 3
    assert rows[3].n_tokens == count_pieces(["ab"], PIECES)["ab"] + 3  # a character without a piece is one token per byte
    assert all(r.n_tokens == sum(count_pieces([w], PIECES)[w] for w in texts[r.doc_id - 1].split()) for r in rows[4:])
    assert count_tokens(no_docs(spark), PIECES).count() == 0

"""Line-first cleaning: drop the lines that aren't prose, then the documents that lose too much by it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pulsegrid.llm.rows import each_text, id_and_text

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Phrases of notices that sites repeat on every page, matched in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "licensed under", "lorem ipsum",
    "privacy policy", "sign up for our newsletter", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document rules that follow them.

    A line fails when it ends without punctuation and has fewer than
    ``min_open_words`` words, unless it is part of a sentence broken over lines, as in
    verse (see :func:`failed_rules`); when a separator or a symbol stands with at least
    ``max_symbol_share`` of its words, as in menus and tables; when it is a
    ``boilerplate`` phrase in at most ``max_notice_words`` words; or when at least
    ``max_capital_share`` of its letters are capitals. Scripts without spaces between words
    count ``unspaced_letters`` letters as a word. A document goes if failing
    lines hold more than ``max_lost_share`` of its word characters.
    """

    min_open_words: int = 5
    unspaced_letters: int = 4
    max_symbol_share: float = 0.3
    max_notice_words: int = 25
    max_capital_share: float = 0.7
    max_lost_share: float = 0.7
    boilerplate: tuple[str, ...] = BOILERPLATE


_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*$")
_RUNS_ON = re.compile(r"[,、，،–—-][\"'”’»)\]]*$")
_SYMBOL = re.compile(r"[#*$%&|<>»•·]+")
# Thai and Lao, Tibetan, Burmese, Khmer, kana, Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u0f00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def words_in(line: str, rules: LineRules) -> int:
    """Words of a line, also in scripts that put no spaces between them."""
    unspaced = 0 if line.isascii() else len(_UNSPACED.findall(line))
    return max(len(line.split()), unspaced // rules.unspaced_letters)


def failed_rule(line: str, rules: LineRules) -> str | None:
    """The first rule that a line fails, or None. Lines without words pass: they hold nothing to lose."""
    if not line.strip():
        return None
    n_words = words_in(line, rules)
    if len(_SYMBOL.findall(line)) >= rules.max_symbol_share * n_words:
        return "navigation"
    if n_words <= rules.max_notice_words and any(p in line.lower() for p in rules.boilerplate):
        return "boilerplate"
    if n_words < rules.min_open_words and not _END.search(line.rstrip()):
        return "punctuation"
    capitals = sum(map(str.isupper, line))
    if capitals > 10 and capitals >= rules.max_capital_share * sum(map(str.isalpha, line)):
        return "capitals"
    return None


def failed_rules(lines: list[str], rules: LineRules) -> list[str | None]:
    """The rule that each line fails, or None.

    Short open lines pass where the next line that is not one of them directly follows and ends the
    sentence, and they read like a sentence: one ends in a comma or dash, or most of their words
    begin in lower case. Labels of a menu are mostly capitalised.
    """
    failed = [failed_rule(line, rules) for line in lines]
    start = 0
    for at, rule in enumerate(failed):
        if rule == "punctuation":
            continue
        run = lines[start:at]
        if run and rule is None and _END.search(lines[at].rstrip()):
            words = " ".join(run).split()
            if 2 * sum(w[0].isupper() for w in words) < len(words) or any(_RUNS_ON.search(line.rstrip()) for line in run):
                failed[start:at] = [None] * len(run)
        start = at + 1
    return failed


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that belong to a window of ``window`` words which the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total, covered = 0, 0
    for start, w in enumerate(windows):
        if times[w] > 1:
            total += start + window - max(start, covered)
            covered = start + window
    return total


def measure(text: str, rules: LineRules) -> tuple:
    """The columns that :func:`clean_lines` adds for one text."""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    lines = text.split("\n")
    with_words = [line for line in lines if line.strip(WHITE_SPACE)]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    kept_lines = [line for line, rule in zip(lines, failed_rules(lines, rules)) if rule is None]
    cleaned = "\n".join(kept_lines)
    left = len(cleaned) - sum(map(cleaned.count, WHITE_SPACE))
    lost = 1 - left / word_chars if word_chars else 0.0
    return (
        len(words), word_chars, sum(map(text.count, SYMBOLS)), len(with_words) - len(set(with_words)), repeats, failed,
        lost, not failed and lost <= rules.max_lost_share, cleaned,
    )


def clean_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: LineRules | None = None
) -> DataFrame:
    """Clean every text line by line and judge the document: one row per input row.

    Words are runs of anything but ASCII white space. Columns: the id; ``n_words``;
    ``word_chars``, characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word
    that equal an earlier one; ``n_repeat_words``, words in five-word windows found twice or
    more; ``base_failed``, for under 10 words or over 20 % repeated ones; ``lost_share``, the
    part of the word characters in failing lines; ``kept``; and ``cleaned_text``. A null or
    empty text has no words and fails. Other columns are ignored, repeated rows stay.
    One pass, without a shuffle.
    """
    rules = rules or LineRules()
    out = each_text(
        id_and_text(docs, id_column, text_column),
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, lost_share double, kept boolean, cleaned_text string",
        lambda text: measure(text, rules),
    )
    return out.withColumnRenamed("id", id_column)

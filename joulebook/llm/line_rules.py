"""Line-level quality filters: remove failing lines, then reject documents that lose too much content."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from joulebook.llm.batches import (
    with_arrow_columns,
    to_list_array,
    lengths_to_offsets,
    text_or_empty,
)
from joulebook.llm.words import ByteCounter, contains_pattern, split_lines, split_words

SYMBOLS = "#*$%&|<>"
# RE2 patterns for sentence endings, repeated punctuation and menu separators.
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*(\s|$)|[。！？؟।]"""
REPEATED_PUNCTUATION = r"[!?]{2,}"
MENU_SEPARATOR = r"[|›•·]|\s[>»/]\s"

# Link and button labels. A line fails if it consists only of one of these.
NAVIGATION_LABELS = (
    "about us",
    "back",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases from legal notices, banners and placeholder text. A short line fails if it contains any of these.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use of cookies",
    "uses cookies",
    "we use cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, lost_share double, n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long, "
    "clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for the line-level and document-level filters."""

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5
    max_marks_per_word: float = 0.5
    menu_entry_words: int = 4
    notice_words: int = 40
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add or replace ``clean_text``, the ``kept`` flag and the underlying metric columns.

    A line containing words is removed, and counted, under the first rule that it fails:

    - navigation: it is a link label, or a list of short entries between separators;
    - boilerplate: it is short and contains a boilerplate phrase, or duplicates an earlier line in the text;
    - punctuation: it has no sentence-ending punctuation, or too many symbols or repeated punctuation marks.

    ``lost_share`` is the fraction of ``word_chars`` on removed lines. ``base_failed`` flags texts that
    are too short or too repetitive before cleaning, including null and empty texts. Rows are evaluated
    independently, so duplicate rows get the same result and no shuffle is needed.
    """
    return with_arrow_columns(
        docs, [text_or_empty()], partial(_evaluate_texts, rules=rules), _REPORT_SCHEMA
    )


def _evaluate_texts(texts: pa.Array, rules: LineRules) -> list:
    words = split_words(texts)
    lines = split_lines(texts)
    n_repeat_words = words.total(words.in_repeated_window(rules.repeat_window))
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )

    counter = ByteCounter(lines.vocabulary)
    n_words = counter.words()
    n_symbols = counter.among(SYMBOLS)
    violations = _find_rule_violations(lines.vocabulary, n_words, n_symbols, rules)
    is_navigation, is_boilerplate, has_bad_punctuation = (
        violations[rule][lines.codes] for rule in LINE_RULES
    )
    n_chars = counter.word_characters()[lines.codes]
    is_duplicate = lines.seen_before() & (n_chars > 0)
    is_boilerplate = (is_boilerplate | is_duplicate) & ~is_navigation
    has_bad_punctuation = has_bad_punctuation & ~is_navigation & ~is_boilerplate
    is_removed = is_navigation | is_boilerplate | has_bad_punctuation

    word_chars = lines.total(n_chars)
    removed_fraction = lines.total(n_chars * is_removed) / word_chars.clip(1)
    clean_lines = to_list_array(
        lines.vocabulary.take(lines.codes[~is_removed]),
        lengths_to_offsets(lines.total(~is_removed)),
    )
    return [
        words.counts,
        word_chars,
        lines.total(n_symbols[lines.codes]),
        lines.total(is_duplicate),
        n_repeat_words,
        base_failed,
        ~base_failed & (removed_fraction <= rules.max_lost_share),
        removed_fraction,
        *map(lines.total, (is_navigation, is_boilerplate, has_bad_punctuation)),
        pc.binary_join(clean_lines, pa.scalar("\n", texts.type)),
    ]


def _find_rule_violations(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: LineRules
) -> dict[str, np.ndarray]:
    """Return a mask of failing lines for each rule, evaluating each line in isolation."""
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.menu_entry_words * (n_separators + 1)
    )
    is_label = contains_pattern(
        lines,
        rf"^[^\pL\pN]*{_build_phrase_pattern(rules.navigation_labels)}[^\pL\pN]*$",
    )
    n_marks = (
        n_symbols + pc.count_substring_regex(lines, REPEATED_PUNCTUATION).to_numpy()
    )
    is_symbol_heavy = (n_marks > 1) & (n_marks > rules.max_marks_per_word * n_words)
    return {
        "navigation": is_menu | is_label,
        "boilerplate": contains_pattern(
            lines, _build_phrase_pattern(rules.boilerplate_phrases)
        )
        & (n_words <= rules.notice_words),
        "punctuation": is_symbol_heavy
        | (~contains_pattern(lines, SENTENCE_END) & (n_words > 0)),
    }


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive RE2 pattern matching any of the phrases, or nothing if there are none."""
    return (
        "(?i:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or r"[^\s\S]") + ")"
    )

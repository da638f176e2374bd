"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content."""

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import make_text_udf
from weekloom.llm.documents import text_or_empty

_SYMBOLS = b"#*$%&|<>"
_ASCII_WHITESPACE = b" \t\n\v\f\r"

# Sentence-ending punctuation in Latin, Armenian, Arabic, Indic, Ethiopic and East Asian scripts.
_SENTENCE_TERMINATORS = ".!?:;…։؟۔।።。！？"
# Scripts without spaces between words: Thai and Lao (which also have no full stop), kana and Han.
_THAI_OR_LAO = re.compile("[\u0e00-\u0eff]")
_KANA_OR_HAN = re.compile("[\u3040-\u30ff\u3400-\u9fff]")
# Delimiters between menu or breadcrumb entries.
_SEPARATORS = ("|", " > ", " › ", " » ", " • ", " · ", " / ")
# Navigation labels in English, French, German and Spanish, matched against the whole line.
_MENU_LINES = frozenset(
    (
        "about us",
        "back to top",
        "click here",
        "contact us",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
        "accueil",
        "cliquez ici",
        "contactez-nous",
        "lire la suite",
        "page suivante",
        "se connecter",
        "anmelden",
        "hier klicken",
        "nächste seite",
        "startseite",
        "über uns",
        "weiterlesen",
        "haga clic aquí",
        "iniciar sesión",
        "inicio",
        "leer más",
        "página siguiente",
        "quiénes somos",
    )
)
# Phrases that identify a short line as legal or technical boilerplate, in the same languages.
_NOTICE_PHRASES = (
    "©",
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "aviso legal",
    "política de privacidad",
    "todos los derechos reservados",
    "utiliza cookies",
)
_NOTICE_PATTERN = re.compile("|".join(map(re.escape, _NOTICE_PHRASES)))

_METRICS_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
                      removed_chars: long, removed_lines: array<struct<line: int, rule: string>>, text: string>"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line filters. Per-word thresholds are ratios to the line's word count."""

    max_symbols_per_word: float = 0.5
    max_exclamations_per_word: float = 0.5
    max_echoes_per_word: float = 0.5
    max_menu_entry_words: int = 4
    max_notice_words: int = 30
    max_unfinished_words: int = 12

    def broken_by(
        self, line: str, n_words: int, n_symbols: int, n_adjacent_repeats: int
    ) -> str | None:
        """Return the first rule violated by a non-blank line, or None if it passes.

        `n_adjacent_repeats` is the number of words equal to the preceding word. For scripts without spaces, every
        four Thai or Lao characters, or two kana or Han characters, count as one additional word.
        """
        n_thai_lao_words = 0
        if not line.isascii():
            n_thai_lao_words = len(_THAI_OR_LAO.findall(line)) // 4
            n_words += n_thai_lao_words + len(_KANA_OR_HAN.findall(line)) // 2
        n_separators = sum(map(line.count, _SEPARATORS))
        if (
            n_separators
            and n_words - n_separators <= self.max_menu_entry_words * n_separators + 1
        ):
            return "navigation"
        if n_words <= self.max_notice_words:
            line_lower = line.lower()
            if line_lower.strip(" \t\r.!»›→") in _MENU_LINES:
                return "navigation"
            if _NOTICE_PATTERN.search(line_lower):
                return "boilerplate"
        if n_symbols > self.max_symbols_per_word * n_words:
            return "symbols"
        if line.count("!") + line.count("?") > max(
            1, self.max_exclamations_per_word * n_words
        ):
            return "exclamations"
        if n_adjacent_repeats > max(2, self.max_echoes_per_word * n_words):
            return "stutter"
        if n_thai_lao_words > max(self.max_menu_entry_words, n_words / 3):
            return None
        # A line may end mid-sentence but must contain a terminator. Short lines must be at least half complete sentences.
        last_sentence_end = 1 + max(map(line.rfind, _SENTENCE_TERMINATORS))
        if (
            not last_sentence_end
            or n_words <= self.max_unfinished_words
            and 2 * last_sentence_end < len(line.rstrip())
        ):
            return "unpunctuated"
        return None


def count_repeated_words(words: list[bytes], ngram_size: int = 8) -> int:
    """Count the words covered by any n-gram that occurs more than once, including its first occurrence."""
    ngrams = list(zip(*[words[offset:] for offset in range(ngram_size)]))
    counts = Counter(ngrams)
    n_covered = end = 0
    if len(counts) < len(ngrams):
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + ngram_size - max(start, end)
                end = start + ngram_size
    return n_covered


def _clean_text(text: str, rules: LineRules) -> tuple:
    words = []
    seen = set()
    kept_lines = []
    removed_lines = []
    word_chars = n_symbols = n_duplicates = removed_chars = 0
    for line_number, line in enumerate(text.split("\n")):
        # Unlike str.split, bytes.split only splits on ASCII whitespace.
        encoded = line.encode()
        line_words = encoded.split()
        n_line_chars = (
            len(line) - len(encoded) + len(encoded.translate(None, _ASCII_WHITESPACE))
        )
        n_line_symbols = len(encoded) - len(encoded.translate(None, _SYMBOLS))
        violation = None
        if line_words:
            n_adjacent_repeats = sum(map(eq, line_words, line_words[1:]))
            violation = (
                "duplicate"
                if line in seen
                else rules.broken_by(
                    line, len(line_words), n_line_symbols, n_adjacent_repeats
                )
            )
            seen.add(line)
        words += line_words
        word_chars += n_line_chars
        n_symbols += n_line_symbols
        n_duplicates += violation == "duplicate"
        if violation:
            removed_lines.append((line_number, violation))
            removed_chars += n_line_chars
        else:
            kept_lines.append(line)
    base_metrics = (
        len(words),
        word_chars,
        n_symbols,
        n_duplicates,
        count_repeated_words(words),
    )
    return *base_metrics, removed_chars, removed_lines, "\n".join(kept_lines)


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_loss_percent: int = 40,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return doc_id, metrics of the original text, filter flags, removed_lines (0-based) and cleaned text per row.

    Words are split on ASCII whitespace, which is excluded from character counts. base_failed flags texts with fewer
    than `min_words` words (including null and empty texts) or with more than `max_repeat_percent` of their words in
    repeated n-grams (see `count_repeated_words`). Other texts are marked as kept unless the removed lines account for
    more than `max_loss_percent` of their characters. Values exactly at a threshold pass.

    Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result. Processing a text
    takes about 250 bytes of memory per word.
    """
    metrics = make_text_udf(lambda text: _clean_text(text, rules), _METRICS_SCHEMA)(
        text_or_empty()
    )
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (
        100 * F.col("removed_chars") <= max_loss_percent * F.col("word_chars")
    )
    detail_cols = ["removed_chars", "removed_lines", "text"]
    summary_cols = [name for name in metrics_df.columns if name not in detail_cols]
    return metrics_df.select(
        *summary_cols,
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        *detail_cols,
    )

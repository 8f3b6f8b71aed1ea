"""Weighted lexicon matching on text normalized to remove obfuscation."""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick

# Cyrillic, Greek and other homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒьЬ",
    "c": "сСϲϹ",
    "d": "ԁđĐ",
    "e": "еЕεΕ€",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "łŁӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Digits and symbols used as substitutes for letters.
LEETSPEAK_TABLE = str.maketrans("01345789@$!|", "oieastbgasii")

_LEETSPEAK_SYMBOLS = "@$!|"
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_MAY_CONTAIN_LEETSPEAK = re.compile(r"[0-9@$!|]").search
# A word may contain runs of one or two symbols; only dollar signs may also start or end it.
_LEETSPEAK_WORD_PATTERN = re.compile(
    r"(?:(?<!\$)\${1,2})?\w+(?:[@$!|]{1,2}\w+)*(?:\${1,2}(?!\$))?"
)


class _CharNormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(codepoint), chr(codepoint))
        )
        normalized = (
            "".join(_HOMOGLYPH_TO_LATIN.get(c, c) for c in decomposed)
            .casefold()
            .replace("l", "i")
        )
        base_chars = (
            c
            for c in normalized
            if unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf")
        )
        self[codepoint] = "".join(
            c if c.isalnum() or c in _LEETSPEAK_SYMBOLS else " " for c in base_chars
        )
        return self[codepoint]


_CHAR_NORMALIZATION_TABLE = _CharNormalizationTable()


def fold(text: str) -> list[str]:
    """Tokenize text and normalize each word to a canonical, deobfuscated form.

    Folds case and width, strips accents and invisible characters, and maps homoglyphs to Latin
    letters. Leetspeak is decoded only in words that contain a letter, so numbers are preserved.
    ``l`` is mapped to ``i`` because ``1`` and ``I`` can represent either.
    """
    normalized = text.translate(_CHAR_NORMALIZATION_TABLE)
    if not _MAY_CONTAIN_LEETSPEAK(normalized):
        return normalized.split()
    return [
        word if word.isalpha() else _decode_leetspeak(word)
        for word in _LEETSPEAK_WORD_PATTERN.findall(normalized)
    ]


def _decode_leetspeak(word: str) -> str:
    return word.translate(LEETSPEAK_TABLE) if any(map(str.isalpha, word)) else word


@dataclass(frozen=True)
class Lexicon:
    """Terms with their ``weights``, and an allowlist of phrases in which matches are ignored.

    A term or exception is a word or phrase. It matches whole words, except that a trailing ``*``
    makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()

    def matcher(self) -> Callable[[list[str]], Counter]:
        """Build a function that counts term matches in normalized words in one Aho-Corasick pass.

        Overlapping matches are all counted. If several terms normalize to the same form, only the
        one with the highest weight is counted.
        """
        automaton = ahocorasick.Automaton()
        for term in sorted(self.weights, key=lambda term: (self.weights[term], term)):
            _add(automaton, term, term)
        for phrase in self.exceptions:
            _add(automaton, phrase, None)
        if not len(automaton):
            return lambda words: Counter()
        automaton.make_automaton()

        def count_terms(words: list[str]) -> Counter:
            matches = automaton.iter(f" {' '.join(words)} ")
            spans = [(end - length, end, term) for end, (length, term) in matches]
            counts, exception_end = Counter(), -1
            for _, end, term in sorted(
                spans, key=lambda span: (span[0], span[2] is not None)
            ):
                if term is None:
                    exception_end = max(exception_end, end)
                elif end > exception_end:
                    counts[term] += 1
            return counts

        return count_terms


def _add(automaton: ahocorasick.Automaton, phrase: str, term: str | None) -> None:
    if words := fold(phrase):
        pattern = f" {' '.join(words)}" + ("" if phrase.endswith("*") else " ")
        automaton.add_word(pattern, (len(pattern), term))


# Seed lexicon of common English, German, French and Spanish insults; labeled data can extend it.
# Words that are often used literally have lower weights.
INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["kill yourself", "go to hell", "piece of shit", "fuck you"], 2.0
        ),
        **dict.fromkeys(
            ["idiot*", "moron*", "imbecile*", "asshole*", "bastard*", "bitch*"], 1.0
        ),
        **dict.fromkeys(
            ["scum", "scumbag*", "loser", "losers", "dumbass", "shut up"], 1.0
        ),
        **dict.fromkeys(["stupid", "dumb", "pathetic", "worthless", "disgusting"], 0.6),
        **dict.fromkeys(["trash", "garbage", "clown", "jerk", "fool", "ugly"], 0.4),
        **dict.fromkeys(
            ["arschloch", "dummkopf", "trottel", "abschaum", "halt die fresse"], 1.0
        ),
        **dict.fromkeys(
            ["connard*", "crétin*", "salaud*", "abruti*", "ta gueule"], 1.0
        ),
        **dict.fromkeys(
            ["estúpido*", "gilipollas", "pendejo*", "cabrón", "imbécil"], 1.0
        ),
    },
    exceptions=(
        "idiot proof",
        "idiot savant",
        "bastard sword",
        "pond scum",
        "soap scum",
        "winners and losers",
        "keep it simple stupid",
        "dumb terminal*",
        "pathetic fallacy",
        "trash can*",
        "trash bag*",
        "take out the trash",
        "garbage collect*",
        "clown fish",
        "circus clown",
        "knee jerk",
        "jerk chicken",
        "april fool",
        "ugly duckling",
    ),
)

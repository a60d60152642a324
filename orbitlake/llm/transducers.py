"""Text deobfuscation rewrites that map output offsets back to the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Maps Cyrillic letters, Greek letters, dashes and dots to the ASCII characters they resemble.
_HOMOGLYPH_MAP = {
    **dict(
        zip("аеіјкорсухѕԁһАВЕКМНОРСТХЅІЈ", "aeijkopcyxsdhABEKMHOPCTXSIJ", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‒–—−", "-"),
    **dict.fromkeys("。·∙", "."),
}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}

_DIGIT_NAME_PATTERN = "|".join(sorted(_DIGITS_BY_NAME, key=len, reverse=True))
_NUMBER_PART_PATTERN = rf"(?:\b(?:{_DIGIT_NAME_PATTERN})\b|[0-9]+)"
_GAP_PATTERN = r"\W+(?:dot\W+)?"
_BRACKETED_SEPARATOR_PATTERN = r"[\[({<] ?(?:at|@|dot|\.) ?[\])}>]"
_OBFUSCATED_DOMAIN_PATTERN = (
    rf"[A-Za-z0-9-]++(?i:[ _]dot[ _]| ?{_BRACKETED_SEPARATOR_PATTERN})"
)
_DOT_PATTERN = rf"(?:\bdot\b|{_BRACKETED_SEPARATOR_PATTERN})"
_INSIDE_NUMBER = re.compile(
    rf"\d\)? \0 \d|(?:\d[.-]|\+|plus |{_DOT_PATTERN} ?)\0|\0(?:[.-]\d| ?{_DOT_PATTERN})",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Rewrite:
    """A rewritten text and its edits, each as (new start, new end, old start, old end)."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the source text."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit_idx = bisect_right(self.edits, position, key=lambda edit: edit[0]) - 1
        if edit_idx < 0:
            return position, position + 1
        _, new_end, old_start, old_end = self.edits[edit_idx]
        if position < new_end:
            return old_start, old_end
        return old_end + position - new_end, old_end + position - new_end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces matches of `pattern`.

    `trigger` is an RE2 prefilter that matches every text for which the rewrite is relevant. It runs
    on whole batches, so the many texts without obfuscation skip the per-row rewrite.
    """

    trigger: str
    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def apply(self, text: str) -> Rewrite:
        """Rewrite `text` and record the offsets of each edit."""
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(text):
            if (new_text := self.replacement(match)) != match[0]:
                start, end = match.span()
                parts += [text[cursor:start], new_text]
                edits.append((start + shift, start + shift + len(new_text), start, end))
                cursor = end
                shift = shift + len(new_text) - (end - start)
        return Rewrite("".join([*parts, text[cursor:]]), edits)


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    normalized = _HOMOGLYPH_MAP.get(normalized, normalized)
    return normalized if normalized.isascii() else character


def _normalize_digits(match: re.Match) -> str:
    """Convert spelled-out digits and "plus", treating a lone digit word outside a number as prose."""
    if match["plus"]:
        return "+"
    names = re.findall(r"\w+", match[0].casefold())
    prefix = match.string[max(match.start() - 8, 0) : match.start()]
    context = f"{prefix}\0{match.string[match.end() : match.end() + 8]}"
    if len(names) == 1 and not _INSIDE_NUMBER.search(context):
        return match[0]
    return "".join(_DIGITS_BY_NAME.get(name, name) for name in names)


def _normalize_separator(match: re.Match) -> str:
    return "@" if re.search("at|@", match[0], re.IGNORECASE) else "."


def _normalize_at(match: re.Match) -> str:
    """Convert to "@", treating a bare lowercase "at" as prose unless the domain is obfuscated."""
    return "@" if match["domain"] or match[0] != " at " else match[0]


# Accented Latin letters are excluded because they are ordinary text, not obfuscation.
HOMOGLYPHS = Transducer(
    trigger=r"[^\x00-\x7f\x{c0}-\x{17e}]",
    pattern=re.compile(r"[^\x00-\x7f\xc0-\u017e]"),
    replacement=_normalize_character,
)
SPELLED_DIGITS = Transducer(
    trigger=rf"(?i)\b(?:{_DIGIT_NAME_PATTERN}|plus){_GAP_PATTERN}{_NUMBER_PART_PATTERN}|\d{_GAP_PATTERN}(?:{_DIGIT_NAME_PATTERN})\b",
    pattern=re.compile(
        rf"\b(?:{_DIGIT_NAME_PATTERN})\b(?:(?:, |[ -])(?:{_DIGIT_NAME_PATTERN})\b)*+|\b(?P<plus>plus )(?={_NUMBER_PART_PATTERN})",
        re.IGNORECASE,
    ),
    replacement=_normalize_digits,
)
SPELLED_AT = Transducer(
    trigger=rf" AT | @ |(?i:[ _]dot[ _]|_at_|{_BRACKETED_SEPARATOR_PATTERN})",
    pattern=re.compile(
        rf"(?: at | AT | @ |_at_|_AT_)(?=(?P<domain>{_OBFUSCATED_DOMAIN_PATTERN})?)"
    ),
    replacement=_normalize_at,
)
SPELLED_SEPARATORS = Transducer(
    trigger=rf"(?i)[ _]dot[ _]|{_BRACKETED_SEPARATOR_PATTERN}",
    pattern=re.compile(
        rf" ?{_BRACKETED_SEPARATOR_PATTERN} ?| dot |_dot_", re.IGNORECASE
    ),
    replacement=_normalize_separator,
)
DEOBFUSCATION = (HOMOGLYPHS, SPELLED_DIGITS, SPELLED_AT, SPELLED_SEPARATORS)

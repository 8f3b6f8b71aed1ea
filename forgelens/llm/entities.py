"""PII entity kinds, with their detection patterns and format-preserving surrogate generators.

All logic is built from column expressions. A *mention* is a match in a text. It may start with a
non-sensitive prefix (the *lead*), such as ``password=`` or a country code, which is preserved. The
remainder, normalized for case and separators, is the *entity*: the canonical value shared by
differently formatted mentions.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    initcap,
    isnotnull,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from forgelens.llm.frames import let
from forgelens.llm.names import (
    ENGLISH_STREET_TYPES,
    FRENCH_STREET_TYPES,
    GERMAN_STREET_TYPES,
    NAME_PARTICLES,
    SCRIPTS,
    SPANISH_STREET_TYPES,
    STREET_PARTICLES,
    TITLES,
    ScriptNames,
)

# After this many consecutive collisions, a surrogate may use a wider format than the original.
ATTEMPTS_PER_FORMAT = 3

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
# No mention starts with a plain lowercase word, so this precheck rejects most positions without
# trying every kind's pattern. It runs only at word starts, so once per word.
_SECRET_START_PATTERN = rf"(?<![a-z]){_START}(?!\p{{Ll}}*+[.,]?\s[^=:])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_PREFIX_PATTERN = (
    r"(?:[A-Za-z]++_){0,4}(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
    r"""["']? ?[=:] ?["']?"""
)
_KEY_PREFIX_PATTERN = r"AKIA|ASIA|gh[pousr]_|sk_live_|sk-|xox[abp]-"
_ALPHABETS = {
    "[0-9]": digits,
    "[a-z]": ascii_lowercase,
    "[A-Z]": ascii_uppercase,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": ascii_lowercase,
}


@dataclass(frozen=True)
class SurrogateSampler:
    """Keyed pseudorandom sampler for one attempt at generating an entity's surrogate."""

    entity: Column
    seed: Column
    widening: int

    def below(self, limit: int | Column, position: int | Column) -> Column:
        return pmod(xxhash64(self.seed, lit(position)), lit(limit)).cast("int")

    def one_of(self, choices: Sequence[str], position: int | Column) -> Column:
        return lit(list(choices))[self.below(len(choices), position)]

    def like(self, template: Column, alphabets: dict[str, str] = _ALPHABETS) -> Column:
        """Resample each character of ``template`` from the alphabet of its first matching class."""

        def resample_char(char: Column, position: Column) -> Column:
            replacements = (
                when(char.rlike(char_class), self.one_of(alphabet, position))
                for char_class, alphabet in alphabets.items()
            )
            return coalesce(*replacements, char)

        return array_join(transform(split(template, ""), resample_char), "")


def _identity(text: Column) -> Column:
    return text


def _strip_separators(text: Column) -> Column:
    return regexp_replace(text, "[^0-9A-Za-z]", "")


def _match_case(written: Column, surrogate: Column) -> Column:
    is_upper = (written == upper(written)) & (written != lower(written))
    return when(is_upper, upper(surrogate)).otherwise(surrogate)


def _restore_separators(written: Column, surrogate: Column) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        surrogate_pos = length(_strip_separators(left(written, position + 1)))
        return when(
            char.rlike("[0-9A-Za-z]"), substring(surrogate, surrogate_pos, 1)
        ).otherwise(char)

    return array_join(transform(split(written, ""), replace_char), "")


def _generate_email(draw: SurrogateSampler) -> Column:
    """Generate an address in the same format under the reserved, undeliverable ``.example`` TLD."""
    template = concat(
        lit("x" * draw.widening), regexp_replace(draw.entity, r"\.[^.]*$", "")
    )
    return concat(draw.like(template), lit(".example"))


def _generate_secret(draw: SurrogateSampler) -> Column:
    template = concat(draw.entity, lit("0" * draw.widening))
    hex_surrogate = draw.like(template, {"[0-9]": digits, "[a-f]": "abcdef"})
    return when(template.rlike("^[0-9a-f]+$"), hex_surrogate).otherwise(
        draw.like(template)
    )


def _generate_phone(draw: SurrogateSampler) -> Column:
    """Generate a phone number that preserves a trunk prefix of 0 and otherwise starts with 2-9."""
    first_digit = when(draw.entity.startswith("0"), "0").otherwise(
        draw.one_of(digits[2:], -1)
    )
    return concat(first_digit, draw.like(substr(draw.entity, lit(2)), {".": digits}))


def _generate_ssn(draw: SurrogateSampler) -> Column:
    """Generate an SSN whose area, group and serial numbers avoid ranges that are never issued."""
    parts = [
        draw.below(limit, position) + 1
        for position, limit in enumerate([665, 99, 9999])
    ]
    return format_string("%03d%02d%04d", *parts)


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for ``payload``."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, digits, "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return pmod(-total, lit(10)).cast("string")


def _is_card_number(written: Column) -> Column:
    """Check that a card number has no separators or passes the Luhn check.

    Separated digit groups are ambiguous, so they need a valid check digit. An unbroken run of this
    length is treated as an account identifier, even if it is mistyped or not a card number.
    """
    number = _strip_separators(written)
    return (number == written) | number.endswith(
        _luhn_check_digit(left(number, length(number) - 1))
    )


def _generate_card_number(draw: SurrogateSampler) -> Column:
    """Generate a card number with the same network prefix and length, and a valid check digit."""
    account = substring(draw.entity, 3, length(draw.entity) - 3)
    sampled_payload = concat(
        left(draw.entity, lit(2)), draw.like(account, {".": digits})
    )
    return let(
        sampled_payload, lambda payload: concat(payload, _luhn_check_digit(payload))
    )


def _generate_iban(draw: SurrogateSampler) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""
    country = left(draw.entity, lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_mod97
        )
        return concat(country, format_string("%02d", 98 - remainder), account)

    return let(draw.like(substr(draw.entity, lit(5))), build_iban)


def _generate_ipv4(draw: SurrogateSampler) -> Column:
    """Generate an IPv4 address, keeping each octet's digit count unless the format is widened."""

    def resample_octet(octet: Column, position: Column) -> Column:
        if draw.widening:
            return draw.below(256, position).cast("string")
        range_start = element_at(lit([1, 10, 100]), length(octet))
        range_size = element_at(lit([9, 90, 155]), length(octet))
        return (range_start + draw.below(range_size, position)).cast("string")

    return array_join(transform(split(draw.entity, "[.]"), resample_octet), ".")


def _generate_ipv6(draw: SurrogateSampler) -> Column:
    return draw.like(draw.entity, {"[^:]": digits + "abcdef"})


def _name(gender: str | None, draw: SurrogateSampler) -> Column:
    """Generate a given name for ``gender``, or a surname if ``gender`` is ``None``."""

    def generate_for_script(script: ScriptNames) -> Column:
        stem = [
            draw.one_of(script.syllables.split(), n)
            for n in range(2 + 2 * draw.widening)
        ]
        endings = {"female": script.female_endings, "male": script.male_endings}
        ending = draw.one_of(endings.get(gender, script.endings).split(), -1)
        if gender is None:
            gendered_pattern = lit(
                f"(?:{_regex_alternation(script.gendered_endings)})$"
            )
            ending = coalesce(regexp_substr(draw.entity, gendered_pattern), ending)
        return when(
            draw.entity.rlike(rf"^\p{{Is{script.name}}}"), concat(*stem, ending)
        )

    return initcap(coalesce(*map(generate_for_script, SCRIPTS)))


def _generate_street_address(draw: SurrogateSampler) -> Column:
    """Generate a house number and street name, keeping terms such as ``Road`` and ``rue de la``."""
    syllables = next(
        script for script in SCRIPTS if script.name == "Latin"
    ).syllables.split()
    generic_terms = f"{ENGLISH_STREET_TYPES} {FRENCH_STREET_TYPES} {SPANISH_STREET_TYPES} {STREET_PARTICLES}".split()
    num_syllables = 2 + draw.widening

    def resample_word(word: Column, position: Column) -> Column:
        house_number = concat(
            draw.one_of(digits[1:], -1), draw.like(substr(word, lit(2)))
        )
        stem = [
            draw.one_of(syllables, position * num_syllables + n)
            for n in range(num_syllables)
        ]
        ending = regexp_extract(
            word, f"(?:{_regex_alternation(GERMAN_STREET_TYPES)})?,?$", 0
        )
        return (
            when(word.rlike(r"^\d"), house_number)
            .when(word.isin(generic_terms), word)
            .otherwise(initcap(concat(*stem, ending)))
        )

    return array_join(transform(split(draw.entity, " "), resample_word), " ")


def _regex_alternation(words: str) -> str:
    return "|".join(map(re.escape, words.split()))


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII.

    A mention matches ``lead`` followed by ``body``. Neither pattern may contain capturing groups.
    """

    name: str
    body: str
    invent: Callable[[SurrogateSampler], Column] | None
    lead: str = ""
    entity_of: Callable[[Column], Column] = _strip_separators
    render: Callable[[Column, Column], Column] = _restore_separators
    is_genuine: Callable[[Column], Column] = isnotnull

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.body})"


_GIVEN_NAME_PATTERN = _regex_alternation(
    " ".join(f"{script.female} {script.male}" for script in SCRIPTS)
)
_UPPERCASE_PATTERN = (
    rf"[\p{{Lu}}&&[{''.join(rf'\p{{Is{script.name}}}' for script in SCRIPTS)}]]"
)
_TITLE_PATTERN = rf"(?:{_regex_alternation(' '.join(TITLES.values()))})\.? "
_NAME_WORD_PATTERN = rf"(?:O'|Mc|Mac)?{_UPPERCASE_PATTERN}\p{{Ll}}++"
_PREFIXED_NAME_PATTERN = rf"(?:\p{{Lu}}\. ?|(?:{_regex_alternation(NAME_PARTICLES)}) ){{0,4}}{_NAME_WORD_PATTERN}{_END}"
_NAME_CONTINUATION_PATTERN = f"[ -](?!{_TITLE_PATTERN}){_PREFIXED_NAME_PATTERN}"
_HOUSE_NUMBER_PATTERN = r"[1-9]\d{0,4}[A-Za-z]?"
_STREET_WORD_PATTERN = r"[\p{Lu}&&\p{IsLatin}]\p{Ll}++"
_STREET_NAME_PATTERN = rf"(?: (?:{_regex_alternation(STREET_PARTICLES)})){{0,2}}(?: {_STREET_WORD_PATTERN}){{1,3}}"
_STREET_ADDRESS_PATTERN = (
    rf"{_HOUSE_NUMBER_PATTERN}{_STREET_NAME_PATTERN} (?:{_regex_alternation(ENGLISH_STREET_TYPES)})"
    rf"|{_HOUSE_NUMBER_PATTERN},? (?:{_regex_alternation(FRENCH_STREET_TYPES)}){_STREET_NAME_PATTERN}"
    rf"|{_STREET_WORD_PATTERN}(?<={_regex_alternation(GERMAN_STREET_TYPES)}) {_HOUSE_NUMBER_PATTERN}"
    rf"|(?:{_regex_alternation(SPANISH_STREET_TYPES)}){_STREET_NAME_PATTERN},? {_HOUSE_NUMBER_PATTERN}"
)
_VERBATIM_OPTIONS = {
    "entity_of": _identity,
    "render": lambda written, surrogate: surrogate,
}
_CASE_INSENSITIVE_OPTIONS = {"entity_of": lower, "render": _match_case}

# When several kinds match at the same position, the first takes precedence.
PATTERN_BASED_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,16}\p{L}{2,24}",
        _generate_email,
        **_CASE_INSENSITIVE_OPTIONS,
    ),
    EntityKind(
        "secret",
        r"(?=[\w-]*[0-9A-Z])\w[\w-]{14,}\w",
        _generate_secret,
        _KEY_PREFIX_PATTERN,
        **_VERBATIM_OPTIONS,
    ),
    EntityKind(
        "secret",
        r"""(?:(?<=[="'])(?=[^\s"',;&<>]*\w)|(?=[^\s"',;&<>]*\d))[^\s"',;&<>]{5,}[^\s"',;&<>.)]""",
        _generate_secret,
        _SECRET_PREFIX_PATTERN,
        **_VERBATIM_OPTIONS,
    ),
    EntityKind(
        "bank_account",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
        _generate_iban,
    ),
    EntityKind(
        "card",
        r"(?<!\d[.,])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        _generate_card_number,
        is_genuine=_is_card_number,
    ),
    EntityKind("social_security_number", r"\d{3}-\d\d-\d{4}", _generate_ssn),
    EntityKind(
        "ipv4",
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
        _generate_ipv4,
        **_VERBATIM_OPTIONS,
    ),
    EntityKind(
        "ipv6",
        r"\p{XDigit}{4}(?=:)(?:(?::\p{XDigit}{1,4}){7}"
        r"|(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6})",
        _generate_ipv6,
        **_CASE_INSENSITIVE_OPTIONS,
    ),
    EntityKind(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _generate_phone,
        r"\+?1[ .-]|\+1|",
    ),
    EntityKind(
        "phone",
        r"\(?\d(?:\)?[ .-]?\d){6,11}",
        _generate_phone,
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
    ),
    EntityKind(
        "phone", r"0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}", _generate_phone
    ),
    EntityKind(
        "street_address",
        _STREET_ADDRESS_PATTERN,
        _generate_street_address,
        **_VERBATIM_OPTIONS,
    ),
)
GIVEN_NAME = EntityKind(
    "given_name",
    f"{_GIVEN_NAME_PATTERN}|{_GIVEN_NAME_PATTERN.upper()}",
    None,
    "",
    upper,
    _match_case,
)
SURNAME = EntityKind(
    "surname", r"\S+", partial(_name, None), **_CASE_INSENSITIVE_OPTIONS
)
# An unlisted name is treated as a surname unless the corpus or a table indicates its gender.
GENDERED_NAME_KINDS = {
    gender: EntityKind(
        f"{gender}_name",
        SURNAME.body,
        partial(_name, gender),
        **_CASE_INSENSITIVE_OPTIONS,
    )
    for gender in ("female", "male")
}
KINDS = (*PATTERN_BASED_KINDS, GIVEN_NAME, SURNAME)


def extract_names(text: Column) -> Column:
    """Extract name words from capitalised sequences that follow a title or start with a given name.

    A listed given name must be followed by another name, since many are also ordinary words.
    """
    prefix = rf"(?=[\p{{Lu}}г]){_START}(?:{_TITLE_PATTERN}|(?=(?:{_GIVEN_NAME_PATTERN}){_NAME_CONTINUATION_PATTERN}))++"
    pattern = f"{prefix}({_PREFIXED_NAME_PATTERN}(?:{_NAME_CONTINUATION_PATTERN})*+)"
    return extract_name_words(regexp_extract_all(text, lit(pattern), 1))


def extract_name_words(names: Column) -> Column:
    return array_distinct(
        regexp_extract_all(array_join(names, " "), lit(_NAME_WORD_PATTERN), 0)
    )


def extract_candidate_names(text: Column) -> Column:
    """Extract the longest sequence of two to four capitalised words starting at each word."""
    pattern = rf"(?=\p{{Lu}}){_START}(?=({_NAME_WORD_PATTERN}(?:{_NAME_CONTINUATION_PATTERN}){{1,3}}))"
    return regexp_extract_all(text, lit(pattern), 1)


def first_name_entity(name: Column) -> Column:
    """Return the first word of a name as a lowercase entity."""
    return lower(regexp_extract(name, r"\p{L}+", 0))


def extract_titled_names(text: Column, gender: str) -> Column:
    """Extract given names that follow a title associated with ``gender``."""
    title_prefix = (
        rf"{_START}(?:{_regex_alternation(TITLES[gender])})\.? (?:{_TITLE_PATTERN})*+"
    )
    return regexp_extract_all(
        text,
        lit(rf"{title_prefix}({_NAME_WORD_PATTERN})(?= ){_NAME_CONTINUATION_PATTERN}"),
        1,
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a regex for all mentions in a text, including standalone occurrences of ``names``."""
    kind_patterns = "|".join(kind.pattern for kind in PATTERN_BASED_KINDS)
    prefix = lit(f"{_SECRET_START_PATTERN}(?:{kind_patterns}")
    name_variants = concat(names, transform(names, lambda name: upper(name)))
    return concat(concat_ws("|", prefix, name_variants), lit(f"){_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into ``kind``, ``lead``, ``written`` (the raw remainder) and ``entity``.

    ``kind`` is null for matches that fail validation, such as digit groups with a bad check digit.
    """

    def parse_as(kind: EntityKind) -> Column:
        pattern = f"^({kind.lead})({kind.body})$"
        written = regexp_extract(mention, pattern, 2)
        parsed = struct(
            when(kind.is_genuine(written), kind.name).alias("kind"),
            regexp_extract(mention, pattern, 1).alias("lead"),
            written.alias("written"),
            kind.entity_of(written).alias("entity"),
        )
        return when(mention.rlike(pattern), parsed)

    return coalesce(*map(parse_as, KINDS))


def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    """Select each row's kind-specific expression based on its ``kind`` column."""
    kinds_by_name = {
        kind.name: kind for kind in (*KINDS, *GENDERED_NAME_KINDS.values())
    }
    return coalesce(
        *(when(col("kind") == name, build_expr(k)) for name, k in kinds_by_name.items())
    )

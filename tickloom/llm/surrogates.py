"""Column expressions that derive a keyed, format-preserving surrogate from an entity's value."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tickloom.llm.entities import (
    CARD,
    GIVEN_NAMES,
    IBAN,
    IPV4,
    IPV6,
    KINDS,
    MAC,
    SECRET,
    EntityKind,
)
from tickloom.llm.staging import bind_once


def _char_range(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


# Replacement alphabets by regex character class. The first match applies; unmatched characters are unchanged.
_ALPHABETS = {
    r"\p{Nd}": "0123456789",
    "[aeiou]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áâäèéêíóôöúü",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"[\p{IsArabic}&&\p{L}]": _char_range(0x0627, 0x063A),
    r"[\p{IsHebrew}&&\p{L}]": _char_range(0x05D0, 0x05EA),
    r"[\p{IsDevanagari}&&\p{L}]": _char_range(0x0915, 0x0939),
    r"\p{IsHiragana}": _char_range(0x3042, 0x3093),
    r"\p{IsKatakana}": _char_range(0x30A2, 0x30F3),
    r"\p{IsHangul}": _char_range(0xAC00, 0xACFF),
    r"\p{IsHan}": _char_range(0x4E00, 0x4EFF),
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def dispatch_by_kind(
    kind: Column, build_expr: Callable[[EntityKind], Column]
) -> Column:
    """Evaluate ``build_expr`` for the :class:`EntityKind` named by the ``kind`` column."""
    return coalesce(
        *(
            when(kind == entity_kind.name, build_expr(entity_kind))
            for entity_kind in KINDS
        )
    )


def canonicalize_entity(kind: EntityKind, surface: Column) -> Column:
    """Normalize an entity's surface form to the canonical value shared by all its spellings."""
    value = regexp_replace(surface, kind.ignored, "") if kind.ignored else surface
    return lower(value) if kind.folds_case else value


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    key = secret.encode()
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner, outer = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each known given name to the next of the same script and gender, in a cyclic order keyed by ``secret``."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping |= zip(shuffled, [*shuffled[1:], shuffled[0]])
    return mapping


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _match_case(reference: Column, character: Column) -> Column:
    return when(reference.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _scramble_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace(character: Column, index: Column) -> Column:
        hex_letters = when(is_hex & character.rlike("[A-Fa-f]"), "abcdef")
        alphabets = (
            when(character.rlike(f"(?iu){pattern}"), letters)
            for pattern, letters in _ALPHABETS.items()
        )
        replacement = bind_once(
            coalesce(hex_letters, *alphabets, character),
            lambda letters: substr(
                letters,
                pmod(xxhash64(seed, index), length(letters)).cast("int") + 1,
                lit(1),
            ),
        )
        return _match_case(character, replacement)

    return _map_characters(text, replace)


def _generate_ipv4_address(value: Column, seed: Column, any_width: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``any_width`` is true."""

    def replace(octet: Column, index: Column) -> Column:
        width = when(any_width, 0).otherwise(length(octet))
        return lit([0, 0, 10, 100])[width] + pmod(
            xxhash64(seed, index), lit([256, 10, 90, 156])[width]
        )

    return array_join(
        transform(split(value, r"\."), replace).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = left(number, length(number) - 1)
    total = aggregate(
        transform(split(reverse(payload), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    numbers = transform(
        split(concat(account, country, lit("00")), ""),
        lambda character: conv(character, 36, 10).cast("int"),
    )
    remainder = aggregate(
        numbers,
        lit(0),
        lambda acc, number: (acc * when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def generate_surrogate(
    kind: Column, value: Column, seed: Column, extra_chars: int
) -> Column:
    """Generate a value of the same kind, script and format from ``seed``, lengthened by ``extra_chars``."""
    affixes = dispatch_by_kind(
        kind,
        lambda entity_kind: array(
            *(
                regexp_extract(value, pattern, 0)
                for pattern in (entity_kind.kept_head, entity_kind.kept_tail)
            )
        ),
    )
    is_hex = kind.isin(SECRET.name, IPV6.name, MAC.name) & value.rlike(
        r"^[0-9A-Fa-f:-]+$"
    )

    def scramble_body(affixes: Column) -> Column:
        prefix, suffix = affixes[0], affixes[1]
        body = substr(
            value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
        )
        padded = concat(body, repeat(right(body, lit(1)), extra_chars))
        return concat(
            prefix,
            bind_once(
                is_hex, lambda is_hex: _scramble_characters(padded, seed, is_hex)
            ),
            suffix,
        )

    def fix_check_digits(surrogate: Column) -> Column:
        as_card = when(kind == CARD.name, _with_luhn_digit(surrogate))
        return as_card.when(
            kind == IBAN.name, _with_iban_check_digits(surrogate)
        ).otherwise(surrogate)

    as_address = when(
        kind == IPV4.name, _generate_ipv4_address(value, seed, lit(extra_chars > 0))
    )
    return as_address.otherwise(
        bind_once(bind_once(affixes, scramble_body), fix_check_digits)
    )


def match_surface_format(
    kind: EntityKind, surface: Column, surrogate: Column
) -> Column:
    """Apply the separators and capitalization of ``surface`` to ``surrogate``."""
    if not kind.folds_case:
        return surrogate

    def replace(character: Column, index: Column) -> Column:
        offset = (
            length(canonicalize_entity(kind, left(surface, index)))
            if kind.ignored
            else index
        )
        replacement = _match_case(character, substr(surrogate, offset + 1, lit(1)))
        return (
            when(character.rlike(kind.ignored), character).otherwise(replacement)
            if kind.ignored
            else replacement
        )

    canonical_length = length(
        canonicalize_entity(kind, surface) if kind.ignored else surface
    )
    return concat(
        _map_characters(surface, replace), substr(surrogate, canonical_length + 1)
    )

"""Format-preserving pseudonymization of PII using a keyed Feistel network.

Each value is validated, encoded as mixed-radix symbols, permuted, and written back in its original format. The
permutation depends only on the key and the PII kind, so equal values stay linked across documents and formats,
distinct values never collide, and anyone with the key can reverse it. The whole transformation is a single column
expression of built-in functions and requires no shuffle.
"""

from __future__ import annotations

import calendar
import hashlib
import re
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstats.functions.json_text import typed_literal

FEISTEL_ROUNDS = 10
PII_KINDS = ("email", "card", "account", "ssn", "phone", "ip", "date")
# The year, month and day each stay within their range. A pseudonymized date therefore fits any format the original
# did, and is day/month ambiguous only if the original was.
YEAR_RANGES = (range(1800, 1900), range(1900, 2100), range(2100, 2200))
MONTH_RANGES = (range(1, 10), range(10, 13))
DAY_RANGES = (range(1, 10), range(10, 13), range(13, 32))
# Date patterns keyed by field order, listed by matching priority.
DATE_PATTERNS = {
    "ymd": r"\d{4}[-]\d\d[-]\d\d|\d{4}[/]\d\d?[/]\d\d?|\d{4}年\d\d?月\d\d?",
    "mdy": r"\d\d?[/]\d\d?[/]\d{4}",
    "dmy": r"\d\d?[/]\d\d?[/]\d{4}|\d\d?[.]\d\d?[.]\d{4}",
}
# Start date of each Japanese era, as yyyyMMdd.
ERA_START_DATES = {
    "明治": 18680101,
    "大正": 19120730,
    "昭和": 19261225,
    "平成": 19890108,
    "令和": 20190501,
}
# Minimum national number length for each country code pattern.
NATIONAL_NUMBER_LENGTHS = {"[17]": 10, "[3][3]": 9, r"\d\d": 8, r"\d{3}": 7}
# Leading digits used by the card networks.
CARD_NETWORK_PREFIXES = "3456"
DIGITS = "0123456789"
FULL_WIDTH_FORMS = {char: chr(ord(char) + 0xFEE0) for char in DIGITS + "+()./-"} | {
    " ": "\N{IDEOGRAPHIC SPACE}"
}

# A run of four-digit groups too long to be a single card number. The last group must not be the year of a date.
_DIGIT_GROUPS_PATTERN = r"\d{4}(?:(?:[ ]\d{4}){4,}|(?:[-]\d{4}){4,})(?![/年]\d)"

# A keyed permutation that takes an array of symbols and an array of their radices.
Permutation = Callable[[Column, Column], Column]


class PiiFormat(NamedTuple):
    """One format of a PII kind. Punctuation in the pattern is bracketed for :func:`_width_insensitive_pattern`."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    rewrite: Callable[[Column, Permutation], Column]


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS, restore: bool = False
) -> DataFrame:
    """Pseudonymize PII in ``text`` and record each replacement's ``kind`` and new ``value`` in ``replacements``.

    ======= ================================================= ==========================================
    Kind    Valid when                                        Preserves
    ======= ================================================= ==========================================
    card    13 to 19 digits pass the Luhn check               first digit and a valid checksum
    account 16 digits fail the Luhn check                     first digit and an invalid checksum
    ssn     area, group and serial number are issuable        validity
    phone   it has at least 10 digits                         country code
    ip      four octets are at most 255, no leading zeros     length of each octet
    date    it is a calendar date from 1800 to 2199           format and the range of each field
    email   it has a local part and a domain                  domain and letter/digit positions
    ======= ================================================= ==========================================

    Invalid values are left unchanged, and full-width numbers are supported. Adjacent numbers are excluded from a
    match: a phone number ends at the first space after its country's minimum length, and the Luhn check locates cards
    within longer runs of digit groups. Passing ``restore`` with the same key and kinds recovers the originals, except
    where such a run is ambiguous. The spelling of a Japanese era year may also differ.

    Null and empty texts are unchanged and have no replacements. Long texts are not truncated, duplicate rows are each
    processed, and empty input gives empty output. Other columns are preserved, but an existing ``replacements`` column
    is overwritten. Query plans expose a digest that is as sensitive as the key itself, so secure the event logs too.
    """
    if not key or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"A key is needed, and the kinds must be among {PII_KINDS}.")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    formats = _build_formats()
    email, *numbers = dict.fromkeys(fmt.pattern for fmt in formats)
    numbers = "|".join([_DIGIT_GROUPS_PATTERN, *numbers])
    eras = "".join(era[0] for era in ERA_START_DATES)
    number = _width_insensitive_pattern(
        rf"(?<!\d)(?<!\d[.-])(?:{numbers})(?:(?=T\d\d:)|(?![A-Za-z]|[.-]?\d))"
    )
    pattern = rf"(?:(?<![0-9A-Za-z])|(?=[{eras}]))(?:{email}|(?=[0-9０-９+＋(（{eras}]){number})"

    def build_replacement(original: Column, value: Column) -> Column:
        result = F.struct(
            F.lit(None).cast("string").alias("kind"), original.alias("value")
        )
        for fmt in reversed([fmt for fmt in formats if fmt.kind in kinds]):
            rewritten = fmt.rewrite(
                value,
                partial(
                    _feistel_permute, tweak=f"{key_digest}:{fmt.kind}", inverse=restore
                ),
            )
            is_match = F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"),
                _restore_character_width(original, rewritten).alias("value"),
            )
            result = F.when(is_match, replacement).otherwise(result)
        return result

    def pseudonymize_match(match: Column) -> Column:
        parts = F.when(
            match.rlike(_width_insensitive_pattern(f"^{_DIGIT_GROUPS_PATTERN}$")),
            _split_around_cards(match),
        ).otherwise(F.array(match))
        return F.transform(
            parts,
            lambda part: _let(
                _to_half_width(part), lambda value: build_replacement(part, value)
            ),
        )

    text = F.col("text").cast("string")
    matches = F.when(
        text.rlike("[0-9０-９@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    replacements_df = docs.withColumn(
        "replacements", F.transform(matches, pseudonymize_match)
    )
    rebuilt = _replace_matches(
        text,
        pattern,
        F.transform("replacements", lambda parts: F.array_join(parts["value"], "")),
    )
    rewritten = F.when(F.size("replacements") > 0, rebuilt).otherwise(text)
    valid_replacements = F.filter(
        F.flatten("replacements"), lambda part: part["kind"].isNotNull()
    )
    return replacements_df.withColumns(
        {"text": rewritten, "replacements": valid_replacements}
    )


def _build_formats() -> list[PiiFormat]:
    """Return the PII formats in matching order, with email first."""
    email = r"[0-9A-Za-z][0-9A-Za-z._+-]{0,63}+@[0-9A-Za-z-]{1,63}+(?:\.[0-9A-Za-z-]{1,63}+){1,8}"
    card = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    countries = "|".join(
        rf"{code}[ .-]\d(?:[ .-]?\d){{{count - 1}}}"
        for code, count in NATIONAL_NUMBER_LENGTHS.items()
    )
    phone = (
        rf"(?:[+]\d{{1,3}}[ .-]?)?[(]\d{{2,4}}[)][ ]?(?!{card})\d{{3,4}}[ .-]\d{{4}}"
        rf"|[+](?!\d+[ ](?:{card}))(?:{countries})(?:[.-]?\d){{0,5}}"
        r"|[+]\d{10,15}|\d{2,4}[.-]\d{2,4}[.-]\d{4}"
    )
    era_date = rf"(?:{'|'.join(ERA_START_DATES)})(?:元|\d\d?)年\d\d?月\d\d?"
    date_formats = (
        PiiFormat(
            "date",
            pattern,
            partial(_is_valid_date, order=order),
            partial(_pseudonymize_date, order=order),
        )
        for order, pattern in DATE_PATTERNS.items()
    )
    return [
        PiiFormat(
            "email",
            email,
            lambda value: value.rlike(r"\.[A-Za-z]{2,}$"),
            _pseudonymize_email,
        ),
        PiiFormat(
            "card",
            card,
            lambda value: _luhn_checksum(_extract_digits(value)) == 0,
            _pseudonymize_card,
        ),
        PiiFormat(
            "account",
            card,
            lambda value: (_luhn_checksum(_extract_digits(value)) != 0)
            & (F.size(_extract_digits(value)) == 16),
            _pseudonymize_card,
        ),
        PiiFormat(
            "ssn",
            r"\d{3}[-]\d\d[-]\d{4}",
            lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
            _pseudonymize_ssn,
        ),
        *date_formats,
        PiiFormat(
            "date",
            era_date,
            lambda value: _is_valid_date(
                _era_to_gregorian(value), "ymd", YEAR_RANGES[1][0]
            ),
            _pseudonymize_era_date,
        ),
        PiiFormat(
            "phone",
            phone,
            lambda value: F.size(_extract_digits(value)) >= 10,
            _pseudonymize_phone,
        ),
        PiiFormat("ip", r"\d{1,3}(?:[.]\d{1,3}){3}", _is_valid_ip, _pseudonymize_ip),
    ]


def _width_insensitive_pattern(pattern: str) -> str:
    """Extend a regex so that its digits and bracketed punctuation also match their full-width forms."""

    def add_full_width_forms(match: re.Match) -> str:
        return (
            "["
            + "".join(FULL_WIDTH_FORMS.get(char, "") for char in match[1])
            + match[1]
            + "]"
        )

    return re.sub(r"\[([^]A-Za-z]+)]", add_full_width_forms, pattern).replace(
        r"\d", "[0-9０-９]"
    )


def _to_half_width(value: Column) -> Column:
    return F.translate(
        value, "".join(FULL_WIDTH_FORMS.values()), "".join(FULL_WIDTH_FORMS)
    )


def _restore_character_width(original: Column, value: Column) -> Column:
    """Convert all digits to full width if any are full-width in ``original``, and likewise each punctuation mark."""
    digits = F.when(
        original.rlike("[０-９]"), DIGITS.translate(str.maketrans(FULL_WIDTH_FORMS))
    ).otherwise("")
    full_width_chars = F.concat(
        digits,
        F.regexp_replace(original, f"[^{''.join(FULL_WIDTH_FORMS.values())}]", ""),
    )
    return F.call_function(
        "translate", value, _to_half_width(full_width_chars), full_width_chars
    )


def _split_around_cards(digit_run: Column) -> Column:
    """Split a run of four-digit groups at card number boundaries, preferring cards with a known network prefix."""

    def split_groups(groups: Column) -> Column:
        def candidate_at(start: Column) -> Column:
            return F.substring(F.array_join(F.slice(groups, start, 4), ""), 1, 19)

        def split_segment(start: Column, end: Column) -> Column:
            remainder = F.substr(
                F.array_join(F.slice(groups, start, end - start), ""), F.lit(20)
            )
            return F.array(candidate_at(start), remainder)

        def split_at(card_starts: Column) -> Column:
            bounds = F.array_append(card_starts, F.size(groups) + 1)
            segments = F.flatten(
                F.zip_with(
                    card_starts, F.slice(bounds, 2, F.size(card_starts)), split_segment
                )
            )
            # Split the text around the cards into single groups so it cannot match as another number.
            parts = F.transform(
                segments,
                lambda part, i: F.when(i % 2 == 0, F.array(part)).otherwise(
                    _split_five_char_chunks(part)
                ),
            )
            return F.concat(F.slice(groups, 1, bounds[0] - 1), F.flatten(parts))

        def append_non_overlapping(acc: Column, start: Column) -> Column:
            return F.when(start < F.try_element_at(acc, F.lit(-1)) + 4, acc).otherwise(
                F.array_append(acc, start)
            )

        starts = F.sequence(F.lit(1), F.size(groups) - 3)
        valid_starts = F.filter(
            starts,
            lambda start: _luhn_checksum(
                _extract_digits(_to_half_width(candidate_at(start)))
            )
            == 0,
        )
        network_starts = F.filter(
            valid_starts,
            lambda start: _to_half_width(candidate_at(start)).rlike(
                f"^[{CARD_NETWORK_PREFIXES}]"
            ),
        )
        selected_starts = F.when(F.size(network_starts) > 0, network_starts).otherwise(
            valid_starts
        )
        return _let(
            F.aggregate(
                selected_starts, F.array().cast("array<int>"), append_non_overlapping
            ),
            split_at,
        )

    return _let(_split_five_char_chunks(digit_run), split_groups)


def _split_five_char_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(".{1,5}"), 0)


def _feistel_permute(
    symbols: Column, radices: Column, tweak: str, inverse: bool
) -> Column:
    """Permute mixed-radix symbols with an alternating Feistel network whose halves are the even and odd positions.

    Each round adds to one half a keystream derived from a keyed hash of the other, so subtraction inverts it.
    """
    rounds = list(range(FEISTEL_ROUNDS))
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_index: Column, sizes: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
        digest = F.sha2(
            F.concat_ws(
                ":",
                F.lit(tweak),
                round_index,
                sizes.cast("string"),
                fixed_half.cast("string"),
            ),
            256,
        )

        def shift_symbol(symbol: Column, i: Column, seed: Column) -> Column:
            shifted = F.pmod(
                symbol + sign * F.pmod(F.xxhash64(seed, i), sizes[i]), sizes[i]
            )
            return F.when((i + round_index) % 2 == 0, shifted.cast("int")).otherwise(
                symbol
            )

        return _let(
            digest,
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(symbol, i, seed)
            ),
        )

    initial_state = symbols.cast("array<int>")
    return _let(
        radices,
        lambda sizes: F.aggregate(
            F.lit(rounds[::sign]),
            initial_state,
            lambda acc, i: apply_round(acc, i, sizes),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``."""
    return F.transform(F.array(value), body)[0]


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    return F.array_join(
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda gap, value: F.concat_ws("", gap, value),
        ),
        "",
    )


def _extract_digits(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _extract_digits(value, r"\d+")


def _luhn_checksum(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload,
            F.pmod(
                _luhn_checksum(_extract_digits(value))
                - _luhn_checksum(F.array_append(payload, 0)),
                F.lit(10),
            ),
        )

    length = F.size(_extract_digits(value)) - 2
    payload = permute(
        F.slice(_extract_digits(value), 2, length), F.array_repeat(F.lit(10), length)
    )
    payload = F.array_prepend(payload, _extract_digits(value)[0])
    return _replace_matches(value, r"\d", _let(payload, append_check_digit))


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return _let(permute(symbols, F.lit([898, 99, 9999])), format_ssn)


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    country_code_pattern = r"^\+(?:\d{1,3}(?=\D)|\d)"
    national_number = F.regexp_replace(value, country_code_pattern, "")
    digits = permute(
        _extract_digits(national_number),
        F.array_repeat(F.lit(10), F.size(_extract_digits(national_number))),
    )
    return F.concat(
        F.regexp_extract(value, country_code_pattern, 0),
        _replace_matches(national_number, r"\d", digits),
    )


def _is_valid_ip(value: Column) -> Column:
    return (F.array_max(_extract_numbers(value)) <= 255) & ~value.rlike(r"\b0\d")


def _pseudonymize_ip(value: Column, permute: Permutation) -> Column:
    octets = _permute_within_ranges(
        _extract_numbers(value), [(0, 9), (10, 99), (100, 255)], permute
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    local_char_pattern = "[0-9A-Za-z](?=.*@)"
    code_points = F.transform(
        F.regexp_extract_all(value, F.lit(local_char_pattern), 0),
        lambda char: F.ascii(char),
    )
    code_points = _permute_within_ranges(
        code_points, [tuple(map(ord, bounds)) for bounds in ("09", "AZ", "az")], permute
    )
    return _replace_matches(
        value,
        local_char_pattern,
        F.transform(code_points, lambda code_point: F.char(code_point)),
    )


def _permute_within_ranges(
    numbers: Column, ranges: list[tuple[int, int]], permute: Permutation
) -> Column:
    """Permute numbers, keeping each within its original inclusive range."""

    def lookup_by_range(values: list[int]) -> Column:
        return F.transform(
            numbers,
            lambda x: F.coalesce(
                *(F.when(x <= high, value) for (_, high), value in zip(ranges, values))
            ),
        )

    lower_bounds = lookup_by_range([low for low, _ in ranges])
    radices = lookup_by_range([high - low + 1 for low, high in ranges])
    symbols = permute(
        F.zip_with(numbers, lower_bounds, lambda number, low: number - low), radices
    )
    return F.zip_with(symbols, lower_bounds, lambda symbol, low: symbol + low)


def _extract_date_parts(value: Column, order: str) -> list[Column]:
    return [_extract_numbers(value)[order.index(part)] for part in "ymd"]


def _is_valid_date(
    value: Column, order: str, first_year: int = YEAR_RANGES[0][0]
) -> Column:
    date = F.format_string(
        "%04d-%02d-%02d", *_extract_date_parts(value, order)
    ).try_cast("date")
    return F.year(date).between(first_year, YEAR_RANGES[-1][-1])


def _pseudonymize_date(value: Column, permute: Permutation, order: str) -> Column:
    """Permute the year and month-day within their ranges. February 29 always maps to February 29 of a leap year."""
    year, month, day = _extract_date_parts(value, order)
    month_day_domains = [
        [100 * m + d for m in months for d in days if d <= calendar.mdays[m]]
        for months in MONTH_RANGES
        for days in DAY_RANGES
    ]

    def find_domain(number: Column, domains: list[list[int]]) -> Column:
        return F.filter(
            typed_literal(domains, "array<array<int>>"),
            lambda domain: F.array_contains(domain, number),
        )[0]

    def permute_parts(parts: Column) -> Column:
        leap_years = find_domain(
            parts[0],
            [list(filter(calendar.isleap, year_range)) for year_range in YEAR_RANGES],
        )
        years = F.when(parts[1] == 229, leap_years).otherwise(
            find_domain(parts[0], list(map(list, YEAR_RANGES)))
        )
        domains = F.array(years, find_domain(parts[1], [*month_day_domains, [229]]))
        symbols = F.zip_with(
            domains, parts, lambda domain, number: F.array_position(domain, number) - 1
        )
        return F.zip_with(
            domains,
            permute(symbols, F.transform(domains, lambda domain: F.size(domain))),
            lambda domain, i: domain[i],
        )

    def format_date(permuted: Column) -> Column:
        parts = {
            "y": permuted[0],
            "m": F.floor(permuted[1] / 100),
            "d": permuted[1] % 100,
        }
        numbers = F.array(*(parts[part] for part in order))
        originals = F.regexp_extract_all(value, F.lit(r"\d+"), 0)
        return _replace_matches(
            value,
            r"\d+",
            F.zip_with(
                numbers, originals, lambda new, old: F.lpad(new, F.length(old), "0")
            ),
        )

    return _let(_let(F.array(year, 100 * month + day), permute_parts), format_date)


def _era_to_gregorian(value: Column) -> Column:
    """Convert a Japanese era date to Gregorian, e.g. 令和元年5月1 to 2019年5月1."""
    offsets = typed_literal(
        {era: start // 10_000 - 1 for era, start in ERA_START_DATES.items()},
        "map<string, int>",
    )
    year = (
        offsets[F.substring(value, 1, 2)]
        + _extract_numbers(F.replace(value, F.lit("元"), F.lit("1")))[0]
    )
    return F.concat(year.cast("string"), F.regexp_extract(value, "年.*", 0))


def _pseudonymize_era_date(value: Column, permute: Permutation) -> Column:
    def to_era_date(date: Column) -> Column:
        year, month, day = _extract_date_parts(date, "ymd")
        era_years = (
            F.when(
                10_000 * year + 100 * month + day >= start,
                F.format_string(f"{era}%d", year - start // 10_000 + 1),
            )
            for era, start in reversed(ERA_START_DATES.items())
        )
        return F.concat(
            F.regexp_replace(F.coalesce(*era_years), r"(?<!\d)1$", "元"),
            F.regexp_extract(date, "年.*", 0),
        )

    return _let(
        _let(
            _era_to_gregorian(value),
            lambda date: _pseudonymize_date(date, permute, "ymd"),
        ),
        to_era_date,
    )

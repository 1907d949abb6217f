"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Each valid value is encoded as an array of mixed-radix digits, permuted with a keyed Feistel network,
and written back in its original format, with any check digits recomputed. Pseudonyms are therefore
valid and the same length as their originals. The mapping is deterministic across documents,
collision-free, and reversible with the key.

This masks values from readers of the corpus, but it is not certified encryption: small domains such
as dates are vulnerable to an attacker who knows many original/pseudonym pairs.
"""

from __future__ import annotations

import calendar
import hashlib
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.expressions import let
from playtide.runtime import repartition_if_small

FEISTEL_ROUNDS = 10

# The years 1900 to 2099 span 73,049 = 17 * 4,297 days, so two mixed-radix digits cover them exactly.
FIRST_YEAR = 1900
YEARS = 200
DAY_RADICES = (17, 4297)

# The dd/MM values in a non-leap year that cannot be parsed as MM/dd.
UNAMBIGUOUS_DAY_MONTHS = [
    f"{day}/{month:02}"
    for month in range(1, 13)
    for day in range(13, calendar.mdays[month] + 1)
]

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# Minimum value and number of possible values for one-, two- and three-digit octets.
OCTET_FLOORS = (0, 10, 100)
OCTET_RADICES = (10, 90, 156)

# Maps (digits, radices) to permuted digits with the same radices.
Permutation = Callable[[Column, Column], Column]


def feistel_permute(
    digits: Column, radices: Column, secret: Column, inverse: bool = False
) -> Column:
    """Permute a digit array with a Feistel network whose halves are the even and odd positions.

    Each round adds a keyed SHA-256 hash of one half to the other, digit by digit modulo the radix.
    """
    rounds = (
        F.sequence(F.lit(FEISTEL_ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1))
    )
    combine = operator.sub if inverse else operator.add

    def apply_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, index: (index + round_index) % 2 == 1
            )
            round_hash = F.sha2(
                F.concat_ws(
                    "|",
                    secret,
                    round_index,
                    radices.cast("string"),
                    fixed_half.cast("string"),
                ),
                256,
            )

            def update_digit(
                round_hash: Column, digit: Column, index: Column
            ) -> Column:
                shift = F.pmod(F.xxhash64(round_hash, index), radices[index])
                return F.when((index + round_index) % 2 == 1, digit).otherwise(
                    F.pmod(combine(digit, shift), radices[index])
                )

            return let(
                round_hash,
                lambda round_hash: F.transform(
                    state, lambda digit, index: update_digit(round_hash, digit, index)
                ),
            )

        return F.aggregate(rounds, digits.cast("array<bigint>"), apply_round)

    return let(radices, apply_rounds)


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<bigint>")


def _fill_layout(value: Column, replacements: Column, pattern: str = "[0-9]") -> Column:
    """Replace successive matches of `pattern` in `value` with the elements of `replacements`."""
    return F.array_join(
        F.zip_with(
            F.split(value, pattern),
            replacements,
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def _permute_digits(permute: Permutation, digits: Column) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = F.aggregate(
        F.transform(F.reverse(payload), weight_digit),
        F.lit(0).cast("bigint"),
        lambda acc, term: acc + term,
    )
    return F.pmod(-total, F.lit(10))


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""

    def replace_digits(digits: Column) -> Column:
        is_valid = _luhn_check_digit(
            F.slice(digits, 1, F.size(digits) - 1)
        ) == F.element_at(digits, -1)
        payload = F.concat(
            F.slice(digits, 1, 1),
            _permute_digits(permute, F.slice(digits, 2, F.size(digits) - 2)),
        )
        return F.when(
            is_valid,
            let(
                payload,
                lambda payload: _fill_layout(
                    value, F.array_append(payload, _luhn_check_digit(payload))
                ),
            ),
        )

    return let(_extract_numbers(value), replace_digits)


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid SSN: area 1 to 899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (
        _extract_numbers(value, "[0-9]+")[index] for index in range(3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - F.when(area > 666, 2).otherwise(1), serial - 1, group - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1),
            permuted[2] + 1,
            permuted[1] + 1,
        )

    return F.when(is_valid, let(permute(ranks, F.lit([898, 9999, 99])), format_ssn))


def _pseudonymize_north_american_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the country code and whether the area code is valid (starts with 2-9)."""

    def replace_digits(digits: Column) -> Column:
        first_digit = F.element_at(digits, -10)
        minimum = F.when(first_digit < 2, 0).otherwise(2)
        radix = F.when(first_digit < 2, 2).otherwise(8)
        ranks = permute(
            F.array_prepend(F.slice(digits, -9, 9), first_digit - minimum),
            F.array_prepend(F.lit([10] * 9), radix),
        )
        permuted = F.transform(
            ranks, lambda rank, index: rank + F.when(index == 0, minimum).otherwise(0)
        )
        return _fill_layout(
            value, F.concat(F.slice(digits, 1, F.size(digits) - 10), permuted)
        )

    return let(_extract_numbers(value), replace_digits)


def _pseudonymize_international_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the first two digits, which identify the country or region."""

    def replace_digits(digits: Column) -> Column:
        return _fill_layout(
            value,
            F.concat(
                F.slice(digits, 1, 2), _permute_digits(permute, F.slice(digits, 3, 13))
            ),
        )

    return let(_extract_numbers(value), replace_digits)


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def replace_octets(octets: Column) -> Column:
        minimums, radices = (
            F.transform(octets, lambda octet: F.lit(list(table))[F.length(octet) - 1])
            for table in (OCTET_FLOORS, OCTET_RADICES)
        )
        ranks = F.zip_with(
            octets, minimums, lambda octet, minimum: octet.cast("bigint") - minimum
        )
        is_valid = F.array_min(
            F.zip_with(ranks, radices, lambda rank, radix: (rank >= 0) & (rank < radix))
        )
        permuted = F.zip_with(
            permute(ranks, radices), minimums, lambda rank, minimum: rank + minimum
        )
        return F.when(is_valid, F.concat_ws(".", permuted))

    return let(F.split(value, r"\."), replace_octets)


def _make_date_pseudonymizer(
    date_format: str,
) -> Callable[[Column, Permutation], Column]:
    def pseudonymize_date(value: Column, permute: Permutation) -> Column:
        epoch, (low_radix, high_radix) = (
            F.lit(f"{FIRST_YEAR}-01-01").cast("date"),
            DAY_RADICES,
        )
        year, month, day = (
            F.substring(value, date_format.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        days = F.datediff(F.concat_ws("-", year, month, day).try_cast("date"), epoch)

        def format_date(permuted: Column) -> Column:
            return F.date_format(
                F.date_add(epoch, (permuted[0] + low_radix * permuted[1]).cast("int")),
                date_format,
            )

        permuted = permute(
            F.array(days % low_radix, F.floor(days / low_radix)),
            F.lit([low_radix, high_radix]),
        )
        return F.when(
            days.between(0, low_radix * high_radix - 1), let(permuted, format_date)
        )

    return pseudonymize_date


def _pseudonymize_day_first_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a dd/MM/yyyy date, mapping leap days to leap days.

    The day stays above 12 to avoid collisions with the pseudonyms of month-first dates.
    """
    day_month = F.substring(value, 1, 5)
    year_offset = F.substring(value, 7, 4).cast("bigint") - FIRST_YEAR
    day_months = F.lit(UNAMBIGUOUS_DAY_MONTHS)
    leap_index = F.floor(year_offset / 4) - 1
    day_index = F.array_position(day_months, day_month) - 1

    def format_date(permuted: Column) -> Column:
        return F.concat_ws("/", day_months[permuted[0]], FIRST_YEAR + permuted[1])

    def format_leap_day(permuted: Column) -> Column:
        return F.concat_ws(
            "/", day_month, FIRST_YEAR + 4 * (1 + permuted[0] + 7 * permuted[1])
        )

    permuted_date = permute(
        F.array(day_index, year_offset), F.lit([len(UNAMBIGUOUS_DAY_MONTHS), YEARS])
    )
    # The supported range contains 49 = 7 * 7 leap years.
    permuted_leap_year = permute(
        F.array(leap_index % 7, F.floor(leap_index / 7)), F.lit([7, 7])
    )
    is_leap_day = (day_month == "29/02") & (year_offset % 4 == 0) & (year_offset > 0)
    pseudonym = F.when(day_index >= 0, let(permuted_date, format_date)).when(
        is_leap_day, let(permuted_leap_year, format_leap_day)
    )
    return F.when(year_offset.between(0, YEARS - 1), pseudonym)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(account: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit("[A-Z0-9]"), 0
        )
        digits = _extract_numbers(
            F.array_join(F.transform(chars, lambda char: F.conv(char, 36, 10)), "")
        )
        remainder = F.aggregate(
            digits, F.lit(0).cast("bigint"), lambda acc, digit: (10 * acc + digit) % 97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    return F.when(
        build_iban(account) == value,
        let(_pseudonymize_alphanumerics(account, permute), build_iban),
    )


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat_ws("@", _pseudonymize_alphanumerics(local_part, permute), domain)


def _pseudonymize_alphanumerics(value: Column, permute: Permutation) -> Column:
    """Map ASCII letters to letters of the same case and digits to digits, leaving other characters unchanged."""
    pattern = "[A-Za-z0-9]"

    def get_base_code(code: Column) -> Column:
        return (
            F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )

    def replace_chars(codes: Column) -> Column:
        radices = F.transform(
            codes, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
        )
        permuted = permute(
            F.transform(codes, lambda code: code - get_base_code(code)), radices
        )
        chars = F.zip_with(
            permuted, codes, lambda rank, code: F.char(rank + get_base_code(code))
        )
        return _fill_layout(value, chars, pattern)

    return let(
        F.transform(
            F.regexp_extract_all(value, F.lit(pattern), 0), lambda char: F.ascii(char)
        ),
        replace_chars,
    )


@dataclass(frozen=True)
class PiiFormat:
    """A regex and pseudonymizer for one PII format. `pseudonym` returns null for a match that fails validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


_IBAN_PATTERN = "|".join(
    rf"{country}\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for country, length in IBAN_LENGTHS.items()
)

# Earlier patterns take precedence when they overlap. Formats of the same kind share a permutation.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", rf"(?=[A-Z][A-Z]\d)(?:{_IBAN_PATTERN})", _pseudonymize_iban),
    PiiFormat(
        "card",
        r"1\d{14}|[2-9]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{5}|-\d{6}-\d{5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _pseudonymize_international_phone),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", _make_date_pseudonymizer("yyyy-MM-dd")),
    PiiFormat("date", r"\d{4}/\d\d/\d\d", _make_date_pseudonymizer("yyyy/MM/dd")),
    PiiFormat("date", r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", _pseudonymize_day_first_date),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _make_date_pseudonymizer("MM/dd/yyyy")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", _make_date_pseudonymizer("dd.MM.yyyy")),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and replacement `spans` (`kind`, 1-based `start`, `length`).

    With `inverse`, the same key restores the originals. Values that fail validation or are adjacent to
    letters or other digits are left unchanged. Null and empty texts pass through with no spans, and rows
    are not deduplicated. A digest of the key appears in the query plan, so restrict access to Spark's logs.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    secret = hashlib.sha256(key.encode()).hexdigest()
    combined_pattern = "|".join(f"(?:{pii_format.pattern})" for pii_format in formats)
    candidate_pattern = rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{combined_pattern})(?![A-SU-Za-z0-9]|T(?!\d\d:)|\.\d)"

    def pseudonymize_match(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            def permute(digits: Column, radices: Column) -> Column:
                return feistel_permute(
                    digits, radices, F.lit(f"{secret}|{pii_format.kind}"), inverse
                )

            result = F.struct(
                F.lit(pii_format.kind).alias("kind"),
                pii_format.pseudonym(value, permute).alias("pseudonym"),
            )
            return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), result)

        return reduce(F.coalesce, map(try_format, formats))

    text = F.col("text").cast("string")

    def replace_matches(matches: Column) -> Column:
        parts = F.struct(
            F.split(text, candidate_pattern).alias("gaps"),
            F.transform(matches, pseudonymize_match).alias("outcomes"),
        )
        edit = let(
            parts,
            lambda parts: _assemble_text_and_spans(
                parts["gaps"], matches, parts["outcomes"]
            ),
        )
        return F.when(F.size(matches) > 0, edit)

    # Wrap in explode so the optimizer doesn't repeat the regex search for each selected column.
    edit = F.explode(
        F.array(
            let(
                F.regexp_extract_all(text, F.lit(candidate_pattern), 0), replace_matches
            )
        )
    )
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", "text", edit.alias("edit"))
        .select(
            "doc_id", F.coalesce("edit.text", text), F.coalesce("edit.spans", F.array())
        )
        .toDF("doc_id", "text", "spans")
    )


def _assemble_text_and_spans(gaps: Column, matches: Column, results: Column) -> Column:
    """Interleave unmatched text (`gaps`) with replacements and return the new `text` and replacement `spans`."""
    replacements = F.zip_with(
        results, matches, lambda result, value: F.coalesce(result["pseudonym"], value)
    )
    segments = F.zip_with(
        gaps, replacements, lambda gap, value: F.concat_ws("", gap, value)
    )

    def build_spans(end_offsets: Column) -> Column:
        def build_span(result: Column, index: Column) -> Column:
            length = F.length(result["pseudonym"])
            start = end_offsets[index] - length + 1
            return F.struct(
                result["kind"].alias("kind"),
                start.alias("start"),
                length.alias("length"),
            )

        return F.filter(
            F.transform(results, build_span), lambda span: span["length"].isNotNull()
        )

    def build_edit(segments: Column) -> Column:
        end_offsets = _prefix_sums(
            F.transform(segments, lambda segment: F.length(segment))
        )
        return F.struct(
            F.array_join(segments, "").alias("text"),
            let(end_offsets, build_spans).alias("spans"),
        )

    return let(segments, build_edit)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would take quadratic time."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))), numbers, scan_step
        )

    return let(numbers, scan)

"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is validated, ranked within its format, permuted under a secret key and rendered in its original format.
A card number therefore keeps a valid check digit, and a date remains a valid date. The mapping is deterministic
across documents and one-to-one, and needs no lookup table or shuffle. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.llm import feistel
from pagelag.llm.documents import add_columns, let

Permute = Callable[[Column, Column], Column]

# The years 1900 to 2099 contain exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# A date is parsed with the first format that round-trips it. Day/month order is ambiguous only in dates with slashes.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
)
_MONTH_FIRST = ("MM/dd/yyyy", "M/d/yyyy")
_DAY_FIRST = ("dd/MM/yyyy", "d/M/yyyy")
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Each character of an email's local part is replaced with one from the same alphabet.
_ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
)

# A match must not be part of a word, a decimal number or a longer dotted sequence. Only an ISO time suffix is allowed.
_LEFT_BOUNDARY = r"(?<![\p{L}\d_])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![\p{L}\d_]|\.\d)|(?=T\d\d:))"


def pseudonymise(
    docs: DataFrame, key: Column | str, day_first: bool = False
) -> DataFrame:
    """Pseudonymise email local parts, IBANs, card and phone numbers, US SSNs, IP addresses and dates in ``text``.

    Adds ``pseudonyms`` (the ``kind`` and new ``value`` of each replacement, in order) and ``n_replaced``. Values that
    fail validation, such as sixteen digits with a wrong check digit, are left unchanged. ``day_first`` controls how
    ambiguous dates such as ``03/04/2020`` are parsed.

    A null text stays null and, like an empty text, has no replacements. Long texts are not truncated. A value that
    matches two formats uses the first. Duplicate rows get identical results, empty input gives empty output, and
    existing columns with the same names as the added ones are overwritten. A null key fails the job at the first
    value to be replaced.

    A key passed as a string is visible in query plans. To keep it out of logs, pass a column that reads it.
    """
    return add_columns(
        docs,
        _rewrite_pii(
            F.col("text"), F.lit(key), _build_pii_formats(day_first), inverse=False
        ),
    )


def depseudonymise(
    docs: DataFrame, key: Column | str, day_first: bool = False
) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key. Restored dates may gain leading zeros."""
    return docs.withColumn(
        "text",
        _rewrite_pii(
            F.col("text"), F.lit(key), _build_pii_formats(day_first), inverse=True
        )["text"],
    )


def _rewrite_email(value: Column, permute: Permute) -> Column:
    """Permute the local part (before the ``@``), preserving the domain, case and punctuation."""

    def encode_char(char: Column) -> Column:
        lowercase = F.translate(char, "".join(_ALPHABETS).upper(), "".join(_ALPHABETS))
        char_alphabet = F.coalesce(
            *(
                F.when(F.lit(alphabet).contains(lowercase), alphabet)
                for alphabet in _ALPHABETS
            ),
            lowercase,
        )
        rank = F.position(lowercase, char_alphabet) - 1
        return F.struct(
            char_alphabet.alias("alphabet"),
            rank.alias("rank"),
            (lowercase != char).alias("is_capital"),
        )

    def decode_char(encoded: Column, rank: Column) -> Column:
        char = encoded["alphabet"].substr(rank + 1, F.lit(1))
        return F.when(encoded["is_capital"], F.upper(char)).otherwise(char)

    def rewrite(local_part: Column) -> Column:
        ranks = permute(
            local_part["rank"],
            F.transform(local_part["alphabet"], lambda alphabet: F.length(alphabet)),
        )
        return F.concat_ws(
            "@",
            F.array_join(F.zip_with(local_part, ranks, decode_char), ""),
            F.substring_index(value, "@", -1),
        )

    return let(
        F.transform(F.split(F.substring_index(value, "@", 1), ""), encode_char), rewrite
    )


def _rewrite_iban(value: Column, permute: Permute) -> Column:
    """Permute the account digits and recompute the two check digits, preserving letters."""

    def mod97(iban: Column) -> Column:
        rearranged = F.regexp_extract_all(
            F.concat(F.substr(iban, F.lit(5)), iban.substr(1, 4)), F.lit(r"\w"), 0
        )
        numbers = F.transform(rearranged, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def set_check_digits(iban: Column) -> Column:
        return F.overlay(
            iban,
            F.format_string("%02d", 98 - mod97(F.overlay(iban, F.lit("00"), 3))),
            3,
        )

    account = F.substr(value, F.lit(5))
    permuted = F.concat(
        value.substr(1, 4),
        _replace_digits(account, _permute_digits(_extract_digits(account), permute)),
    )
    return F.when(set_check_digits(value) == value, let(permuted, set_check_digits))


def _rewrite_card_number(value: Column, permute: Permute) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        doubled = F.array(*(F.lit(sum(divmod(2 * digit, 10))) for digit in range(10)))
        terms = F.transform(
            F.reverse(payload),
            lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
        )
        return F.concat(
            payload,
            F.array(
                F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), 10)
            ),
        )

    def rewrite(digits: Column) -> Column:
        is_valid = append_check_digit(F.slice(digits, 1, F.size(digits) - 1)) == digits
        payload = F.concat(
            F.slice(digits, 1, 1),
            _permute_digits(F.slice(digits, 2, F.size(digits) - 2), permute),
        )
        return F.when(
            is_valid, _replace_digits(value, let(payload, append_check_digit))
        )

    return let(_extract_digits(value), rewrite)


def _rewrite_phone_number(value: Column, permute: Permute) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without its country code.

    The first digit of the country code is always preserved.
    """

    def rewrite(digits: Column) -> Column:
        prefix_length = F.greatest(
            F.size(digits) - 10, value.startswith("+").cast("int")
        )
        permuted = _permute_digits(
            F.slice(digits, prefix_length + 1, F.size(digits)), permute
        )
        return F.when(
            F.size(digits).between(8, 15),
            _replace_digits(
                value, F.concat(F.slice(digits, 1, prefix_length), permuted)
            ),
        )

    return let(_extract_digits(value), rewrite)


def _rewrite_ssn(value: Column, permute: Permute) -> Column:
    """Map a valid SSN to another valid SSN: no part is zero, and the area number is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    ranks = permute(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(ranks, format_ssn),
    )


def _rewrite_ip_address(value: Column, permute: Permute) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    is_valid = (F.array_max(octets) < 256) & (F.concat_ws(".", octets) == value)
    return F.when(is_valid, F.concat_ws(".", permute(octets, F.lit([256] * 4))))


def _rewrite_date(value: Column, permute: Permute, layouts: Sequence[str]) -> Column:
    """Map a valid date from 1900 to 2099 to another in that range. The mapping is independent of the date format."""
    high_radix, low_radix = _DAY_RADICES

    def try_parse(date_format: str) -> Column:
        day = F.try_to_date(value, date_format)
        return F.when(
            F.date_format(day, date_format) == value,
            F.struct(day.alias("day"), F.lit(date_format).alias("layout")),
        )

    def rewrite(parsed: Column) -> Column:
        day_offset = F.datediff(parsed["day"], F.lit(_FIRST_DAY))
        ranks = permute(
            F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        day = F.date_add(
            F.lit(_FIRST_DAY), let(ranks, lambda parts: parts[0] * low_radix + parts[1])
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            F.call_function("date_format", day, parsed["layout"]),
        )

    return let(F.coalesce(*map(try_parse, layouts)), rewrite)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _replace_digits(template: Column, digits: Column) -> Column:
    """Replace the digits in ``template`` with ``digits``, in order."""
    return _interleave(F.split(template, r"\d"), digits.cast("array<string>"))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


class PiiFormat(NamedTuple):
    """A PII type. ``rewrite`` returns the pseudonym for a match of ``pattern``, or null if it fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def _build_pii_formats(day_first: bool) -> tuple[PiiFormat, ...]:
    date_pattern = rf"\d{{4}}[/-]\d\d[/-]\d\d|(?:\d\d?[./-]\d\d?[./-]|\d\d? {_MONTH_PATTERN} |{_MONTH_PATTERN} \d\d?, )\d{{4}}"
    return (
        PiiFormat(
            "email",
            r"(?<![.%+-])[\p{L}\d_.%+-]++@(?:[A-Za-z\d-]++\.){1,8}[A-Za-z]{2,}+",
            _rewrite_email,
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
            _rewrite_iban,
        ),
        PiiFormat(
            "card",
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
            _rewrite_card_number,
        ),
        PiiFormat(
            "phone",
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            _rewrite_phone_number,
        ),
        PiiFormat("phone", r"\+[1-9](?:[ -]?\d){7,14}", _rewrite_phone_number),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
        PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ip_address),
        PiiFormat(
            "date",
            date_pattern,
            partial(
                _rewrite_date,
                layouts=_DATE_FORMATS + (_DAY_FIRST if day_first else _MONTH_FIRST),
            ),
        ),
    )


def _rewrite_pii(
    text: Column, key: Column, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    candidate_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    key_digest = F.coalesce(
        F.sha2(key, 256), F.raise_error("The pseudonym key is null.")
    )

    def rewrite_candidate(value: Column) -> Column:
        def try_format(fallback: Column, fmt: PiiFormat) -> Column:
            permute = partial(
                feistel.permute,
                key=F.concat(key_digest, F.lit(fmt.kind)),
                inverse=inverse,
            )
            result = F.struct(
                F.lit(fmt.kind).alias("kind"),
                fmt.rewrite(value, permute).alias("value"),
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), result).otherwise(
                fallback
            )

        return reduce(try_format, reversed(formats), F.lit(None)).withField(
            "original", value
        )

    def build_result(matches: Column) -> Column:
        replacements = F.transform(
            matches, lambda match: F.coalesce(match["value"], match["original"])
        )
        valid_matches = F.filter(matches, lambda match: match["value"].isNotNull())
        return F.struct(
            F.when(
                F.size(valid_matches) > 0,
                _interleave(F.split(text, candidate_pattern), replacements),
            )
            .otherwise(text)
            .alias("text"),
            F.transform(
                valid_matches, lambda match: match.dropFields("original")
            ).alias("pseudonyms"),
            F.size(valid_matches).cast("bigint").alias("n_replaced"),
        )

    candidates = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(candidate_pattern), 0)
    ).otherwise(F.array())
    return let(F.transform(candidates, rewrite_candidate), build_result)

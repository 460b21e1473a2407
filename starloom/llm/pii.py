"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, ranked among all values of its format, and replaced by its successor in a
keyed cyclic permutation. The mapping is consistent across documents without a lookup table or
shuffle, is collision-free, and can be reversed by anyone with the key. Pseudonyms pass the same
validation as the originals, so one may coincide with another person's real identifier.
"""

import ipaddress
import math
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from functools import lru_cache, partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.feistel import CyclicPermutation
from starloom.llm.tasks import make_text_udf

_RESULT_TYPE = (
    "struct<text string, spans array<struct<kind string, start int, length int>>>"
)

# Maps (rank, domain size) to the adjacent rank in the cyclic permutation.
_PermuteFn = Callable[[int, int], int]

_HEX = digits + "abcdef"
# Each character of an email address is replaced by one from the same alphabet.
_EMAIL_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_FIRST_DAY = date(1900, 1, 1)
_DAYS = (date(2100, 1, 1) - _FIRST_DAY).days
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record each replacement in ``pii_spans``.

    Supported kinds are ``secret``, ``email``, ``iban``, ``card``, ``ssn``, ``ipv6``, ``ipv4``,
    ``date`` (numeric, 1900 to 2099) and ``phone``. Values that fail a checksum or range check are
    left unchanged. Lengths are preserved, so a span's zero-based ``start`` and its ``length``, in
    code points, apply to both the input and the output. Secrets are detected by a label, such as
    ``token =``, or by a provider prefix.

    Null text stays null and has no spans. Duplicate rows produce identical results. All columns are
    preserved, except that an existing ``pii_spans`` is overwritten. Empty input produces no rows.
    """
    rewritten = docs.withColumn(
        "text", _rewrite_text_column(docs.sparkSession, key, steps=1)
    )
    return rewritten.withColumns(
        {"pii_spans": F.col("text.spans"), "text": F.col("text.text")}
    )


def pseudonymize_text(spark: SparkSession, key: bytes) -> Column:
    """Return a column expression that rewrites ``text`` the same way as ``pseudonymize``."""
    return _rewrite_text_column(spark, key, steps=1)["text"]


def restore_text(spark: SparkSession, key: bytes) -> Column:
    """Return a column expression that restores ``text`` pseudonymized with the same key.

    A pseudonym is restored incorrectly if it happens to form a valid number together with adjacent
    space-separated digits.
    """
    return _rewrite_text_column(spark, key, steps=-1)["text"]


def _rewrite_text_column(spark: SparkSession, key: bytes, steps: int) -> Column:
    rewrite_udf = make_text_udf(
        spark, partial(_rewrite_texts, CyclicPermutation(key), steps), _RESULT_TYPE
    )
    return rewrite_udf(F.col("text").cast("string"))


def _permute_chars(value: str, alphabets: Sequence[str], permute: _PermuteFn) -> str:
    """Permute the characters found in ``alphabets`` as a single mixed-radix number."""
    chars = list(value)
    positions = [
        (i, alphabet)
        for i, c in enumerate(value)
        for alphabet in alphabets
        if c in alphabet
    ]
    permuted = _permute_digits(
        [chars[i] for i, _ in positions], [a for _, a in positions], permute
    )
    for (i, _), char in zip(positions, permuted, strict=True):
        chars[i] = char
    return "".join(chars)


def _permute_digits[T](
    values: list[T], domains: list[Sequence[T]], permute: _PermuteFn
) -> list[T]:
    rank = 0
    for value, domain in zip(values, domains, strict=True):
        rank = rank * len(domain) + domain.index(value)
    rank = permute(rank, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        rank, digit = divmod(rank, len(domain))
        permuted.append(domain[digit])
    return permuted[::-1]


def _permute_preserving_case(
    value: str, alphabets: Sequence[str], permute: _PermuteFn
) -> str:
    lowered = "".join(char.lower()[0] for char in value)
    pairs = zip(value, _permute_chars(lowered, alphabets, permute), strict=True)
    return "".join(new.upper()[0] if old.isupper() else new for old, new in pairs)


def _cycle_walk(
    value: str, step: Callable[[str], str], is_valid: Callable[[str], object]
) -> str:
    """Apply ``step`` until the result is valid. The permutation is cyclic, so this terminates."""
    if not is_valid(value):
        raise ValueError("not a valid value of its format")
    while not is_valid(value := step(value)):
        pass
    return value


def _pseudonymize_secret(value: str, permute: _PermuteFn) -> str:
    if re.fullmatch("[0-9a-fA-F]+", value) and (value.islower() or value.isupper()):
        alphabet, has_same_case = (
            (_HEX, str.islower) if value.islower() else (_HEX.upper(), str.isupper)
        )
        return _cycle_walk(
            value, lambda v: _permute_chars(v, [alphabet], permute), has_same_case
        )
    # A value with no digits is more likely a word or variable name than a secret.
    is_secret = re.compile(r"(?![0-9a-f]+$|[0-9A-F]+$).*[0-9]|[0-9]+$").match
    alphabets = [digits, ascii_lowercase, ascii_uppercase]
    return _cycle_walk(
        value, lambda v: _permute_chars(v, alphabets, permute), is_secret
    )


def _pseudonymize_email(value: str, permute: _PermuteFn) -> str:
    prefix, dot, tld = value.rpartition(".")
    return _permute_preserving_case(prefix, _EMAIL_ALPHABETS, permute) + dot + tld


def _pseudonymize_iban(value: str, permute: _PermuteFn) -> str:
    def compute_check_digits(account: str) -> str:
        chars = f"{account}{value[:2]}00".replace(" ", "")
        return f"{98 - int(''.join(str(int(char, 36)) for char in chars)) % 97:02d}"

    if compute_check_digits(value[4:]) != value[2:4]:
        raise ValueError("wrong check digits")
    account = _permute_chars(value[4:], [digits, ascii_uppercase], permute)
    return value[:2] + compute_check_digits(account) + account


def _pseudonymize_card(value: str, permute: _PermuteFn) -> str:
    def compute_luhn_digit(payload: str) -> str:
        reversed_digits = [int(char) for char in reversed(payload) if char.isdigit()]
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
        return str(-(doubled_sum + sum(reversed_digits[1::2])) % 10)

    if compute_luhn_digit(value[:-1]) != value[-1]:
        raise ValueError("wrong check digit")
    payload = value[0] + _permute_chars(value[1:-1], [digits], permute)
    return payload + compute_luhn_digit(payload)


def _pseudonymize_ssn(value: str, permute: _PermuteFn) -> str:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}").match
    return _cycle_walk(
        value, lambda v: _permute_chars(v, [digits], permute), is_valid_ssn
    )


def _pseudonymize_ipv6(value: str, permute: _PermuteFn) -> str:
    ipaddress.IPv6Address(value)
    if sum(map(bool, value.split(":"))) < 3:
        raise ValueError("more likely a name in a program")
    return _permute_preserving_case(value, [digits, "abcdef"], permute)


def _pseudonymize_ipv4(value: str, permute: _PermuteFn) -> str:
    octets = value.split(".")
    permuted = _permute_digits(
        list(map(int, octets)), [_OCTETS[len(octet)] for octet in octets], permute
    )
    return ".".join(map(str, permuted))


def _pseudonymize_date(value: str, permute: _PermuteFn) -> str:
    """Pseudonymize a date consistently across formats. Ambiguous slash dates are month-first."""
    separator = re.search(r"\D", value)[0]

    def infer_field_order(text: str) -> str:
        if text[:4].isdigit():
            return "Ymd"
        return "mdY" if separator == "/" and int(text[:2]) <= 12 else "dmY"

    def permute_date(text: str) -> str:
        parts = dict(
            zip(infer_field_order(value), map(int, text.split(separator)), strict=True)
        )
        day_offset = (date(parts["Y"], parts["m"], parts["d"]) - _FIRST_DAY).days
        date_format = separator.join(f"%{part}" for part in parts)
        return (_FIRST_DAY + timedelta(permute(day_offset, _DAYS))).strftime(
            date_format
        )

    return _cycle_walk(
        value,
        permute_date,
        lambda text: infer_field_order(text) == infer_field_order(value),
    )


def _pseudonymize_phone(value: str, permute: _PermuteFn) -> str:
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        raise ValueError("wrong number of digits")
    country_code = re.match(r"(\+(1|7|\d{2,3}(?=\D)|\d{2}))?", value)[0]
    return country_code + _permute_chars(value[len(country_code) :], [digits], permute)


class _PiiFormat(NamedTuple):
    """A PII format. ``replace`` takes capture group 1 and raises ``ValueError`` if it's invalid."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[str, _PermuteFn], str]


def _make_number_format(
    kind: str, pattern: str, replace: Callable[[str, _PermuteFn], str]
) -> _PiiFormat:
    """Build a format that does not match inside a longer word or number."""
    bounded_pattern = rf"(?<!\w)(?<!\d[.-])({pattern})(?!\w|[.-]\d)"
    return _PiiFormat(kind, re.compile(bounded_pattern, re.ASCII), replace)


_YEAR = r"(?:19|20)\d\d"
_DATE = rf"(?<!\w)(?<!\d[./-])({_YEAR}([/-])\d\d\2\d\d|\d\d([./-])\d\d\3{_YEAR})(?!\d)"
_SECRET = (
    r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
    r"([\w+/-]{8,512})"
)
# Documented prefixes of common cloud, code-hosting and payment keys. The prefix is preserved.
_PREFIXED_SECRET = (
    r"(?<![\w-])(?:AKIA|ASIA|gh[oprsu]_|sk-|[rs]k_live_)([A-Za-z0-9]{16}[\w+/-]{0,496})"
)
_EMAIL = r"(?<![\w.%+-])([\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"

# When matches overlap, the format listed first takes precedence.
_PII_FORMATS = (
    _PiiFormat("email", re.compile(_EMAIL), _pseudonymize_email),
    _PiiFormat("secret", re.compile(_PREFIXED_SECRET, re.ASCII), _pseudonymize_secret),
    _PiiFormat("secret", re.compile(_SECRET, re.ASCII), _pseudonymize_secret),
    _make_number_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    _make_number_format(
        "card",
        r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    _make_number_format("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _make_number_format(
        "ipv6", r"(?<!:)[\da-fA-F]{1,4}(?:::?[\da-fA-F]{1,4}){2,7}", _pseudonymize_ipv6
    ),
    _make_number_format("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    _PiiFormat("date", re.compile(_DATE, re.ASCII), _pseudonymize_date),
    _make_number_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,5}",
        _pseudonymize_phone,
    ),
)
# Every format requires a digit or "@" and none spans lines, so other lines can be skipped.
_PII_PREFILTER = re.compile(r"[0-9@]")


def _rewrite_texts(
    permutation: CyclicPermutation, steps: int, texts: list[str | None]
) -> list[tuple]:
    results = []
    for text in texts:
        parts, spans, cursor = [], [], 0
        for start, kind, pseudonym in _find_replacements(
            permutation, steps, text or ""
        ):
            parts += text[cursor:start], pseudonym
            spans.append((kind, start, len(pseudonym)))
            cursor = start + len(pseudonym)
        results.append(("".join(parts) + text[cursor:] if spans else text, spans))
    return results


def _find_replacements(
    permutation: CyclicPermutation, steps: int, text: str
) -> Iterator[tuple[int, str, str]]:
    """Yield ``(start, kind, pseudonym)`` for each PII value, ordered by position."""
    line_end = 0
    while prefilter_match := _PII_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        line, replacements = text[line_start:line_end], []
        replaced_mask = bytearray(len(line))
        for fmt in _PII_FORMATS:
            for match in _iter_candidate_matches(fmt.pattern, line):
                start, end = match.span(1)
                if not any(replaced_mask[start:end]) and (
                    pseudonym := _try_pseudonymize(permutation, steps, fmt, match[1])
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    replacements.append((line_start + start, fmt.kind, pseudonym))
        yield from sorted(replacements)


def _iter_candidate_matches(pattern: re.Pattern, line: str) -> Iterator[re.Match]:
    """Yield matches left to right, including overlaps, each followed by its shorter variants.

    A value written in space-separated groups may be adjacent to unrelated digits, such as a card
    number after a year. Only the checksum can determine its boundaries.
    """
    start = -1
    while match := pattern.search(line, start + 1):
        start = match.start()
        while match:
            yield match
            last_space = line.rfind(" ", *match.span(1))
            match = (
                pattern.match(line, start, last_space) if last_space > start else None
            )


@lru_cache(maxsize=1 << 16)
def _try_pseudonymize(
    permutation: CyclicPermutation, steps: int, fmt: _PiiFormat, value: str
) -> str | None:
    try:
        return fmt.replace(
            value, lambda rank, size: permutation.move(rank, size, fmt.kind, steps)
        )
    except ValueError:
        return None

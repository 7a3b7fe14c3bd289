"""Format-preserving pseudonyms for personal data.

Numbers and dates that pass the checks of their kind are permuted with a secret key inside
their format, so a card number turns into another valid card number.  The same value gets
the same pseudonym everywhere, which keeps documents linked without the value.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

_ROUNDS = 10
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALPHABET = {c: alphabet for alphabet in (_DIGITS, _LOWER, _UPPER) for c in alphabet}


class Permutation:
    """Keyed permutations of the integers below any size: a Feistel network over the next
    even number of bits, repeated until the result is below the size again."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def _part(self, value: int, turn: int, kind: str, bits: int) -> int:
        width = (bits + 7) // 8
        told = f"{turn}:{bits}:{kind}:".encode() + value.to_bytes(width, "big")
        return int.from_bytes(hashlib.blake2b(told, key=self._key, digest_size=min(width, 64)).digest(), "big") & ((1 << bits) - 1)

    def number(self, value: int, size: int, kind: str, back: bool = False) -> int:
        """The pseudonym of ``value`` below ``size``, or with ``back`` the value of a pseudonym."""
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> bits, value & ((1 << bits) - 1)
            for turn in reversed(range(_ROUNDS)) if back else range(_ROUNDS):
                if back:
                    left, right = right ^ self._part(left, turn, kind, bits), left
                else:
                    left, right = right, left ^ self._part(right, turn, kind, bits)
            value = left << bits | right
            if value < size:
                return value

    def text(self, value: str, kind: str, back: bool = False) -> str:
        """``value`` with its ASCII letters and digits permuted; each stays a letter of its
        case or a digit, and everything else stays where it is."""
        number, size = 0, 1
        for c in value:
            if alphabet := _ALPHABET.get(c):
                number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
        number = self.number(number, size, kind, back) if size > 1 else 0
        out = []
        for c in reversed(value):
            if alphabet := _ALPHABET.get(c):
                number, k = divmod(number, len(alphabet))
                c = alphabet[k]
            out.append(c)
        return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that closes a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(found: re.Match, p: Permutation, back: bool) -> str | None:
    digits = re.sub(r"\D", "", found[0])
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    # the same shifted check digit keeps the verdict on longer numbers that begin with this one
    new = p.text(digits[:-1], "card", back)
    while luhn_digit(new + luhn_digit(new)) != luhn_digit(digits):
        new = p.text(new, "card", back)
    new = iter(new + luhn_digit(new))
    return re.sub(r"\d", lambda _: next(new), found[0])


def _phone(found: re.Match, p: Permutation, back: bool) -> str | None:
    return found[1] + p.text(found[2], "phone", back)


def _social(found: re.Match, p: Permutation, back: bool) -> str | None:
    area, group, serial = int(found[1]), int(found[2]), int(found[3])
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    # areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(p.number(number, 898 * 99 * 9999, "social", back), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _account(found: re.Match, p: Permutation, back: bool) -> str | None:
    def remainder(country, check, rest):
        return int("".join(str(int(c, 36)) for c in rest + country + check)) % 97

    country, check, rest = found[1], found[2], found[3].replace(" ", "")
    if not 11 <= len(rest) <= 30 or remainder(country, check, rest) != 1:
        return None
    new = p.text(rest, "account", back)
    spread = iter(new)
    return country + f"{98 - remainder(country, '00', new):02}" + re.sub(r"[A-Z0-9]", lambda _: next(spread), found[3])


def _address(found: re.Match, p: Permutation, back: bool) -> str | None:
    try:
        number = int(ipaddress.IPv4Address(found[0]))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(p.number(number, 1 << 32, "address", back)))


def _mail(found: re.Match, p: Permutation, back: bool) -> str | None:
    return p.text(found[1], "mail", back) + found[2]


def _date(found: re.Match, p: Permutation, back: bool) -> str | None:
    order = "%Y{0}%m{0}%d" if found[1] else "%d{0}%m{0}%Y"
    form = order.format(found[2] or found[4])
    try:
        day = dt.datetime.strptime(found[0], form).date().toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    day = p.number(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date", back) + _FIRST_DAY
    return dt.date.fromordinal(day).strftime(form)


#: What each kind looks like before its checks, in the order in which they are tried.
_KINDS = (
    ("mail", r"([A-Za-z0-9._%+-]+)(@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})", _mail),
    ("account", r"(?<![A-Za-z0-9])([A-Z]{2})(\d{2})((?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])", _account),
    ("date", r"(?<![\d.-])(?:(\d{4})([-/.])\d{2}\2\d{2}|(\d{2})([-/.])\d{2}\4\d{4})(?![\d-]|\.\d)", _date),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    ("social", r"(?<![\d-])(\d{3})-(\d{2})-(\d{4})(?![\d-])", _social),
    ("phone", r"(?<![\w+])(\+\d{1,3} ?)(\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{3,4})(?![\d-])", _phone),
    ("card", r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])", _card),
)
_EXPRESSIONS = tuple((kind, re.compile(pattern, re.ASCII), change) for kind, pattern, change in _KINDS)


#: How numbers are grouped that other digits or words may surround.
_GROUPED = re.compile(r"(?:[A-Z0-9]{4,}[ -])*[A-Z0-9]+")


def _values(text: str, pattern: re.Pattern, change, permutation: Permutation, back: bool, free):
    """``(start, end, pseudonym)`` for the values of one kind at places that are ``free``.

    Where the longest match fails its checks, its beginnings up to a space or hyphen are tried,
    then matches that start later in it: a card number may have a date or code beside it.
    """
    at = failed = 0
    refused: list[tuple[int, int]] = []
    while found := pattern.search(text, at):
        start, at = found.start(), found.start() + 1
        ends = [found.end(), *(k for k in range(found.end() - 1, start, -1) if text[k] in " -")]
        for end in ends:
            piece = pattern.fullmatch(text, start, end)
            if not piece or not free(start, end) or ((end < ends[0] or start < failed) and not _GROUPED.fullmatch(piece[0])):
                continue
            new = change(piece, permutation, back)
            if new is None:
                refused.append((start, end))
                continue

            def misread(new):
                # what was refused must be refused again when the pseudonym is read back
                for a, b in refused:
                    if b > start:
                        other = pattern.fullmatch((text[a:start] + new + text[end:b])[: b - a])
                        if other and change(other, permutation, back) is not None:
                            return True
                return False

            while misread(new):
                new = change(pattern.fullmatch(new), permutation, back)
            yield start, end, new
            at = end
            break
        else:
            failed = max(failed, found.end())


def replace_personal_data(text: str, permutation: Permutation, back: bool = False) -> tuple[str, int]:
    """The text with a pseudonym for every value, and their number."""
    spans: list[tuple[int, int, str]] = []
    for _, pattern, change in _EXPRESSIONS:
        spans += list(_values(text, pattern, change, permutation, back, lambda start, end: all(end <= a or start >= b for a, b, _ in spans)))
    out, at = [], 0
    for start, end, new in sorted(spans):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), len(spans)


#: What every text with a value has: an @, an IP address, the start of an account or five digits close together.
_LIKELY = r"@|[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]|[A-Z]{2}[0-9]{2} ?[A-Z0-9]|(?:[0-9][^0-9]{0,3}){5}"


def _replace(key: bytes, back: bool):
    def run(batches):
        permutation = Permutation(key)
        for batch in batches:
            column = batch.column("text")
            likely = pa.compute.match_substring_regex(column, _LIKELY).fill_null(False).to_numpy(zero_copy_only=False)
            texts, counts = column.to_pylist(), np.zeros(len(column), np.int64)
            for k in np.flatnonzero(likely).tolist():
                texts[k], counts[k] = replace_personal_data(texts[k], permutation, back)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "n_replaced": counts})

    return run


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``(doc_id, text, n_replaced)`` for every row of ``docs`` (``doc_id``, ``text``).

    Replaced are e-mail addresses, bank accounts, dates, IP addresses, social security numbers,
    phone numbers with a country code, and card numbers.  Whatever fails the checks of its
    kind, such as a number with a wrong check digit, stays.  Null stays null.  Holders of the
    key can restore the texts with ``back``.
    """
    return docs.select("doc_id", "text").mapInArrow(_replace(key, back), "doc_id long, text string, n_replaced long")

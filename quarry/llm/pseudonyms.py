"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value that passes its format's checks is read as a number below the size of that format, permuted by a
keyed Feistel network, and written the same way: a card number stays a valid card number with its
spacing, a date a date.  The permutation has no collisions and depends on the key alone, so equal values
stay equal in all documents and different ones different, and nobody without the key can undo it.

Only the bare letters and digits of a value are permuted.  Spaces, brackets, dashes and case are put back
afterwards, so one number or address gets one pseudonym however it is written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import pieces

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049
KINDS = ["email", "iban", "card", "phone", "national_id", "ip", "date"]
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?<![\w.+-])(?:
        (?P<iban>[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?!\w)
      | (?P<date>(?:19|20)[0-9]{2}([-/.])[0-9]{2}\4[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\5(?:19|20)[0-9]{2})(?![\w-])
      | (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])
      | (?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])
      | (?P<card>[0-9]{4}(?:([\x20-])[0-9]{4}\9[0-9]{4}\9[0-9]{1,7}|[0-9]{9,15}))(?![\w-])
      | (?P<phone>(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)[\x20.-]?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-]?[0-9]{3,4}|\+[0-9]{8,15})(?![\w-])
    )""", re.X | re.A)
# Calling codes of two digits.  1 and 7 have one digit, all others three.
CALLING_CODES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                          "81 82 84 86 90 91 92 93 94 95 98".split())
# Without one of these no format can match.
HINT = re.compile(r"@|[0-9][0-9 ().+/-]{5}|[0-9]\.[0-9]|[A-Z]{2}[0-9]{2}")


def permute(value: int, size: int, key: bytes, kind: str, allowed: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the allowed numbers below ``size``.

    The Feistel network permutes a power of four that holds them all; results outside are sent through
    again until one is allowed, which keeps the mapping one to one.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    keyed = blake2b(f"{kind}:{size}".encode(), key=key[:64])
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = keyed.copy()
            mixed.update(bytes([turn]) + right.to_bytes(width, "big"))
            left, right = right, left ^ int.from_bytes((mixed.digest() * (width // 64 + 1))[:width], "big") & mask
        value = left << half | right
        if value < size and allowed(value):
            return value


def permute_characters(text: str, key: bytes, kind: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
    """Permute letters and digits among texts of the same shape; other characters stay."""
    places = [next((a for a in (digits, ascii_lowercase, ascii_uppercase) if c in a), None) for c in text]
    shape = "".join("." if a is None else a[0] for a in places)

    def number(t: str) -> int:
        n = 0
        for c, a in zip(t, places):
            n = n * len(a) + a.index(c) if a else n
        return n

    def written(n: int) -> str:
        out = list(text)
        for i in range(len(text) - 1, -1, -1):
            if places[i]:
                n, digit = divmod(n, len(places[i]))
                out[i] = places[i][digit]
        return "".join(out)

    size = 1
    for a in places:
        size *= len(a) if a else 1
    return written(permute(number(text), size, key, f"{kind} {shape}", lambda n: allowed(written(n)))) if size > 1 else text


def bare(text: str) -> str:
    """The ASCII letters and digits of a value alone."""
    return "".join(c for c in text if c.isascii() and c.isalnum())


def written_like(text: str, value: str) -> str:
    """The bare ``value`` with the marks and the case of ``text``."""
    left = iter(value)
    return "".join((next(left).upper() if c in ascii_uppercase else next(left)) if c.isascii() and c.isalnum() else c for c in text)


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right; other characters are skipped."""
    found = [int(c) for c in reversed(number) if c in digits]
    return (sum(found[::2]) + sum(d * 2 - 9 * (d > 4) for d in found[1::2])) % 10 == 0


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = bare(text)
    if _iban_rest(plain) != 1:
        return None
    inner = permute_characters(plain[4:], key, f"iban {plain[:2]}")
    return written_like(text, f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + inner):02d}{inner}")


def _card(text: str, key: bytes) -> str:
    # Account numbers without a check digit are permuted among themselves.
    valid = luhn(text)
    return written_like(text, permute_characters(bare(text), key, f"card {valid}", lambda t: luhn(t) == valid))


def _phone(text: str, key: bytes) -> str | None:
    number = bare(text)
    if not 7 <= len(number) <= 15:
        return None
    # The calling code stays, and a number gets the same pseudonym with and without it.
    kept = 0 if text[0] != "+" else 1 if number[0] in "17" else 2 if number[:2] in CALLING_CODES else 3
    return written_like(text, number[:kept] + permute_characters(number[kept:], key, "phone"))


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    year_first = text[4] in "-/."
    a, b, c = (int(p) for p in re.split("[-/.]", text))
    # A date with the year last is read day first; if it only makes sense month first, it is read and written so.
    orders = [(a, b, c, "{y:04d}{s}{m:02d}{s}{d:02d}")] if year_first else [
        (c, b, a, "{d:02d}{s}{m:02d}{s}{y:04d}"), (c, a, b, "{m:02d}{s}{d:02d}{s}{y:04d}")]
    for y, m, d, form in orders:
        try:
            day = (date(y, m, d) - FIRST_DAY).days
        except ValueError:
            continue
        new = FIRST_DAY + timedelta(permute(day, DAYS, key, "date"))
        return form.format(y=new.year, m=new.month, d=new.day, s=text[4] if year_first else text[2])
    return None


def _email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    new = permute_characters(name.lower(), key, f"email {host.lower()}")
    return f"{written_like(name, bare(new))}@{host}"


WRITERS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "iban": _iban, "card": _card, "phone": _phone, "ip": _ip, "date": _date,
    "national_id": lambda text, key: permute_characters(text, key, "national_id")}


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with its personal values replaced, and how many of each kind there were."""
    found: dict[str, int] = {}
    if not HINT.search(text):
        return text, found

    def replace(match: re.Match) -> str:
        kind = next(k for k in KINDS if match[k])
        new = WRITERS[kind](match[0], key)
        if new is None:
            return match[0]
        found[kind] = found.get(kind, 0) + 1
        return new

    return PATTERN.sub(replace, text), found


def pseudonymise_texts(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its personal values replaced.

    Returns ``doc_id, text`` and the number of values replaced, ``n_email`` to ``n_date``.  A null text
    stays null, an empty one empty; repeated rows get the same text, and an empty table gives an empty one.
    The key should be 16 to 64 secret bytes; use the same one to link corpora.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            done = [(None, {}) if t is None else pseudonymise(t, key) for t in piece.column(1).to_pylist()]
            counts = [pa.array([found.get(k, 0) for _, found in done], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array([t for t, _ in done], pa.string()), *counts],
                                             ["doc_id", "text", *(f"n_{k}" for k in KINDS)])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in KINDS))

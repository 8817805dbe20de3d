"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything is a column expression. The possessive quantifiers (``++``) and look-behinds in
the patterns keep the time linear on long runs of letters or digits; they do not change what
is matched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.columns import bound

CONTEXT_CHARS = 48
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """True if the digits of ``match`` pass the Luhn check."""
    doubled = lambda c, i: F.when(i % 2 == 1, 2 * c - F.when(c > 4, 9).otherwise(0)).otherwise(c)
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(match: Column) -> Column:
    """True if an account number's remainder by 97 is 1 once its first four characters stand last."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    add = lambda a, c: F.when(c.between("0", "9"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(moved, F.lit(0), add) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``trigger`` is a cheap pattern without which a text can't hold a match, ``score`` the
    confidence in a match that passes ``valid``; a word of ``context`` before or after it
    adds 0.3. Matches below ``LEAST_SCORE`` are dropped.
    """

    name: str
    trigger: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", "@", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write|kontakt|correo"),
    Kind("ip", "[0-9][.][0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{PART}(?:\.{PART}){{3}}$"), 0.6, "ip|address|host|server|from"),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: _digit_count(13, 19)(m) & luhn(m), 0.7, "card|credit|visa|pay|karte|carte|tarjeta"),
    Kind("phone", "[+][0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         _digit_count(9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
         mod97, 0.8, "iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|0000$"), 0.3, "ssn|social security"),
)


def _scanned(text: Column, kind: Kind) -> Column:
    """The text in pieces: structs of the ``gap`` before a match and the ``match``, null in the last."""
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    return F.when(text.rlike(kind.trigger), pieces)


def _score(kind: Kind, text: Column, start: Column, end: Column) -> Column:
    before = F.substr(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
    near = F.concat_ws(" ", before, F.substr(text, end + 1, F.lit(CONTEXT_CHARS)))
    return F.lit(kind.score) + F.when(F.lower(near).rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)


def find_personal_data(text: Column) -> Column:
    """All findings of a text, in the order of ``KINDS`` and then of position.

    An array of structs of ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``score``. Matches of one kind never overlap; null and empty texts have none.
    """

    def of(kind: Kind) -> Column:
        def step(state: Column, piece: Column) -> Column:
            start = state.at + F.length(piece.gap)
            end = start + F.coalesce(F.length(piece.match), F.lit(0))
            score = _score(kind, text, start, end)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            good = F.when(piece.match.isNotNull(), kind.valid(piece.match)).otherwise(False)
            return F.struct(end.alias("at"), F.when(good, F.array_append(state.found, span)).otherwise(state.found).alias("found"))

        none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
        found = F.aggregate(_scanned(text, kind), F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s.found)
        return F.filter(F.coalesce(found, none), lambda s: s.score >= LEAST_SCORE)

    return F.concat(*map(of, KINDS))


def _merged(spans: Column) -> Column:
    """Spans by position; those that overlap become one, of the longest one's kind."""

    def step(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longest = F.when(span.width > last.width, span).otherwise(last)
        both = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"), longest.width.alias("width"), longest.kind.alias("kind"))
        return F.when(span.start < last.end, F.array_append(F.slice(done, 1, F.size(done) - 1), both)).otherwise(F.array_append(done, span))

    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), (s.end - s.start).alias("width"), s.kind.alias("kind"))))
    return F.aggregate(placed, F.array().cast("array<struct<start:int,end:int,width:int,kind:string>>"), step)


def redact_personal_data(text: Column) -> Column:
    """The text with each finding replaced by its kind, such as ``[EMAIL]``; null stays null.

    Findings that overlap are replaced together, by the kind of the longest.
    """

    def without(spans: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(spans, i - 1).end).otherwise(0)
            return F.concat(F.substr(text, done + 1, span.start - done), F.lit("["), F.upper(span.kind), F.lit("]"))

        rest = F.substr(text, F.get(spans, F.size(spans) - 1).end + 1)
        return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), rest))

    return bound(_merged(find_personal_data(text)), without)

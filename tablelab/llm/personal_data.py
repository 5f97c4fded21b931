"""Finding personal data: patterns propose, checksums confirm, nearby words weigh.

All of it is Spark SQL: regular expressions and functions over arrays. The
patterns never go back over text they have taken, so a long run of digits or
letters costs no more than other text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass Luhn's check: from the right, every second digit is doubled."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters moved to its end."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    letters = F.split(moved, "")

    def add(rest: Column, c: Column) -> Column:
        value = F.ascii(c) - F.when(c.between("0", "9"), 48).otherwise(55)
        return F.when(c == "", rest).otherwise((rest * F.when(value > 9, 100).otherwise(10) + value) % 97)

    return F.aggregate(letters, F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint``: text that every match holds, looked for first. ``context``: words
    which, shortly before a match, make it likelier.
    """

    name: str
    pattern: str
    confirm: object
    score: float
    context: str
    hint: str = ""


#: A match starts where letters of its kind start, or where the match before it ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
#: The whole chain of digits with single spaces or hyphens between them, if it has 14 to 19 digits.
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){13,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

BASE_KINDS = (
    Kind("email", _EMAIL, lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel", "@"),
    Kind("ip", _IP, lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"), 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", _CARD, passes_luhn, 0.8, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", _PHONE, lambda m: F.char_length(_digits(m)).between(10, 15), 0.7, "phone|tel|call|mobile|fax", "+"),
)
IBAN = Kind("iban", _IBAN, passes_mod97, 0.9, "iban|account|bank|konto|cuenta|compte")


def _spans(text: Column, kind: Kind) -> Column:
    """Array of confirmed matches: kind, start, end (code points, end exclusive) and score."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    none = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,text:string,before:string>>))")

    def take(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        before = F.lower(F.right(pair["gap"], F.lit(40)))
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    found = F.filter(F.aggregate(pairs, none, take)["found"], lambda s: kind.confirm(s["text"]))
    scored = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(kind.name).alias("kind"),
        F.when(s["before"].rlike(kind.context), (1 + kind.score) / 2).otherwise(kind.score).alias("score"),
    ))
    possible = text.contains(kind.hint) if kind.hint else F.lit(True)
    return F.when(possible & text.rlike(kind.pattern), scored).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int,kind:string,score:double>>)")
    )


def find_personal_data(text: Column, kinds: tuple[Kind, ...] = (*BASE_KINDS, IBAN)) -> Column:
    """All confirmed spans of ``text`` by start, then in the order of ``kinds``.

    Spans of one kind never overlap; those of different kinds may. ``score``
    rises halfway to 1 if a word of the kind's context stands within 40
    characters before the span. Null and empty texts have no spans.
    """
    whole = F.coalesce(text, F.lit(""))
    order = F.array(*[F.lit(k.name) for k in kinds])
    spans = F.flatten(F.array(*[_spans(whole, k) for k in kinds]))

    def compare(a: Column, b: Column) -> Column:
        kind = F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(kind).cast("int")

    return F.array_sort(spans, compare)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each confirmed span of ``text`` replaced by its kind in angle brackets.

    Where spans overlap, the one that starts first is replaced and the others
    are part of it.
    """
    whole = F.col(text)

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(whole, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("text")
        )
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))).otherwise(new)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(
        find_personal_data(whole), start, replace,
        lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.char_length(whole))),
    )
    return docs.withColumn(text, masked)

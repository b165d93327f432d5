"""Finds personal data: patterns propose, checksums confirm, nearby words adjust the score.

Everything is built-in SQL functions on columns, and time grows with the
length of a text, also where it is one long run of digits or letters: a
pattern starts only where the last match ended or where a run begins, and its
repetitions don't backtrack.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import bind, read_table

#: Characters on either side of a match in which words count as its context.
NEAR = 40
#: What a match scores more with a word of its kind nearby.
CONTEXT = 0.4
#: Matches with a lower score are not reported.
LEAST_SCORE = 0.5

FOUND = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_digits(least: int, most: int):
    return lambda value: F.length(digits(value)).between(least, most)


def small_parts(value: Column) -> Column:
    """Four parts of at most 255 each, with any zeros in front."""
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9])?(?:\.|$)){4}$")


def mod_97(value: Column) -> Column:
    """Whether an account number's check digits are right: moved to the end and read as a number, it leaves 1."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    order = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
    number = F.aggregate(order, F.lit(0), lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)
    return F.length(bare).between(15, 34) & (number == 1)


#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str  # a text without this pattern has no match; cheap to look for
    pattern: str
    valid: object  # from the matched text to a condition, or None
    score: float
    words: str
    #: Characters that a match uses up, if others may begin within it; its text is then the pattern's first group.
    used: int | None = None


#: Kinds that are always reported when they match and pass their check.
BASE = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9, "mail|contact"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", small_parts, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", lambda v: has_digits(16, 19)(v) & F.call_function("luhn_check", digits(v)), 0.8, "card|visa|credit"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", has_digits(8, 15), 0.7, "phone|tel|call|mobile|fax"),
]
#: Kinds that are reported from ``LEAST_SCORE`` on.
MORE = [
    Kind("iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=((?:{IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}", mod_97, 0.8, "iban|account|bank", used=2),
    Kind("ssn", r"-[0-9]{2}-", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", None, 0.2, "ssn|social security|taxpayer"),
    Kind("short_card", r"[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", lambda v: has_digits(13, 15)(v) & F.call_function("luhn_check", digits(v)), 0.2, "card|visa|amex|credit"),
]


def running_sums(steps: Column) -> Column:
    """Sums of an array up to each place, in a number of passes that is the logarithm of its size."""
    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(steps)))), steps, lambda sums, level: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), level)), F.lit(0))))


def find(text: Column, kind: Kind) -> Column:
    """The checked matches of one kind in a text, in order; positions count characters from 0."""

    def used(match: Column) -> Column:
        return F.char_length(match) if kind.used is None else F.when(match.isNotNull(), kind.used)

    def behind(part: Column, match: Column) -> Column:
        return F.left(part, F.lit(NEAR)) if kind.used is None else F.substring(part, F.char_length(match) - kind.used + 1, F.lit(NEAR))

    def spans(parts: Column, matches: Column) -> Column:
        # parts lie between the matches: part 0, match 0, part 1, match 1, ...
        steps = F.transform(matches, lambda m, i: F.char_length(parts[i]) + F.coalesce(used(F.get(matches, i - 1)), F.lit(0)))
        return bind(running_sums(steps), lambda starts: F.transform(matches, lambda m, i: F.struct(
            m.alias("value"), starts[i].alias("start"), (starts[i] + F.char_length(m)).alias("end"),
            F.lower(F.concat_ws(" ", F.right(parts[i], F.lit(NEAR)), behind(parts[i + 1], m))).alias("near"))))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0 if kind.used is None else 1))
    if kind.valid is None:
        some = F.size
    else:  # most proposals fail, and positions are needed for the others only
        def some(found: Column) -> Column:
            return F.exists(found, kind.valid).cast("int")
    every = bind(matches, lambda m: F.when(some(m) > 0, bind(F.split(text, kind.pattern, -1), lambda parts: spans(parts, m))))
    checked = every if kind.valid is None else F.filter(every, lambda s: kind.valid(s["value"]))
    scored = F.transform(checked, lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (F.lit(kind.score) + F.when(s["near"].rlike(rf"\b(?:{kind.words})"), CONTEXT).otherwise(0.0)).alias("score")))
    none = F.array().cast(FOUND)
    return F.coalesce(F.when(text.rlike(kind.hint), scored), none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the matches in every row's text: an array for each kind in ``BASE``, and ``more``.

    A match has its kind, its first character, the one behind its last, and
    its score.  Matches of one kind don't overlap, save account numbers that
    both pass their check; those of different kinds may.  Null and empty texts have none.  Repeated rows and null ids are kept
    as they come.  Other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    more = reduce(F.concat, (F.filter(find(text, k), lambda s: s["score"] >= LEAST_SCORE) for k in MORE))
    return docs.select(F.col(id_col).alias("doc_id"), *(find(text, k).alias(k.name) for k in BASE), more.alias("more"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of matches of each base kind, digest of them, and the list of all matches, for every document."""
    names = [k.name for k in BASE]
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(F.size(c).cast("long").alias(f"n_{c}") for c in names),
                        F.sha2(listed(F.concat(*names)), 256).alias("base_sha256"), listed(F.concat(*names, "more")).alias("spans"))

"""Pseudonyms for personal numbers, dates and addresses, of the same format.

Each value is enciphered by a keyed Feistel network over its own alphabet: digits
stay digits and separators stay in place.  The same value gets the same pseudonym in
every document, so links between documents survive, and different values
never get the same one.  Everything runs as built-in expressions within one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS, HEX, NAMES = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"

ROUNDS = 8

#: Numbers with a country code, which end by their own grouping: in one piece, after a last group of five or
#: more digits, after three or four pairs, or after two groups of three or four digits.
GAP = "[ ./()-]{1,2}"
ABROAD = "|".join(
    [
        r"\+\d{8,15}",
        rf"\+\d{{1,3}}(?:{GAP}\d{{1,4}}){{0,3}}{GAP}\d{{5,10}}(?:-\d{{1,4}})?",
        rf"\+\d{{1,3}}(?:{GAP}\d{{1,3}})?(?:{GAP}\d\d){{3,4}}",
        rf"\+\d{{1,3}}(?:{GAP}\d{{1,4}}){{0,2}}?{GAP}\d{{3,4}}{GAP}\d{{3,4}}(?!{GAP}\d{{3,4}}(?!\d))",
    ]
)

#: What is looked for, as Java patterns.  A number is only taken where no digit or letter touches it.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,}",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-])",
    "phone": r"(?<![\w(+.-])(?:(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|" + ABROAD + r")(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "secret": r"(?<![\w])(?=[0-9a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,}(?![\w])",
}

#: Dates move within blocks of this many years, from this year on.  Each block has 21 * 487 days.
BLOCK_YEARS, FIRST_YEAR, LAST_YEAR, DAY_SIDES = 28, 1905, 2072, (21, 487)


def _number(key: str, turn: Column, other: Column, digits: int) -> Column:
    """A keyed number from the other half, of ``digits`` hexadecimal digits."""
    mixed = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)
    return F.conv(F.substring(mixed, 1, digits), 16, 10).cast("long")


def _moved(half: Column, other: Column, turn: Column, key: str, alphabet: str) -> Column:
    """``half`` with each character moved along the alphabet by a keyed amount from the other half."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other), 256)

    def move(c: Column, at: Column) -> Column:
        by = F.conv(stream.substr(F.pmod(at * 3, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
        place = F.pmod(F.instr(F.lit(alphabet), c) - 1 + by, F.lit(len(alphabet)))
        return F.lit(alphabet).substr(place + 1, F.lit(1))

    return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), move), "")


def encipher(value: Column, key: str, alphabet: str) -> Column:
    """A keyed permutation of the strings of each length over ``alphabet``."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), half).alias("l"), value.substr(half + 1, F.length(value)).alias("r"))

    def turn(both: Column, k: Column) -> Column:
        left = F.struct(_moved(both["l"], both["r"], k, key, alphabet).alias("l"), both["r"].alias("r"))
        right = F.struct(both["l"].alias("l"), _moved(both["r"], both["l"], k, key, alphabet).alias("r"))
        return F.when(k % 2 == 0, left).otherwise(right)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda both: F.concat(both["l"], both["r"]))


def _refill(form: Column, value: Column, kind: str) -> Column:
    """``form`` with its characters of ``kind`` replaced by those of ``value``, in order."""

    def fill(c: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(form.substr(F.lit(1), at + 1), f"[^{kind}]", ""))
        return F.when(c.rlike(f"[{kind}]"), value.substr(place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(form, ""), fill), "")


def _luhn(payload: Column) -> Column:
    """The check digit that belongs to the digits before it."""

    def add(total: Column, c: Column) -> Column:
        digit = c.cast("int") * (1 + F.pmod(total["n"] + 1, F.lit(2)))
        return F.struct((total["n"] + 1).alias("n"), (total["s"] + digit - F.when(digit > 9, 9).otherwise(0)).alias("s"))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("s"))
    digits = F.filter(F.split(F.reverse(payload), ""), lambda c: c != "")
    return F.aggregate(digits, start, add, lambda t: F.pmod(F.lit(10) - F.pmod(t["s"], F.lit(10)), F.lit(10)).cast("string"))


def _card(found: Column, key: str) -> Column:
    """All digits but the last are enciphered; a valid check digit stays valid, a wrong one stays as wrong."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    payload = digits.substr(F.lit(1), F.length(digits) - 1)
    off = digits.substr(F.length(digits), F.lit(1)).cast("int") - _luhn(payload).cast("int")
    secret = encipher(payload, f"{key}|card", DIGITS)
    return F.transform(
        F.array(F.struct(secret.alias("p"), off.alias("o"))),
        lambda x: _refill(found, F.concat(x["p"], F.pmod(_luhn(x["p"]).cast("int") + x["o"], F.lit(10)).cast("string")), "0-9"),
    )[0]


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: F.lpad(F.lower(F.hex(o.cast("long"))), 2, "0"))
    secret = encipher(F.array_join(octets, ""), f"{key}|ip", HEX)

    def back(s: Column) -> Column:
        starts = F.sequence(F.lit(1), F.lit(7), F.lit(2))
        return F.array_join(F.transform(starts, lambda at: F.conv(s.substr(at, F.lit(2)), 16, 10)), ".")

    real = F.forall(F.split(found, r"\."), lambda o: o.cast("int") < 256)
    return F.when(real, F.transform(F.array(secret), back)[0]).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Another real day of the same block of years.  What isn't a date stays, and so do years outside the blocks."""
    form = (
        F.when(found.rlike("^....-"), "yyyy-MM-dd")
        .when(found.substr(4, 2).cast("int") > 12, F.concat(F.lit("MM"), found.substr(3, 1), F.lit("dd"), found.substr(3, 1), F.lit("yyyy")))
        .otherwise(F.concat(F.lit("dd"), found.substr(3, 1), F.lit("MM"), found.substr(3, 1), F.lit("yyyy")))
    )
    day = F.try_to_timestamp(found, form).cast("date")
    block = F.lit(FIRST_YEAR) + F.floor((F.year(day) - FIRST_YEAR) / BLOCK_YEARS).cast("int") * BLOCK_YEARS
    first = F.make_date(block, F.lit(1), F.lit(1))
    at = F.datediff(day, first)
    low, high = DAY_SIDES

    def turn(both: Column, k: Column) -> Column:
        a = F.pmod(both["a"] + _number(f"{key}|date", k, both["b"], 12), F.lit(low)).cast("int")
        b = F.pmod(both["b"] + _number(f"{key}|date", k, both["a"], 12), F.lit(high)).cast("int")
        return F.struct(
            F.when(k % 2 == 0, a).otherwise(both["a"]).alias("a"), F.when(k % 2 == 1, b).otherwise(both["b"]).alias("b")
        )

    start = F.struct(F.floor(at / high).cast("int").alias("a"), F.pmod(at, F.lit(high)).cast("int").alias("b"))
    moved = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda x: x["a"] * high + x["b"])
    return F.when(F.year(day).between(FIRST_YEAR, LAST_YEAR), F.call_function("date_format", F.date_add(first, moved), form)).otherwise(found)


def _email(found: Column, key: str) -> Column:
    """Letters and digits before the @ are enciphered in lower case; the domain stays."""
    name = F.lower(F.substring_index(found, "@", 1))
    secret = encipher(F.regexp_replace(name, "[^a-z0-9]", ""), f"{key}|email", NAMES)
    filled = F.transform(F.array(secret), lambda s: _refill(name, s, "a-z0-9"))[0]
    return F.concat(filled, F.lit("@"), F.substring_index(found, "@", -1))


def _phone(found: Column, key: str) -> Column:
    """The last seven digits are enciphered; country and area stay."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    known = digits.substr(F.lit(1), F.length(digits) - 7)
    secret = encipher(F.right(digits, F.lit(7)), f"{key}|phone", DIGITS)
    return F.transform(F.array(F.concat(known, secret)), lambda s: _refill(found, s, "0-9"))[0]


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that ``PATTERNS`` found."""
    matches = {name: found.rlike(f"^{pattern}$") for name, pattern in PATTERNS.items()}
    digits = F.regexp_replace(found, "[^0-9]", "")
    plain = F.transform(F.array(encipher(digits, f"{key}|ssn", DIGITS)), lambda s: _refill(found, s, "0-9"))[0]
    return (
        F.when(F.instr(found, "@") > 0, _email(found, key))
        .when(matches["date"], _date(found, key))
        .when(matches["ssn"], plain)
        .when(matches["ip"], _address(found, key))
        .when(matches["phone"], _phone(found, key))
        .when(matches["card"], _card(found, key))
        .otherwise(encipher(found, f"{key}|secret", HEX))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, all other columns and rows unchanged.

    Replaced are e-mail names, phone and card numbers, social security
    numbers, IPv4 addresses, dates of the years 1905 to 2072 and
    hexadecimal keys of 32 or more digits.  Card numbers keep the validity of
    their check digit and dates stay real dates.  Text outside the values
    is unchanged to the character; NULL and empty texts stay as they are.  Whoever has ``key`` can
    undo the pseudonyms, so keep it secret.
    """
    pattern = "|".join(PATTERNS.values())
    text = docs["text"].cast("string")
    between = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: pseudonym(v, key))
    rebuilt = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = F.when(text.rlike(pattern), rebuilt).otherwise(text)
    return docs.select(*(replaced.alias(c) if c.lower() == "text" else docs[c] for c in docs.columns))

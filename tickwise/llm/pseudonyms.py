"""Pseudonyms for personal data that keep its format.

E-mail names, IP addresses, payment cards, phone and social security numbers, dates and
secrets are found by pattern and checked: a card number must satisfy its check digit, a date
must exist. Each is then permuted within its format by a keyed Feistel network: digits stay
digits, letters letters, and a card or date stays valid. The permutation depends on the key
and the kind alone, so equal values get equal pseudonyms in all documents, and different ones
different pseudonyms. Cards, phone numbers and dates are equal however they are spaced or written.

A value is a list of symbols, each a number below its radix. In every round, the symbols at
even or at odd places are shifted by a keyed hash of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
SYMBOL = "struct<v:bigint,m:bigint>"
LOWER, UPPER, DIGIT = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
DATE = r"(?<!\w)\d{4}-\d\d-\d\d(?!\w)|(?<!\w)(?<!\d[./-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?!\w|[./-]\d)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
#: With a country code, or grouped as in the USA, France, Germany and Britain, or Spain.
PHONE = "|".join([
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    r"(?<!\w)\+33(?: ?\(0\))?[ .-]?[1-9](?:[ .-]?\d\d){4}(?!\w)",
    r"(?<!\w)\+\d{1,3}(?: ?\(\d{1,5}\))?(?:[ .-]?\d{2,4}){3,5}(?!\w)",
    r"(?<![\w+])(?<!\d[.,/-])(?:0[1-9]\d{8,9}|0[1-9](?:[ .-]\d\d){4})(?!\w|[.,/-]\d)",
    r"(?<![\w+])(?<!\d[.,/-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d\d(?:[ -]\d\d){2,3})(?:-\d{1,4})?(?!\w|[.,/-]\d)",
    r"(?<![\w+])(?<!\d[.,/-])(?:[6-9]\d\d(?:(?:[ -]\d{3}){2}|(?:[ -]\d\d){3})|[89]\d[ -]\d{3}(?:[ -]\d\d){2})(?!\w|[.,/-]\d)",
])
#: Digits in one run, or in the groups that cards have, with one separator.
CARD = r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5}|\d{6}[ -]\d{13}"
#: What stays of a phone number: its country code, or the zero before an area code.
PHONE_LEAD = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?|\(?0)"
SECRET = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<![A-Za-z])(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?[A-Za-z0-9_./+-]{6,}+"
#: Most characters start no number, so one look ahead spares them the patterns for numbers.
ANY = rf"{EMAIL}|(?=[\d+(])(?:{'|'.join([ADDRESS, DATE, SOCIAL, PHONE])})|{SECRET}"

#: The calendar repeats after 400 years, which have 189 * 773 days.
ERA_START, ERA_DAYS, ERA_RADIX = "1800-01-01", 146097, 773


def permuted(symbols: Column, key: str, kind: str) -> Column:
    """The symbols after all rounds; a permutation of all lists with the same radices."""

    def shifted(state: Column, number: Column) -> Column:
        moves = lambda i: (i + number) % 2 == 0
        others = F.array_join(F.transform(F.filter(state, lambda s, i: ~moves(i)), lambda s: s["v"].cast("string")), ",")
        hashed = lambda other, i: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, i, other), 256), 1, 12), 16, 10).cast("long")
        step = lambda other: F.transform(
            state, lambda s, i: F.when(moves(i), F.struct(((s["v"] + hashed(other, i)) % s["m"]).alias("v"), s["m"].alias("m"))).otherwise(s)
        )
        return F.transform(F.array(others), step)[0]

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, shifted)


def _symbol(value: Column, radix: int) -> Column:
    return F.struct(value.cast("long").alias("v"), F.lit(radix).cast("long").alias("m"))


def _characters(value: Column, key: str, kind: str) -> Column:
    """Permute letters and digits within lower case, upper case and digits; the rest stays in place."""
    classes = [(LOWER, r"[a-z]"), (UPPER, r"[A-Z]"), (DIGIT, r"[0-9]")]
    place = lambda c, alphabet: F.ascii(c) - ord(alphabet[0])

    def symbol(c: Column) -> Column:
        known = F.when(c.rlike(classes[0][1]), _symbol(place(c, LOWER), 26))
        for alphabet, pattern in classes[1:]:
            known = known.when(c.rlike(pattern), _symbol(place(c, alphabet), len(alphabet)))
        return known.otherwise(_symbol(F.lit(0), 1))

    def character(c: Column, s: Column) -> Column:
        shown = F.when(s["m"] == 1, c).when(s["m"] == 10, s["v"].cast("string"))
        return shown.otherwise(F.char(s["v"] + F.when(c.rlike(r"[a-z]"), ord("a")).otherwise(ord("A"))))

    letters = F.split(value, "")
    return F.array_join(F.zip_with(letters, permuted(F.transform(letters, symbol), key, kind), character), "")


def _digits(value: Column, key: str, kind: str) -> Column:
    """The permuted digits of a value as a list, the same however the value is spaced."""
    digits = F.split(F.regexp_replace(value, "[^0-9]", ""), "")
    return F.transform(permuted(F.transform(digits, lambda d: _symbol(d, 10)), key, kind), lambda s: s["v"].cast("string"))


def _spaced(digits: Column, like: Column) -> Column:
    """A list of digits with all that stands between and around those of ``like``."""
    gaps = F.split(like, "[0-9]", -1)
    return F.concat(gaps[0], F.array_join(F.zip_with(digits, F.slice(gaps, F.lit(2), F.size(gaps) - 1), lambda d, gap: F.concat(d, gap)), ""))


def _octets(value: Column, key: str) -> Column:
    moved = permuted(F.transform(F.split(value, r"\."), lambda n: _symbol(n, 256)), key, "address")
    return F.array_join(F.transform(moved, lambda s: s["v"].cast("string")), ".")


def _day(value: Column, key: str) -> Column:
    """Another day of the same 400 years, written in the same form; null if the date does not exist.

    A date that can be read both ways is read day first. Days up to the 12th and later ones are
    permuted among themselves, so that no day-first pseudonym equals a month-first one.
    """
    start, parts = F.lit(ERA_START).cast("date"), F.split(value, "[./-]")
    year_first, day_first = F.length(parts[0]) == 4, parts[1].cast("int") <= 12
    ordered = F.when(year_first, value).when(day_first, F.concat_ws("-", parts[2], parts[1], parts[0])).otherwise(F.concat_ws("-", parts[2], parts[0], parts[1]))
    date = lambda days: F.date_add(start, days.cast("int"))
    late = lambda days: F.dayofmonth(date(days)) > 12

    def moved(within: Column) -> Column:
        symbols = permuted(F.array(_symbol(F.floor(within / ERA_RADIX), ERA_DAYS // ERA_RADIX), _symbol(within % ERA_RADIX, ERA_RADIX)), key, "date")
        return F.transform(F.array(symbols), lambda m: m[0]["v"] * ERA_RADIX + m[1]["v"])[0]

    def other(days: Column) -> Column:
        """Permute until the day is on the same side of the 12th; 64 times miss it less than once in 10^13."""
        within = F.pmod(days, F.lit(ERA_DAYS)).cast("long")
        step = lambda at, _: F.when(late(at) == late(within), at).otherwise(moved(at))
        return date(days - within + F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved(within), step))

    def written(day: Column) -> Column:
        padded = lambda number, like: F.lpad(number.cast("string"), F.greatest(F.length(number.cast("string")), F.length(like)), "0")
        first, second = F.when(day_first, F.dayofmonth(day)).otherwise(F.month(day)), F.when(day_first, F.month(day)).otherwise(F.dayofmonth(day))
        mark = F.substring(value, F.length(parts[0]) + 1, F.lit(1))
        year_last = F.concat(padded(first, parts[0]), mark, padded(second, parts[1]), mark, F.date_format(day, "yyyy"))
        return F.when(year_first, F.date_format(day, "yyyy-MM-dd")).otherwise(year_last)

    days = F.datediff(F.try_to_date(ordered, "yyyy-M-d"), start)
    return F.transform(F.transform(F.array(days), other), written)[0]


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10; 0 for valid numbers."""
    worth = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(worth, F.lit(0), lambda total, w: total + w - F.when(w > 9, 9).otherwise(0)) % 10


def valid_cards(text: Column) -> Column:
    """The card numbers in a text, as written.

    Numbers beside a card can look like a part of it, so groups are tried from every place
    where one starts, and the check digit decides. Of 19 digits in groups, the last three may
    be a number of their own.
    """
    seen = F.regexp_extract_all(text, F.lit(rf"(?=\d)(?<![\w-])(?=({CARD.replace(r'\2', r'\3').replace(r'\1', r'\2')})(?![\w-]))"), 1)
    tried = F.flatten(F.transform(seen, lambda c: F.array(F.substring(c, 1, 19), c)))
    return F.array_distinct(F.filter(tried, lambda c: check_sum(F.regexp_replace(c, "[^0-9]", "")) == 0))


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the check digit."""
    check = lambda d: F.concat(d, F.array(((10 - check_sum(F.concat(F.array_join(d, ""), F.lit("0")))) % 10).cast("string")))
    moved = _digits(F.substring(value, F.lit(1), F.length(value) - 1), key, "card")
    return _spaced(F.transform(F.array(moved), check)[0], value)


def _phone(value: Column, key: str) -> Column:
    """Permute what follows the country code or the first zero."""
    start = F.regexp_extract(value, PHONE_LEAD, 0)
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    return F.concat(start, _spaced(_digits(rest, key, "phone"), rest))


def _after(value: Column, lead: str, kind: str, key: str) -> Column:
    """Permute what follows ``lead``."""
    start = F.regexp_extract(value, f"^(?:{lead})", 0)
    return F.concat(start, _characters(F.substring(value, F.length(start) + 1, F.length(value)), key, kind))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value found by ``ANY`` or ``valid_cards``; itself if it fails its check."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.coalesce(
        F.when(whole(SECRET), _after(value, r"AKIA|(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?", "secret", key))
        .when(whole(EMAIL), F.concat(_characters(name, key, "email"), F.lit("@"), domain))
        .when(whole(ADDRESS), _octets(value, key))
        .when(whole(DATE), _day(value, key))
        .when(whole(SOCIAL), _after(value, r"\d", "social", key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(CARD), _card(value, key)),
        value,
    )


def pseudonymized(text: Column, key: str) -> Column:
    """A text with all personal data replaced by pseudonyms; null stays null."""

    def replaced(pattern: Column) -> Column:
        def joined(found: Column) -> Column:
            new = F.transform(found, lambda v: pseudonym(v, key))
            parts = F.zip_with(F.split(text, pattern, -1), new, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
            return F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)

        return F.transform(F.array(F.regexp_extract_all(text, pattern, 0)), joined)[0]

    either = lambda cards: F.when(F.size(cards) > 0, F.concat(F.lit(r"(?<![\w-])(?:"), F.array_join(cards, "|"), F.lit(rf")(?![\w-])|{ANY}"))).otherwise(ANY)
    return F.transform(F.transform(F.array(valid_cards(text)), either), replaced)[0]


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``; rows, their order and all other columns stay."""
    return docs.withColumn(text, pseudonymized(F.col(text), key))

"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions only.

Every value that is found is replaced by another one of the same format through a keyed Feistel network:
halves of the value shift each other by digests of the key and the other half. The mapping is one-to-one,
so equal values stay equal across documents and nothing has to be looked up or shared between tasks. Separators
inside numbers and accounts don't count: one card written with and without spaces gets the same new digits.

| kind | check | what is permuted |
|-|-|-|
| date | a day of the years 1700 to 2099 | the day within those 400 years |
| IPv4 address | four numbers up to 255 | the 32-bit number |
| card number | Luhn check digit | all digits but the last, which is computed anew |
| bank account (IBAN) | remainder 1 by 97 | all but the country and the check digits, which are computed anew |
| other long numbers and accounts, phones, social security numbers, mail addresses, keys, passwords | pattern | each letter and digit within its kind |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DAYS = (189, 773)  # 189 * 773 is the number of days in 400 years
SEPARATORS = " -.()+"
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST = r"[0-9]{2}[/.][0-9]{2}[/.][0-9]{4}"
_IP = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_NO_DATE = f"(?!{_ISO}|{_DAY_FIRST})"
_LONG = rf"[0-9]{{4}}(?:(?:[ -]?{_NO_DATE}[0-9]{{4}}){{2}}[ -]?{_NO_DATE}[0-9]{{1,7}}|[ -][0-9]{{6}}[ -][0-9]{{5}})"
_ACCOUNT = (r"[A-Z]{2}[0-9]{2}(?=(?:[ ]?[A-Z]){0,6}(?:[ ]?[0-9]){7})[ ]?[A-Z0-9]{4}"
            r"(?:(?:[ ](?=[A-Z ]{0,8}[0-9]))?[A-Z0-9]{4}){1,6}(?:[ ][0-9]{1,2}[A-Z0-9]?|[A-Z0-9]{1,3})?")
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_SOCIAL = r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"
_PAIRS = r"(?:\+[0-9]{1,3}[ .-]?(?:\(0\)[ ]?)?[0-9]{1,2}(?:[ .-][0-9]{2}){3,4}|(?<![0-9.])0[0-9](?:[ .-][0-9]{2}){4})"
_JOINED = r"\+[0-9]{8,15}"
_PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|(?<![0-9])[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
_SECRET = r"(?<=(?:password|passwd|token|secret|key)[ ]{0,2}[=:][ ]{0,2}[\"']?)[A-Za-z0-9_/+-]{8,}"
_KEY_ID = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}"
_NOT_INSIDE = r"(?<![0-9.])(?:{})(?![0-9])"

# At most 15 digits make a phone or social security number, however they are grouped.
_GROUPED = r"[+(]{0,2}[0-9](?:[().+ -]{0,3}[0-9]){6,14}"

# Further groups of digits belong to a phone, unless another value begins there.
_MORE = (r"(?![0-9])(?:(?:[.-]|[ ](?=[0-9]{2}))(?!(?:" + "|".join([_ISO, _DAY_FIRST, _IP, _LONG, _SOCIAL, _PAIRS, _PHONE])
         + r")(?![0-9]))[0-9]{1,4}(?![0-9]))*")

# Looking back for a password's name is slow, so it is only done after a sign that can stand between the two.
_AFTER_SIGN = r"(?<=[=:][ ]{0,2}[\"']?)"

# The first kind that fits wins, so that no phone takes the beginning of a longer value. No kind of the first
# group begins inside a word, and all of the second begin with one of a few characters: most places of a text are
# passed by after these two checks, which change nothing in what is found.
_WORDS = [_MAIL, _KEY_ID, _AFTER_SIGN + _SECRET, f"{_ACCOUNT}(?![A-Za-z0-9])"]
_NUMBERS = [_PAIRS + _MORE, _NOT_INSIDE.format("|".join([_ISO, _DAY_FIRST, _IP, _LONG, _SOCIAL])), f"(?:{_JOINED}|{_PHONE}){_MORE}"]
PERSONAL = f"(?<![A-Za-z0-9])(?:{'|'.join(_WORDS)})|(?=[0-9+(])(?:{'|'.join(_NUMBERS)})"


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)


def _permuted_number(number: Column, low: int, high: int, key: str) -> Column:
    """A keyed permutation of the numbers below low * high."""

    def step(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        shift = lambda other: F.conv(F.substring(_digest(key, i.cast("string"), other.cast("string")), 1, 12), 16, 10).cast("long")
        return F.when(i % 2 == 0, F.struct(((a + shift(b)) % low).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + shift(a)) % high).alias("b")))

    start = F.struct((number % low).cast("long").alias("a"), F.floor(number / low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda x: x["a"] + x["b"] * low)


def _shifted(text: Column, digest: Column) -> Column:
    """Each letter and digit moved within its alphabet by a byte of the digest; other characters stay."""

    def move(i: Column) -> Column:
        char, by = F.substring(text, i, F.lit(1)), F.conv(F.substring(digest, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
        out = char
        for letters in ALPHABETS:
            at = F.instr(F.lit(letters), char)
            out = F.when(at > 0, F.substring(F.lit(letters), (at - 1 + by + F.floor(i / 32).cast("int")) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, move), "")


def _permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of all texts with the same characters' kinds."""

    def step(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(_shifted(a, _digest(key, i.cast("string"), b)).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), _shifted(b, _digest(key, i.cast("string"), a)).alias("b")))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, step, lambda x: F.concat(x["a"], x["b"]))


def _permuted_date(value: Column, form: str, key: str) -> Column:
    """Another day in the same layout; null unless the value is a day of the 400 years."""
    day = F.datediff(F.try_to_date(value, form), F.lit("1700-01-01").cast("date"))
    new = F.date_add(F.lit("1700-01-01").cast("date"), _permuted_number(day, *DAYS, key).cast("int"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(new, form))


def _permuted_address(value: Column, key: str) -> Column:
    """Another IPv4 address; null unless all four numbers are at most 255."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    new = F.transform(F.array(_permuted_number(number, 65536, 65536, key)),
                      lambda n: F.concat_ws(".", *(F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0))))
    return F.when(F.array_max(parts) <= 255, new[0])


def _luhn_sum(digits: Column, first_doubled: int) -> Column:
    """Luhn sum of a digit string from its end; `first_doubled` 1 if the last digit counts double."""
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + F.transform(
        F.array(F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + (i + first_doubled) % 2)),
        lambda d: F.floor(d / 10).cast("int") + d % 10)[0])


def _bare(value: Column) -> Column:
    return F.translate(value, SEPARATORS, "")


def _spaced_like(value: Column, new: Column) -> Column:
    """The characters of `new` in the places of the value's own; the value's separators stay. For short values."""
    place = lambda i: F.length(_bare(F.substring(value, F.lit(1), i)))
    keep = lambda char: F.instr(F.lit(SEPARATORS), char) > 0
    return F.transform(F.array(new), lambda chars: F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(value)), lambda i: F.when(keep(F.substring(value, i, F.lit(1))), F.substring(value, i, F.lit(1)))
        .otherwise(F.substring(chars, place(i), F.lit(1)))), ""))[0]


def _permuted_card(value: Column, key: str) -> Column:
    """Another card number with the same spacing and a right check digit; null without a right one."""
    digits = _bare(value)
    body = _permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 1) % 10) % 10).cast("string")))[0]
    return F.when(_luhn_sum(digits, 0) % 10 == 0, _spaced_like(value, checked))


def _remainder(text: Column) -> Column:
    """Remainder by 97 of the number that the text spells, with A to Z as 10 to 35."""

    def step(total: Column, i: Column) -> Column:
        value = F.instr(F.lit(ALPHABETS[0] + ALPHABETS[2]), F.substring(text, i, F.lit(1))) - 1
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), step)


def _permuted_account(value: Column, key: str) -> Column:
    """Another account of the same country with right check digits; null without right ones."""
    country, rest = F.substring(value, 1, 2), F.substring(_bare(value), F.lit(5), F.length(value))
    plain = lambda text, check: F.concat(text, country, check)
    new = F.transform(F.array(_permuted_text(rest, key)), lambda r: F.concat(
        country, F.lpad((98 - _remainder(plain(r, F.lit("00")))).cast("string"), 2, "0"), r))
    return F.when(_remainder(plain(rest, F.substring(value, 3, 2))) == 1, _spaced_like(value, new[0]))


def pseudonym(value: Column, key: str) -> Column:
    """Another value of the same format; the same one for the same value and key."""
    exact = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.coalesce(
        F.when(exact(_ISO), _permuted_date(value, "yyyy-MM-dd", key)),
        F.when(exact(_DAY_FIRST.replace("[/.]", "/")), _permuted_date(value, "dd/MM/yyyy", key)),
        F.when(exact(_DAY_FIRST.replace("[/.]", r"\.")), _permuted_date(value, "dd.MM.yyyy", key)),
        F.when(exact(_IP), _permuted_address(value, key)),
        F.when(exact(_LONG), _permuted_card(value, key)),
        F.when(exact(_ACCOUNT), _permuted_account(value, key)),
        F.when(exact(f"{_LONG}|{_GROUPED}"), _spaced_like(value, _permuted_text(_bare(value), key))),
        _permuted_text(value, key))


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """`documents` with the personal values in `text` replaced; all other columns stay as they are.

    A null or empty text stays as it is, and so does one without such values. Rows are independent of each
    other, so repeated rows stay equal, very long texts cost their own task only, and no data moves between tasks.
    An empty table stays empty. Whoever knows the key can undo the pseudonyms.
    """
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    between = F.split("text", PERSONAL, -1)
    merged = F.array_join(F.zip_with(between, found, lambda gap, value: F.concat(
        gap, F.coalesce(F.when(value.isNotNull(), pseudonym(value, key)), F.lit("")))), "")
    return documents.withColumn("text", F.when(F.col("text").rlike(PERSONAL), merged).otherwise(F.col("text")))

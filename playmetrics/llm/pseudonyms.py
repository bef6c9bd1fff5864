"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions alone.

Card numbers, bank accounts, social security and phone numbers, network addresses, dates,
mail addresses and hexadecimal secrets are found by pattern and checked; each is then permuted within its own format by
a keyed Feistel network.  A permutation maps equal values to equal pseudonyms, so
mentions of one person stay linked across documents, and never joins two values.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.playmetrics.pseudonymKey"

EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
IPV4 = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
_HEX = "[0-9a-fA-F]{1,4}"
IPV6 = rf"(?<![\w:])(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])"
DATE = r"(?<![\d/-])\d{4}(?:-\d{2}-|/\d{2}/)\d{2}(?![\d/-])"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
NAMED_MONTH = rf"(?<![\w.,-])\d{{1,2}} (?:{MONTHS}) \d{{4}}(?!\w)"
YEAR_LAST = r"(?<![\d./-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?!\d|[./-]\d)"
_NEXT = r"[ .()/-]{0,2}\d"  # a digit of a phone number and the signs before it
# Numbers of fixed length first, so that a number after them isn't taken for their end.
ABROAD = rf"(?<!\w)\+(?:1(?:{_NEXT}){{10}}|3[34](?:{_NEXT}){{9}}|44(?:{_NEXT}){{10}}|[1-9](?:{_NEXT}){{7,14}})(?!\d)"
PHONE = rf"{ABROAD}|(?<!\w)(?:\+?\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\)[ .-]?|\(?\d{{3}}\)?[ .-])\d{{3}}[ .-]\d{{4}}(?!\d)"
# Without a country code: a leading zero (020 7946 0958), or ten digits that can be an area and a line.
_ALONE = r"(?<![\w.,+-]|\d )"  # not the end of a longer number
HOME = rf"{_ALONE}(?:0[1-9](?:[ .-]?\d){{8,9}}|[2-9]\d\d[2-9]\d{{6}})(?![\w-]|[ .,]\d)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"  # IBAN
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DIGITS = r"(?<!\w)\d[\d -]{11,}\d(?!\w)"  # numbers in a row, among which card numbers are looked for
SECRET = r"(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w)"
NUMBERS = (  # cheap first signs
    rf"(?=[\d+(])(?:{IPV4}|{DATE}|{YEAR_LAST}|{NAMED_MONTH}|{SOCIAL}|{PHONE}|{HOME}|{IPV6}|{SECRET})"
    rf"|(?=[a-fA-F])(?:{IPV6}|{SECRET})|(?=[A-Z]{{2}}\d\d){ACCOUNT}"
)

FIRST_DAY = "1900-01-01"
DAYS = (319, 229)  # 319 * 229 = 73,049 days: 1900-01-01 to 2099-12-31
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: Column, tweak: str, step: Column, value: Column) -> Column:
    """Hexadecimal digest that only holders of the key can compute."""
    return F.sha2(F.concat_ws("|", key, F.lit(tweak), step.cast("string"), value.cast("string")), 512)


def _permute_pair(key: Column, tweak: str, left: Column, right: Column, sizes: tuple[Column, Column]) -> Column:
    """Permute all pairs with 0 <= left < sizes[0] and 0 <= right < sizes[1]."""
    a, b = (s.cast("long") for s in sizes)
    number = lambda step, value: F.conv(F.substring(_keyed(key, tweak, step, value), 1, 15), 16, 10).cast("long")

    def mix(pair: Column, step: Column) -> Column:
        return _let(F.pmod(pair["left"] + number(step, pair["right"]), a), lambda new_left: F.struct(
            new_left.alias("left"), F.pmod(pair["right"] + number(-step, new_left), b).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix)


def _permute_digits(key: Column, tweak: str, digits: Column) -> Column:
    """Permute the digit strings of equal length (2 to 36 digits)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0")
    pair = _permute_pair(key, tweak, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half), (power(half), power(size - half)))
    return _let(pair, lambda p: F.concat(
        F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), size - half, "0")))


def _shift(text: Column, stream: Column, alphabets: tuple[str, ...]) -> Column:
    """Move every character within its alphabet by the next number of a hexadecimal stream."""

    def move(i: Column) -> Column:
        sign = F.substring(text, i, F.lit(1))
        by = F.conv(F.substring(stream, F.pmod(i * 4 - 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")
        moved = sign
        for signs in alphabets:
            at = F.instr(F.lit(signs), sign)
            moved = F.when(at > 0, F.substring(F.lit(signs), F.pmod(at - 1 + by, F.lit(len(signs))) + 1, F.lit(1))).otherwise(moved)
        return moved

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), move), "")).otherwise("")


def _permute_text(key: Column, tweak: str, text: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Permute all strings with the same kinds of characters in the same places."""
    size = F.length(text)
    half = F.floor(size / 2).cast("int")

    def moved(part: Column, step: Column, other: Column) -> Column:
        return _let(_keyed(key, tweak, step, other), lambda stream: _shift(part, stream, alphabets))

    def mix(pair: Column, step: Column) -> Column:
        return _let(moved(pair["left"], step, pair["right"]), lambda left: F.struct(
            left.alias("left"), moved(pair["right"], -step, left).alias("right")))

    start = F.struct(F.substring(text, F.lit(1), half).alias("left"), F.substring(text, half + 1, size - half).alias("right"))
    # A half of one character can meet an empty other half; the rounds still permute it.
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix, lambda pair: F.concat(pair["left"], pair["right"]))


def _digit_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit counts once."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when((size - i) % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add)


def _refill(form: Column, new_digits: Column) -> Column:
    """Put new digits into the places of the old ones."""

    def place(i: Column, digits: Column) -> Column:
        sign = F.substring(form, i, F.lit(1))
        before = F.length(F.regexp_replace(F.substring(form, F.lit(1), i), r"\D", ""))
        return F.when(sign.rlike("[0-9]"), F.substring(digits, before, F.lit(1))).otherwise(sign)

    return _let(new_digits, lambda digits: F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: place(i, digits)), ""))


def _permute_date(key: Column, date: Column) -> Column:
    """Permute the days from 1900 to 2099; null for others."""
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    pair = _permute_pair(key, "date", F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1])), (F.lit(DAYS[0]), F.lit(DAYS[1])))
    moved = _let(pair, lambda d: F.date_add(F.lit(FIRST_DAY).cast("date"), (d["left"] * DAYS[1] + d["right"]).cast("int")))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), moved)


def _permute_year_last(key: Column, value: Column) -> Column:
    """Permute dates like 31.12.1984 and 12/31/1984; null for what is no date.

    With slashes the month comes first, otherwise the day.  Where that gives no month, the
    order is the other one; such dates are permuted among themselves (by going on until
    the day is again above 12), so no two dates get the same text.
    """
    fields = F.split(value, "[./-]")
    sign = F.regexp_extract(value, "[./-]", 0)
    month_first = sign == "/"
    usual = F.when(month_first, fields[0]).otherwise(fields[1]).cast("int") <= 12
    month_first = month_first == usual
    month, day = F.when(month_first, fields[0]).otherwise(fields[1]), F.when(month_first, fields[1]).otherwise(fields[0])
    date = F.try_to_timestamp(F.concat_ws("-", fields[2], F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), F.lit("yyyy-MM-dd")).cast("date")
    again = lambda moved, _: F.when(F.dayofmonth(moved) > 12, moved).otherwise(_permute_date(key, moved))
    moved = _let(_permute_date(key, date), lambda once: F.when(usual, once).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(99)), once, again)))
    short = (F.length(fields[0]) == 1) | (F.length(fields[1]) == 1)

    def written(d: Column) -> Column:
        two = lambda part: F.when(short, part.cast("string")).otherwise(F.lpad(part.cast("string"), 2, "0"))
        m, n = two(F.month(d)), two(F.dayofmonth(d))
        return F.when(d.isNotNull(), F.concat(F.when(month_first, m).otherwise(n), sign, F.when(month_first, n).otherwise(m), sign, F.year(d).cast("string")))

    return _let(moved, written)


def _card(key: Column, value: Column) -> Column:
    """Permute the card numbers of equal length and first digit."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.concat(F.substring(digits, 1, 1), _permute_digits(key, "card", F.substring(digits, F.lit(2), F.length(digits) - 2)))
    return _refill(value, _let(body, lambda b: F.concat(b, F.pmod(-_digit_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))))


def _cards_among(numbers: Column, key: Column) -> Column:
    """Numbers in a row with every card number among them replaced.

    A card number is one or more neighbouring numbers of 13 to 19 digits in all with a
    right check digit.  Sixteen digits, the usual length, go before others they overlap.
    """
    join = lambda parts, i, n: F.array_join(F.slice(parts, i, n), "")

    def card_at(parts: Column, i: Column) -> Column:
        """`usual` length or not, `digits` and `parts` of the best card number from part i; null if none."""

        def candidate(n: Column) -> Column:
            return _let(join(parts, i, n), lambda text: _let(F.regexp_replace(text, r"\D", ""), lambda digits: F.when(
                F.length(digits).between(13, 19) & ~text.rlike(r"[ -]{2}\d") & (_digit_sum(digits) % 10 == 0),
                F.struct((F.length(digits) == 16).alias("usual"), F.length(digits).alias("digits"), n.alias("parts")))))

        return F.array_max(F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(parts) - i + 1)), candidate))

    def replaced(parts: Column, cards: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            card = F.get(cards, i - 1)
            better = F.exists(F.slice(cards, i + 1, card["parts"] - 1), lambda c: F.coalesce(c["usual"], F.lit(False)))
            taken = card.isNotNull() & (card["usual"] | ~better)
            return F.when(i < done["next"], done).when(taken, F.struct(
                F.concat(done["text"], _card(key, join(parts, i, card["parts"]))).alias("text"), (i + card["parts"]).alias("next"),
            )).otherwise(F.struct(F.concat(done["text"], F.get(parts, i - 1)).alias("text"), (i + 1).alias("next")))

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts)), start, step, lambda done: done["text"])

    return _let(F.regexp_extract_all(numbers, F.lit(r"\d+[ -]*"), F.lit(0)), lambda parts: _let(
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: card_at(parts, i)), lambda cards: replaced(parts, cards)))


def _social(key: Column, value: Column) -> Column:
    """Permute the social security numbers that can be given out (898 areas, 99 groups, 9,999 serials)."""
    part = lambda i: F.split(value, "-")[i].cast("int")
    area = part(0) - F.when(part(0) > 666, 2).otherwise(1)
    pair = _permute_pair(key, "social", area, (part(1) - 1) * 9999 + part(2) - 1, (F.lit(898), F.lit(99 * 9999)))
    return _let(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", p["left"] + F.when(p["left"] >= 665, 2).otherwise(1), F.floor(p["right"] / 9999) + 1, F.pmod(p["right"], F.lit(9999)) + 1))


def _account_check(country: Column, account: Column) -> Column:
    """The two check digits of an IBAN."""
    text = F.concat(account, country, F.lit("00"))

    def add(rest: Column, i: Column) -> Column:
        value = F.instr(F.lit(ALPHABETS[0] + ALPHABETS[2]), F.substring(text, i, F.lit(1))) - 1
        return F.pmod(rest * F.when(value > 9, 100).otherwise(10) + value, F.lit(97))

    return F.lpad((98 - F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)).cast("string"), 2, "0")


def _account(key: Column, value: Column) -> Column:
    """Permute the IBANs of one country with letters in the same places.

    In groups of four, the match can run on into a word or number behind the IBAN, so the
    longest beginning with right check digits counts.
    """
    groups = F.split(value, " ")
    squeezed = lambda n: F.array_join(F.slice(groups, 1, n), "")
    country = F.substring(value, 1, 2)
    right = lambda n: _let(squeezed(n), lambda t: F.substring(t, 3, 2) == _account_check(country, F.substring(t, F.lit(5), F.length(t))))
    lengths = F.filter(F.sequence(F.size(groups), F.least(F.size(groups), F.lit(4))), right)

    def new(n: Column) -> Column:
        account = _let(squeezed(n), lambda t: _permute_text(key, "account", F.substring(t, F.lit(5), F.length(t))))
        whole = _let(account, lambda a: F.concat(country, _account_check(country, a), a))
        spaced = F.when(F.size(groups) > 1, F.regexp_replace(whole, "(.{4})(?=.)", "$1 ")).otherwise(whole)
        return F.array_join(F.concat(F.array(spaced), F.slice(groups, n + 1, F.size(groups))), " ")

    return F.coalesce(F.get(F.transform(F.slice(lengths, 1, 1), new), F.lit(0)), value)


def _mail(key: Column, value: Column) -> Column:
    """Permute the names in front of the @."""
    name = F.substring_index(value, "@", 1)
    return F.concat(_permute_text(key, "mail", name), F.substring(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one number, date or secret, or the match itself if it fails its check."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, r"\D", "")
    size = F.length(digits)

    octet = lambda i: F.split(value, r"\.")[i].cast("int")
    address = _permute_pair(key, "address", octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (F.lit(65536), F.lit(65536)))
    dotted = _let(address, lambda a: F.concat_ws(".", *[
        F.floor(a[s] / 256) if high else F.pmod(a[s], F.lit(256)) for s in ("left", "right") for high in (True, False)]))
    valid_address = (octet(0) < 256) & (octet(1) < 256) & (octet(2) < 256) & (octet(3) < 256)

    named, slashes = value.rlike("[A-Z]"), value.contains("/")
    iso = F.try_to_timestamp(F.translate(value, "/", "-"), F.lit("yyyy-MM-dd"))
    date = F.when(named, F.try_to_timestamp(value, F.lit("d MMMM yyyy"))).otherwise(iso).cast("date")
    moved = _let(_permute_date(key, date), lambda d: F.when(named, F.date_format(d, "d MMMM yyyy"))
                 .when(slashes, F.date_format(d, "yyyy/MM/dd")).otherwise(d.cast("string")))

    # The country code and the first digit of the area code stay: they decide whether a number is valid.
    code = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(0)
    phone = _let(F.least(F.lit(9), size - code), lambda moved: _refill(value, F.concat(
        F.substring(digits, F.lit(1), size - moved), _permute_digits(key, "phone", F.substring(digits, size - moved + 1, moved)))))

    return (
        F.when(whole(IPV4), F.when(valid_address, dotted).otherwise(value))
        .when(whole(DATE) | whole(NAMED_MONTH), F.coalesce(moved, value))
        .when(whole(SOCIAL), _social(key, value))
        .when(whole(ACCOUNT), _account(key, value))
        .when(whole(YEAR_LAST), F.coalesce(_permute_year_last(key, value), value))
        .when(whole(SECRET) | whole(IPV6), _secret(key, value))
        .when((whole(PHONE) & ~value.rlike(r"^\d+$")) | whole(HOME), phone)
        .otherwise(value)
    )


def _secret(key: Column, value: Column) -> Column:
    """Permute a hexadecimal string, in the case it is written in."""
    lower = _permute_text(key, "secret", F.lower(value), ("0123456789abcdef",))
    return F.when(value == F.lower(value), lower).otherwise(F.upper(lower))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """All columns of `docs` with personal data in `text` replaced by pseudonyms.

    Values that fail their check (card and account numbers by their check digits, addresses
    and dates by their range) stay as they are, as do null and empty texts.  The same key
    gives the same pseudonyms in every run.  It reaches the tasks as data, so query plans
    and event logs don't show it.
    """
    column = "key"
    while column in docs.columns:
        column += "_"
    keyed = docs.withColumn(column, docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    secret = F.col(column)
    named = _replaced(F.col("text"), F.col("text").contains("@"), EMAIL, lambda v: _mail(secret, v))
    cards = lambda part: _replaced(part, part.rlike(r"\d(?:[ -]?\d){12}"), DIGITS, lambda v: _cards_among(v, secret))
    done = keyed.withColumn("text", named)
    done = done.withColumn("text", _replaced(F.col("text"), F.col("text").rlike("[0-9]"), NUMBERS, lambda v: pseudonym(v, secret), cards))
    return done.drop(column)


def _replaced(text: Column, worth_a_look: Column, pattern: str, new: Callable[[Column], Column], rest: Callable[[Column], Column] = lambda part: part) -> Column:
    """Text with `new` for every match of a pattern and `rest` for what lies between; others skip the search."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda a, b: F.concat(rest(a), F.coalesce(b, F.lit(""))))
    return F.when(worth_a_look, F.array_join(parts, "")).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The key in `spark.playmetrics.pseudonymKey`; a fresh one where none is set."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linkable pseudonyms."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))

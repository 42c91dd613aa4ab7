"""Replaces personal numbers, dates and addresses in texts by pseudonyms of the same form.

Each value goes through a keyed Feistel permutation of the values of its form, so
different values never collide, equal values get equal pseudonyms in every
document, and whoever lacks the key cannot tell the original.  Payment cards must
pass the Luhn check and so do their pseudonyms; dates and IP addresses must be
valid and stay so.  A number written with other separators counts as another
value.  Only DataFrame functions are used.

Phones are found with a leading + or 0, or in the usual groups of digits; dates as
year-month-day, or with the year last, where the day comes first if that is
possible.  Not found are bare runs of digits without + or 0, phones dialled with
00, dates with month names or short years, names and postal addresses.

Query plans and event logs never show the key, but a key derived from it, with which
pseudonyms could be undone.  Set ``spark.sql.redaction.string.regex`` to
``pseudonym-[0-9a-f]{32}`` to hide that as well.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# Days are permuted as 16-bit numbers, which end here.
LAST_DAY = "2079-06-06"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
PHONE = (r"(?<![\w.-])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
         # +14155550123, +33 6 12 34 56 78
         r"|\+\d{8,15}|\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,8}(?:[ .-]\d{2,8}){1,4}"
         # 06 12 34 56 78, 030 12345678, 01701234567
         r"|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{5,8}|0[1-9]\d{8,9}"
         # 612 34 56 78, 91 234 56 78
         r"|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2})(?![\w-])")
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = (r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
        r"|(?<![\w./-])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/|\d{1,2}-\d{1,2}-)\d{4}(?![\w/-]|\.\d)")
# Access keys by their prefix, and what follows "password=" or 'token = "' in any case.
NAMES = "(?i:password|token)"
SECRET = (r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)" rf"|(?<={NAMES}=)[^\s\"']++"
          rf"|(?<={NAMES} ?= ?\")[^\s\"]++|(?<={NAMES} ?= ?')[^\s']++")
ANY = "|".join([EMAIL, DATE, ADDRESS, CARD, PHONE, SECRET])
# Every value has one of these.
HINT = rf"[0-9@]|AKIA|{NAMES} ?="


def derived_key(key: str) -> str:
    """The text that stands for ``key`` in query plans; the key cannot be found from it."""
    return "pseudonym-" + hmac.new(key.encode(), b"text pseudonyms", hashlib.sha256).hexdigest()[:32]


def _noise(key: str, half: str) -> str:
    """Hexadecimal digits that depend on the key, the round ``r`` and one half of a value."""
    return f"sha2(concat('{key}', r, '|', {half}), 256)"


def _characters(value: str, key: str) -> str:
    """SQL that permutes the digits, capitals and small letters of ``value`` among their kind."""
    shift = "CAST(conv(substring(noise, 1 + (i * 4) % 60, 4), 16, 10) AS INT)"
    moved = f"""CASE WHEN c BETWEEN '0' AND '9' THEN char(48 + (ascii(c) - 48 + {shift}) % 10)
        WHEN c BETWEEN 'A' AND 'Z' THEN char(65 + (ascii(c) - 65 + {shift}) % 26)
        WHEN c BETWEEN 'a' AND 'z' THEN char(97 + (ascii(c) - 97 + {shift}) % 26) ELSE c END""".replace("noise", "h.noise")
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('a', substring({value}, 1, length({value}) div 2), 'b', substring({value}, length({value}) div 2 + 1)),
        (s, r) -> named_struct('a', s.b, 'b', array_join(flatten(transform(array(named_struct('noise', {_noise(key, 's.b')})),
            h -> transform(split(s.a, ''), (c, i) -> {moved}))), '')),
        s -> concat(s.a, s.b))"""


def _number(value: str, bits: int, key: str) -> str:
    """SQL that permutes the whole numbers of ``bits`` bits."""
    half, mask = bits // 2, (1 << bits // 2) - 1
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('a', shiftright({value}, {half}), 'b', {value} & {mask}L),
        (s, r) -> named_struct('a', s.b, 'b',
            s.a ^ (CAST(conv(substring({_noise(key, 's.b')}, 1, 8), 16, 10) AS BIGINT) & {mask}L)),
        s -> shiftleft(s.a, {half}) | s.b)"""


def _written_day(value: str, key: str) -> str:
    """SQL for another day in the form of ``value``, such as 12.03.1985 or 3/25/1985; invalid days stay.

    A day that can only be read month first gets one of which this is true as
    well: the permutation is repeated until it meets one.  So no two days collide.
    """
    def written(order, start, permuted):
        day = f"try_to_date(translate({value}, '/-', '..'), '{start}')"
        text = f"date_format(date_add(DATE'{FIRST_DAY}', CAST({permuted(f'CAST(datediff({day}, DATE{FIRST_DAY!r}) AS BIGINT)')} AS INT)), '{order}')"
        short = f"regexp_replace({text}, '(^|[.])0', '$1')"
        return (f"WHEN {day} BETWEEN DATE'{FIRST_DAY}' AND DATE'{LAST_DAY}' THEN replace("
                f"CASE WHEN {value} RLIKE '(^|[./-])[0-9][./-]' THEN {short} ELSE {text} END, '.', regexp_extract({value}, '[./-]', 0))")

    once = lambda n: _number(n, 16, key)
    walk = lambda n: (f"aggregate(sequence(1, 64), {once(n)}, (n, k) -> CASE WHEN day(date_add(DATE'{FIRST_DAY}', CAST(n AS INT))) > 12"
                      f" THEN n ELSE {once('n')} END)")
    return (f"CASE {written('dd.MM.yyyy', 'd.M.yyyy', once)} WHEN try_to_date(translate({value}, '/-', '..'), 'd.M.yyyy') IS NOT NULL"
            f" THEN {value} {written('MM.dd.yyyy', 'M.d.yyyy', walk)} ELSE {value} END")


def pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of the found value that the SQL name ``value`` holds; invalid values stay."""
    secret = derived_key(key)
    octets = f"transform(split({value}, '[.]'), o -> CAST(o AS BIGINT))"
    joined = f"aggregate({octets}, 0L, (n, o) -> n * 256L + o)"
    address = (f"array_join(transform(array(24, 16, 8, 0), k -> CAST(shiftright({_number(joined, 32, secret)}, k) & 255L AS STRING)), '.')")
    day = f"CAST(datediff(try_to_date({value}, 'yyyy-MM-dd'), DATE'{FIRST_DAY}') AS BIGINT)"
    date = f"CAST(date_add(DATE'{FIRST_DAY}', CAST({_number(day, 16, secret)} AS INT)) AS STRING)"
    body = _characters(f"substring({value}, 1, length({value}) - 1)", secret)
    card = f"""array_join(transform(array({body}), b -> concat(b, element_at(filter(sequence(0, 9),
        d -> luhn_check(concat(regexp_replace(b, '[^0-9]', ''), d))), 1))), '')"""
    # The country code stays; where no separator ends it, it is 1, 7 or two digits.
    parts = "^([+][0-9]{1,3}(?![0-9])|[+](?:[17]|[0-9]{2}))?(.*)$"
    country, local = (f"regexp_extract({value}, '{parts}', {i})" for i in (1, 2))
    return f"""CASE
        WHEN {value} LIKE '%@%.%' THEN concat({_characters(f"substring_index({value}, '@', 1)", secret)}, '@', substring_index({value}, '@', -1))
        WHEN {value} RLIKE '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}$' THEN
            CASE WHEN forall({octets}, o -> o < 256) THEN {address} ELSE {value} END
        WHEN {value} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN
            CASE WHEN try_to_date({value}, 'yyyy-MM-dd') BETWEEN DATE'{FIRST_DAY}' AND DATE'{LAST_DAY}' THEN {date} ELSE {value} END
        WHEN {value} RLIKE '^[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-][0-9]{{4}}$' THEN {_written_day(value, secret)}
        WHEN {value} RLIKE '^[0-9]([ -]?[0-9]){{12,18}}$' THEN
            CASE WHEN luhn_check(regexp_replace({value}, '[^0-9]', '')) THEN {card} ELSE {value} END
        WHEN {value} RLIKE '^[+(0-9][0-9 ().-]*$' THEN concat({country}, {_characters(local, secret)})
        ELSE {_characters(value, secret)} END"""


def without_private_values(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_values``: every row of ``docs`` with pseudonyms in its text.

    ``n_values`` counts the values found, whether or not they proved valid.  The
    text is split at the values and joined again with their pseudonyms, so no
    pseudonym is looked at twice.  Null texts stay null; equal texts get equal results.  A value that touches other letters or digits is
    part of a longer word and stays.
    """
    likely = F.regexp_like("text", F.lit(HINT))
    rows = docs.select("doc_id", "text",
                       F.when(likely, F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("found"))
    renamed = F.expr(f"transform(found, v -> {pseudonym('v', key)})")
    rows = rows.select("doc_id", "text", F.when(F.size("found") > 0, renamed).alias("renamed"))
    pieces = F.split("text", ANY, -1)
    woven = F.array_join(F.zip_with(pieces, F.col("renamed"), lambda piece, name: F.concat(piece, F.coalesce(name, F.lit("")))), "")
    return rows.select("doc_id", F.when(F.col("renamed").isNull(), F.col("text")).otherwise(woven).alias("text"),
                       F.coalesce(F.size("renamed"), F.lit(0)).alias("n_values"))

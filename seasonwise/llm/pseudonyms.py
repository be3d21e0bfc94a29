"""Format-preserving pseudonyms for personal numbers, dates and contact details.

Each value found in a text is replaced by another value of the same format.  The
replacement is a keyed permutation (a Feistel network over the value's digits),
so under one key equal values get equal pseudonyms in every document, different
values of a kind stay different, and nothing needs to be looked up or stored.

Numbers must pass their own validity check before they are touched, and the
pseudonym passes it too:

* payment cards: 13 to 19 digits with a right Luhn digit; the first digit stays;
* IBANs: the length of their country and right check digits modulo 97; country and letters stay;
* social security numbers ``AAA-GG-SSSS`` of the ranges in use;
* IPv4 addresses with four parts of at most 255;
* telephone numbers, ``+`` and a country code or ``NNN-NNN-NNNN``; the country code stays;
* calendar dates ``YYYY-MM-DD``, ``YYYY/MM/DD``, ``DD.MM.YYYY`` and ``MM/DD/YYYY``
  (read as ``DD/MM/YYYY`` where the first part is over 12); the century stays, and so does a time after ``T``.

Two kinds are no numbers and get a keyed hash of the same length instead of a
permutation: the name part of e-mail addresses, and the hexadecimal value
assigned to a token, key, secret or password.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.llm.expressions import let

ROUNDS = 8

_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_SECRET = r"(?i:token|secret|password|passwd|api[_-]?key)(?:\s*[=:]\s*)[\"']?[0-9a-fA-F]{16,64}(?![0-9A-Za-z])"
# Countries by the length of their IBANs, so that a match ends with the account and not in the words after it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = (
    r"(?<![0-9A-Za-z])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in _IBAN_COUNTRIES.items())
    + r")(?![0-9A-Za-z])"
)
_IP = r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])"
_DATE = (
    r"(?<![0-9A-Za-z/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
    r"|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?:(?=T[0-9]{2})|(?![0-9A-Za-z/-]))"
)
_SSN = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
# Country codes by the counts of digits their telephone numbers have after the code, in the order tried.
_PHONE_COUNTRIES = {
    (7,): "220 248 297 354 501 592 597 673 679 960",
    (8,): "45 47 53 65 216 228 232 266 268 356 357 370 371 373 374 382 389 502 503 504 505 506 591 598 852 853 965 968 973 974 993",
    (9,): "27 31 33 34 40 41 48 56 61 93 94 212 218 221 233 237 243 244 250 251 254 255 256 260 263 351 375 380 420 421 595 992 994 995 996 998",
    (10,): "7 30 44 52 57 58 90 91 98 225 234 880 964",
    (7, 8): "230 372 507 961",
    (8, 9): "32 36 46 51 64 66 213 353 355 359 377 381 385 386 387 593 855 886 962 963 966 967 971 972",
    (9, 10): "20 39 60 63 81 82 84 92",
    (10, 11): "54 55 86",
    (9, 8, 6): "352",
    (9, 10, 8, 7): "358",
    (10, 11, 9, 8, 7): "43 49",
    (11, 12, 10, 9): "62",
}
_COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"


def _phone_digits(count: str) -> str:
    """A telephone number after its country code; a 0 dialled only at home may come first."""
    return rf"(?:[ .-]?(?:\(0\)|0))?(?:(?:[ ./-]?\(?|\)[ ./-]?)[0-9]){{{count}}}(?![0-9A-Za-z])"


def _phone_abroad() -> str:
    """Numbers with a country code.

    A number must not swallow the one after it, or equal values would no longer be equal: it ends at a count of
    digits usual in its country.  Only numbers of other lengths go on to the 15 digits that any may have.
    """
    usual = [rf"\+(?:{codes.replace(' ', '|')}){_phone_digits(str(n))}" for counts, codes in _PHONE_COUNTRIES.items() for n in counts]
    return "|".join([*usual, rf"\+[2-9][0-9]{_phone_digits('6,13')}"])


_PHONE = (
    r"(?<![0-9A-Za-z+])\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])"
    rf"|(?<![0-9A-Za-z+])(?=\+[2-9])(?:{_phone_abroad()})"
    r"|(?<![0-9A-Za-z+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])"
)
_CARD = (
    r"(?<![0-9A-Za-z-])(?:[0-9]{13,19}|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))(?![0-9A-Za-z])"
)
_NUMBERS = "|".join([_IP, _DATE, _SSN, _CARD, _PHONE])
_ANY = "|".join([_EMAIL, _SECRET, _IBAN, _NUMBERS])

# Marks around the values found; texts that hold these characters are escaped first.
_MARK, _ESCAPE = "\x01", "\x02"


def _keyed(key: Column, kind: str, *parts: Column) -> Column:
    """A keyed number below 2**60."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(kind), *[p.cast("string") for p in parts], key), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _feistel(left: Column, right: Column, low: Column, high: Column, key: Column, kind: str) -> Column:
    """Permute the pairs (left < low, right < high): each round adds a keyed hash of one half to the other."""

    def step(s: Column, i: Column) -> Column:
        new_left = F.pmod(s["l"] + _keyed(key, kind, i, low, high, s["r"]) % low, low)
        new_right = F.pmod(s["r"] + _keyed(key, kind, i, low, high, s["l"]) % high, high)
        odd = i % 2 == 1
        return F.struct(F.when(odd, new_left).otherwise(s["l"]).alias("l"), F.when(odd, s["r"]).otherwise(new_right).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits (2 to 34)."""

    def halves(d: Column) -> Column:
        n = F.char_length(d)
        a = F.floor(n / 2).cast("int")
        ten = F.lit(10).cast("double")
        state = _feistel(
            F.substring(d, F.lit(1), a),
            F.substring(d, a + 1, n - a),
            F.pow(ten, a).cast("long"),
            F.pow(ten, n - a).cast("long"),
            key,
            kind,
        )
        return let(state, lambda s: F.concat(F.lpad(s["l"].cast("string"), a, "0"), F.lpad(s["r"].cast("string"), n - a, "0")))

    return let(digits, halves)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def step(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(s["text"], F.when(is_digit, F.substring(digits, s["at"], F.lit(1))).otherwise(c)).alias("text"),
            (s["at"] + F.when(is_digit, 1).otherwise(0)).alias("at"),
        )

    return F.aggregate(F.split(template, ""), start, step, lambda s: s["text"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number whose last digit is the check digit."""

    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return F.when(i % 2 == 1, twice).otherwise(d)

    terms = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: Column) -> Column:
    def swap(digits: Column) -> Column:
        n = F.char_length(digits)
        body = F.concat(F.substring(digits, 1, 1), _permute_digits(F.substring(digits, F.lit(2), n - 2), key, "card"))
        full = let(body, lambda b: F.concat(b, ((10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(_luhn_sum(digits) % 10 == 0, _refill(value, full)).otherwise(value)

    return let(_only_digits(value), swap)


def _mod97(account: Column) -> Column:
    """The remainder modulo 97 of an IBAN with its first four characters moved to the end."""
    turned = F.concat(F.expr("substring('', 1, 0)"), F.substring(account, F.lit(5), F.char_length(account)), F.substring(account, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _is_iban(value: Column) -> Column:
    return _mod97(F.replace(value, F.lit(" "), F.lit(""))) == 1


def _iban(value: Column, key: Column) -> Column:
    def swap(account: Column) -> Column:
        inner = F.substring(account, F.lit(5), F.char_length(account))
        digits = _only_digits(inner)
        body = F.when(F.char_length(digits) > 1, _refill(inner, _permute_digits(digits, key, "iban"))).otherwise(inner)

        def close(b: Column) -> Column:
            check = 98 - _mod97(F.concat(F.substring(account, 1, 2), F.lit("00"), b))
            return F.concat(F.lpad(check.cast("string"), 2, "0"), _only_digits(b))

        # The two letters of the country and all other letters stay where they are.
        return F.when(_mod97(account) == 1, _refill(value, let(body, close))).otherwise(value)

    return let(F.replace(value, F.lit(" "), F.lit("")), swap)


def _ip(value: Column, key: Column) -> Column:
    def swap(parts: Column) -> Column:
        n = [parts[i].cast("int") for i in range(4)]
        valid = (n[0] < 256) & (n[1] < 256) & (n[2] < 256) & (n[3] < 256)
        size = F.lit(65536).cast("long")
        state = _feistel(n[0] * 256 + n[1], n[2] * 256 + n[3], size, size, key, "ip")

        def text(s: Column) -> Column:
            return F.concat_ws(".", F.shiftright(s["l"], 8), s["l"] % 256, F.shiftright(s["r"], 8), s["r"] % 256)

        return F.when(valid, let(state, text)).otherwise(value)

    return let(F.split(value, r"\."), swap)


def _ssn(value: Column, key: Column) -> Column:
    area, group, serial = (F.substring(value, a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    # Areas 001-899 without 666 are 898 values, groups 01-99, serials 0001-9999.
    place = F.when(area > 666, area - 2).otherwise(area - 1) * 99 + group - 1
    state = _feistel(place, serial - 1, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"), key, "ssn")

    def text(s: Column) -> Column:
        a = F.floor(s["l"] / 99)
        return F.format_string("%03d-%02d-%04d", F.when(a >= 665, a + 2).otherwise(a + 1), s["l"] % 99 + 1, s["r"] + 1)

    return F.when(valid, let(state, text)).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    # The "(0)" dialled only at home is no part of the number: with and without it the pseudonym is the same.
    code = F.regexp_extract(value, rf"^{_COUNTRY_CODE}(?:[ .-]?\(0\))?", 0)

    def swap(c: Column) -> Column:
        rest = F.substring(value, F.char_length(c) + 1, F.char_length(value))
        return F.concat(c, _refill(rest, _permute_digits(_only_digits(rest), key, "phone")))

    return let(code, swap)


def _date(value: Column, key: Column) -> Column:
    """Permute a date among the days of its century."""
    first = F.substring(value, 1, 2).cast("int")
    layouts = [
        (value.rlike("^[0-9]{4}-"), "yyyy-MM-dd"),
        (value.rlike("^[0-9]{4}/"), "yyyy/MM/dd"),
        (value.contains("."), "dd.MM.yyyy"),
        (first > 12, "dd/MM/yyyy"),
        (F.lit(True), "MM/dd/yyyy"),
    ]

    def swap(layout: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(layout)).cast("date")

        def among_days(d: Column) -> Column:
            century = F.floor(F.year(d) / 100).cast("int") * 100
            start = F.make_date(century, F.lit(1), F.lit(1))
            # 36,525 = 75 x 487 days where the century's first year is a leap year, else 36,524 = 92 x 397.
            leap = century % 400 == 0
            low = F.when(leap, 75).otherwise(92).cast("long")
            high = F.when(leap, 487).otherwise(397).cast("long")
            at = F.date_diff(d, start)
            state = _feistel(F.floor(at / high), at % high, low, high, key, "date")
            moved = let(state, lambda s: F.date_add(start, (s["l"] * high + s["r"]).cast("int")))
            return F.when(F.year(d) >= 1000, F.date_format(moved, layout))

        return F.coalesce(let(day, among_days), value)

    chosen = F.when(layouts[0][0], swap(layouts[0][1]))
    for test, layout in layouts[1:]:
        chosen = chosen.when(test, swap(layout))
    return chosen


def _hashed(value: Column, length: Column, key: Column, kind: str, to: str) -> Column:
    """``length`` (at most 128) characters of a keyed hash, written with the 16 characters ``to``."""
    digest = F.concat(*[F.sha2(F.concat_ws("|", key, F.lit(f"{kind}{i}"), value, key), 256) for i in range(2)])
    return F.rpad(F.translate(F.substring(digest, F.lit(1), length), "0123456789abcdef", to), length, to[0])


def _email(value: Column, key: Column) -> Column:
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat(_hashed(F.lower(value), F.char_length(name), key, "email", "abcdefghijkmnpqr"), F.lit("@"), domain)


def _secret(value: Column, key: Column) -> Column:
    secret = F.regexp_extract(value, "[0-9a-fA-F]{16,64}$", 0)
    front = F.substring(value, F.lit(1), F.char_length(value) - F.char_length(secret))
    return F.concat(front, _hashed(secret, F.char_length(secret), key, "secret", "0123456789abcdef"))


_KINDS: list[tuple[str, Callable[[Column, Column], Column]]] = [
    (_SECRET, _secret),
    (_EMAIL, _email),
    (_IBAN, _iban),
    (_IP, _ip),
    (_DATE, _date),
    (_SSN, _ssn),
    (_CARD, _card),
    (_PHONE, _phone),
]


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value; the value itself if it is none of the kinds or not valid."""
    chosen = None
    for pattern, swap in _KINDS:
        test = value.rlike(f"^(?:{pattern})$")
        chosen = F.when(test, swap(value, key)) if chosen is None else chosen.when(test, swap(value, key))
    return chosen.otherwise(value)


def _pieces(text: Column, key: Column) -> Column:
    """``text`` as a list of (old, new) pieces: the stretches between values, and the values."""

    def cut(t: Column, pattern: str) -> Column:
        marked = F.split(F.regexp_replace(t, pattern, f"{_MARK}$0{_MARK}"), _MARK)
        return F.transform(marked, lambda p, i: F.struct(p.alias("old"), (i % 2 == 1).alias("found")))

    def cut_again(p: Column) -> Column:
        # What only looks like an IBAN may hold a number of another kind.
        mistaken = p["found"] & p["old"].rlike(f"^(?:{_IBAN})$") & ~_is_iban(p["old"])
        return F.when(mistaken, cut(p["old"], _NUMBERS)).otherwise(F.array(p))

    def piece(p: Column) -> Column:
        return F.struct(p["old"], F.when(p["found"], pseudonym(p["old"], key)).otherwise(p["old"]).alias("new"))

    return F.transform(F.flatten(F.transform(cut(text, _ANY), cut_again)), piece)


def pseudonymise(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``documents`` with the personal values in ``text`` replaced under ``key``.

    Every row stays, and so does every other column.  Null and empty texts stay as they are.
    ``count`` names an extra column for the number of values replaced (it takes the place of an
    input column of that name).  Whoever holds the key can link values to pseudonyms: keep it secret.
    """
    source, secret = F.col(text), F.lit(key)

    def escape(t: Column) -> Column:
        return F.replace(F.replace(t, F.lit(_ESCAPE), F.lit("\x02\x04")), F.lit(_MARK), F.lit("\x02\x03"))

    def restore(t: Column) -> Column:
        return F.replace(F.replace(t, F.lit("\x02\x03"), F.lit(_MARK)), F.lit("\x02\x04"), F.lit(_ESCAPE))

    special = source.contains(_MARK) | source.contains(_ESCAPE)
    safe = F.when(special, escape(source)).otherwise(source)

    def rebuild(pieces: Column) -> Column:
        new = F.array_join(F.transform(pieces, lambda p: p["new"]), "")
        changed = F.size(F.filter(pieces, lambda p: p["old"] != p["new"]))
        return F.struct(F.when(special, restore(new)).otherwise(new).alias("text"), changed.alias("n"))

    unchanged = F.struct(source.alias("text"), F.lit(0).alias("n"))
    result = F.when(source.rlike("[0-9@]") | source.rlike(_SECRET), let(_pieces(safe, secret), rebuild)).otherwise(unchanged)
    done = documents.withColumn("__done", result)
    if count:
        done = done.withColumn(count, F.col("__done.n"))
    return done.withColumn(text, F.col("__done.text")).drop("__done")

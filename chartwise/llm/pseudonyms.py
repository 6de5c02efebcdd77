"""Replace personal data in texts by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: a card number
becomes another valid card number, a date another date. The permutation is the
same in every document, so equal values stay linked, and no two values meet in
one pseudonym. Numbers that fail their format's check (a 16-digit number with a
wrong check digit, an impossible date or address) are ordinary text and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import read_table

ROUNDS = 8

#: What may be personal, by kind. Later checks decide on cards, dates and addresses.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "token": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
    r"|(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9]|[.-][0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])(?:1[5-9]|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
    r"|(?<![0-9/.-])[0-9]{1,2}(?:/[0-9]{1,2}/|[.][0-9]{1,2}[.]|-[0-9]{1,2}-)(?:1[5-9]|20)[0-9]{2}(?![0-9/-]|[.][0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{13,19})(?![0-9])",
}
ANY = "|".join(PATTERNS.values())

DIGITS, HEX, ALPHANUMERIC = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"

#: Days after the 12th that a common year has before each month, and in all.
LATE_DAYS = "array(0, 19, 35, 54, 72, 91, 109, 128, 147, 165, 184, 202, 221)"

DEFAULT_KEY = "replace this key in production"


def _characters(text: str) -> str:
    return f"filter(split({text}, ''), c -> c != '')"


def _noise(key: str, kind: str, *parts: str) -> str:
    """128 hexadecimal digits that depend on everything given; NULL parts don't count."""
    return f"sha2(concat_ws('|', '{key}', '{kind}', {', '.join(parts)}), 512)"


def _feistel(left: str, right: str, change_left: str, change_right: str) -> str:
    """Alternately change one half of (a, b) by a keyed function of the other; ``i`` counts the rounds."""
    return (
        f"aggregate(sequence(0, {ROUNDS - 1}), struct({left} AS a, {right} AS b), (s, i) -> "
        f"if(i % 2 = 0, struct({change_left} AS a, s.b AS b), struct(s.a AS a, {change_right} AS b)))"
    )


def permuted_symbols(value: str, alphabet: str, key: str, kind: str) -> str:
    """SQL that permutes the strings of the length of ``value`` over ``alphabet``."""

    def change(half: str, other: str) -> str:
        shift = "cast(conv(substr(n[shiftright(j, 6)], (j % 64) * 2 + 1, 2), 16, 10) AS int)"
        moved = f"substr('{alphabet}', (instr('{alphabet}', c) - 1 + {shift}) % {len(alphabet)} + 1, 1)"
        noise = f"transform(sequence(0, shiftright(greatest(length({half}) - 1, 0), 6)), b -> {_noise(key, kind, 'i', other, 'nullif(b, 0)')})"
        return f"array_join(flatten(transform(array({noise}), n -> transform({_characters(half)}, (c, j) -> {moved}))), '')"

    # A single symbol has no halves: it moves on to the next one in a secret order, which has no fixed point.
    order = f"array_sort(transform({_characters(f"'{alphabet}'")}, c -> concat({_noise(key, kind, 'c')}, c)))"
    place = f"array_position(o, concat({_noise(key, kind, value)}, {value}))"
    single = f"element_at(transform(array({order}), o -> substr(element_at(o, cast({place} % {len(alphabet)} + 1 AS int)), -1)), 1)"
    middle = f"cast(length({value}) / 2 AS int)"
    halves = _feistel(f"substr({value}, 1, {middle})", f"substr({value}, {middle} + 1)", change("s.a", "s.b"), change("s.b", "s.a"))
    return f"if(length({value}) = 1, {single}, element_at(transform(array({halves}), h -> concat(h.a, h.b)), 1))"


def permuted_pair(left: str, right: str, sizes: tuple[int, int], key: str, kind: str) -> str:
    """SQL for a struct (a, b) that permutes all pairs of numbers below ``sizes``."""

    def change(half: str, other: str, size: int) -> str:
        return f"({half} + cast(conv(substr({_noise(key, kind, 'i', other)}, 1, 12), 16, 10) AS bigint)) % {size}L"

    return _feistel(f"cast({left} AS bigint)", f"cast({right} AS bigint)", change("s.a", "s.b", sizes[0]), change("s.b", "s.a", sizes[1]))


def permuted_date(m: str, key: str) -> str:
    """SQL for the pseudonym of a date, written like ``m``; NULL for an impossible one.

    Dates are read year first, or else day first where that is possible. The
    century stays, and so does whether the day is above 12: a pseudonym reads in
    the same order as its date, and one date in two formats stays linked.
    """
    part = lambda i: f"cast(split({m}, '[-/.]')[{i}] AS int)"
    fields = (
        f"CASE WHEN {m} RLIKE '^[0-9]{{4}}' THEN struct({part(0)} AS y, {part(1)} AS m, {part(2)} AS d, 'ymd' AS f) "
        f"WHEN {part(1)} > 12 THEN struct({part(2)} AS y, {part(0)} AS m, {part(1)} AS d, 'mdy' AS f) "
        f"ELSE struct({part(2)} AS y, {part(1)} AS m, {part(0)} AS d, 'dmy' AS f) END"
    )
    early = permuted_pair("(t.d - 1) * 12 + t.m - 1", "t.y % 100", (144, 100), key, "early date")
    late = permuted_pair(f"{LATE_DAYS}[t.m - 1] + t.d - 13", "t.y % 100", (221, 100), key, "late date")
    month = f"size(filter({LATE_DAYS}, c -> c <= p.a))"
    # Leap days move among the leap years of their century: 25 if its first year is one, else 24.
    first = "if(t.y div 100 % 4 = 0, 0, 1)"
    shift = f"cast(conv(substr({_noise(key, 'leap day', 't.y div 100')}, 1, 12), 16, 10) AS bigint) % (24 - {first}) + 1"
    leap = f"({first} + (t.y % 100 div 4 - {first} + {shift}) % (25 - {first})) * 4"
    new = f"""CASE
        WHEN try_cast(format_string('%04d-%02d-%02d', t.y, t.m, t.d) AS date) IS NULL THEN NULL
        WHEN t.d <= 12 THEN element_at(transform(array({early}), p -> struct(p.b AS y, p.a % 12 + 1 AS m, p.a div 12 + 1 AS d)), 1)
        WHEN t.m = 2 AND t.d = 29 THEN struct({leap} AS y, 2L AS m, 29L AS d)
        ELSE element_at(transform(array({late}), p -> struct(p.b AS y, cast({month} AS bigint) AS m, p.a - {LATE_DAYS}[{month} - 1] + 13 AS d)), 1)
    END"""
    digits = f"if({m} RLIKE '(^|[^0-9])[0-9]([^0-9]|$)', '%d', '%02d')"
    mark = f"regexp_extract({m}, '[-/.]', 0)"
    written = f"""CASE t.f
        WHEN 'ymd' THEN format_string('%04d-%02d-%02d', t.y div 100 * 100 + n.y, n.m, n.d)
        WHEN 'mdy' THEN format_string(concat_ws({mark}, {digits}, {digits}, '%04d'), n.m, n.d, t.y div 100 * 100 + n.y)
        ELSE format_string(concat_ws({mark}, {digits}, {digits}, '%04d'), n.d, n.m, t.y div 100 * 100 + n.y)
    END"""
    return f"element_at(transform(array({fields}), t -> element_at(transform(array({new}), n -> if(n IS NULL, NULL, {written})), 1)), 1)"


def luhn_sum(digits: str) -> str:
    """SQL for the sum whose last digit is 0 if the final check digit of ``digits`` is right."""
    doubled = "if(i % 2 = 1, cast(c AS int) * 2 - if(c > '4', 9, 0), cast(c AS int))"
    return f"aggregate(transform({_characters(f'reverse({digits})')}, (c, i) -> {doubled}), 0, (s, x) -> s + x)"


def refilled(form: str, symbols: str, kept: str) -> str:
    """SQL that puts ``symbols`` one by one in the places of ``form`` that don't match the class ``kept``."""
    place = f"length(regexp_replace(substr({form}, 1, i + 1), '{kept}', ''))"
    return f"array_join(transform({_characters(form)}, (c, i) -> if(c RLIKE '{kept}', c, substr({symbols}, {place}, 1))), '')"


def pseudonym(m: str, key: str) -> str:
    """SQL for the pseudonym of the match ``m``; what fails its format's check comes back as it is."""
    digits = f"regexp_replace({m}, '[^0-9]', '')"
    bind = lambda value, name, body: f"element_at(transform(array({value}), {name} -> {body}), 1)"

    name = f"lower(substring_index({m}, '@', 1))"
    symbols = permuted_symbols(f"regexp_replace({name}, '[^a-z0-9]', '')", ALPHANUMERIC, key, "email")
    email = bind(symbols, "p", f"concat({refilled(name, 'p', '[^a-z0-9]')}, '@', substring_index({m}, '@', -1))")

    code = f"regexp_extract({m}, '^[+][0-9]{{1,3}}', 0)"
    number = f"substr({m}, length({code}) + 1)"
    symbols = permuted_symbols(f"regexp_replace({number}, '[^0-9]', '')", DIGITS, key, "phone")
    phone = bind(symbols, "p", f"concat({code}, {refilled(number, 'p', '[^0-9]')})")

    part = lambda i: f"cast(split({m}, '[.]')[{i}] AS int)"
    pair = permuted_pair(f"{part(0)} * 256 + {part(1)}", f"{part(2)} * 256 + {part(3)}", (65536, 65536), key, "address")
    address = bind(pair, "p", "concat_ws('.', p.a div 256, p.a % 256, p.b div 256, p.b % 256)")
    is_address = f"forall(split({m}, '[.]'), o -> cast(o AS int) < 256)"

    social = bind(permuted_symbols(digits, DIGITS, key, "social"), "p", refilled(m, "p", "[^0-9]"))

    body = permuted_symbols(f"substr({digits}, 1, length({digits}) - 1)", DIGITS, key, "card")
    checked = bind(body, "b", f"concat(b, (10 - {luhn_sum('concat(b, 0)')} % 10) % 10)")
    card = bind(checked, "p", refilled(m, "p", "[^0-9]"))

    letters = f"array_join(zip_with({_characters('p')}, {_characters(m)}, (a, b) -> if(b RLIKE '[A-F]', upper(a), a)), '')"
    cased = f"CASE WHEN {m} = lower({m}) THEN p WHEN {m} = upper({m}) THEN upper(p) ELSE {letters} END"
    token = bind(permuted_symbols(f"lower({m})", HEX, key, "token"), "p", cased)

    return f"""CASE
        WHEN {m} LIKE '%@%' THEN {email}
        WHEN {m} RLIKE '^[+(]|^[0-9]{{3}}[.-][0-9]{{3}}[.-][0-9]{{4}}$' THEN {phone}
        WHEN {m} RLIKE '^[0-9]+([.][0-9]+){{3}}$' THEN if({is_address}, {address}, {m})
        WHEN {m} RLIKE '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[-/.][0-9]{{1,2}}[-/.][0-9]{{4}})$' THEN coalesce({permuted_date(m, key)}, {m})
        WHEN {m} RLIKE '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' THEN {social}
        WHEN length({digits}) < 20 AND {m} RLIKE '^[0-9 -]+$' THEN if({luhn_sum(digits)} % 10 = 0, {card}, {m})
        ELSE {token}
    END"""


def pseudonymise(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of changed places as ``n_replaced``.

    Handles e-mail addresses (the name before the @), phone numbers with a
    country code or of ten digits in the usual groups, IPv4 addresses, dates (year first with dashes; day or
    month first with slashes, dots or dashes) from 1500 on, social security numbers, payment
    card numbers and hexadecimal secrets from 32 digits on. Spellings of a secret in
    upper and lower case get the same pseudonym, each in its own case. A NULL text stays NULL with 0 places;
    all other columns pass through, but an input column ``n_replaced`` is replaced.
    """
    if not key.isprintable() or "'" in key or "\\" in key:
        raise ValueError("the key must be printable, without quotes and backslashes")
    own = "_"
    while any(c.lower().startswith(own) for c in docs.columns):
        own += "_"
    old, new, done = own + "old", own + "new", own + "done"
    found = f"regexp_extract_all(text, r'{ANY}', 0)"
    gaps = f"split(text, r'{ANY}', -1)"
    replaced = (
        f"struct(array_join(transform({gaps}, (g, k) -> concat(g, coalesce(get({new}, k), ''))), '') AS text, "
        f"size(filter(zip_with({old}, {new}, (a, b) -> a != b), x -> x)) AS n)"
    )
    return (
        docs.selectExpr("*", f"if(text RLIKE r'{ANY}', {found}, NULL) AS {old}")
        .selectExpr("*", f"transform({old}, m -> {pseudonym('m', key)}) AS {new}")
        .selectExpr("*", f"if(size({old}) > 0, {replaced}, struct(text, 0 AS n)) AS {done}")
        .withColumns({"text": F.col(f"{done}.text"), "n_replaced": F.col(f"{done}.n")})
        .drop(old, new, done)
    )


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms in the place of personal data."""
    return pseudonymise(read_table(spark, root, "documents")).select("doc_id", "text", "n_replaced")

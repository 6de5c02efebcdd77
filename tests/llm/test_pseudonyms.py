"""Pseudonyms of personal data, all made up for these tests."""

from __future__ import annotations

import datetime
import re

from chartwise.llm import pseudonyms


def test_secrets_of_any_case_and_length_are_replaced_and_stay_linked(spark):
    secret = "0123456789abcdef0123456789abcdef01234567"
    mixed = secret[:20] + secret[20:].upper()
    texts = [secret, secret.upper(), mixed, "a" * 500, "a" * 499 + "B", "f" * 31]
    docs = spark.createDataFrame([(i, f"key {t}.") for i, t in enumerate(texts)], "doc_id long, text string")
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    new = [re.fullmatch(r"key ([0-9A-Fa-f]+)\.", r.text)[1] for r in rows]
    assert [r.n_replaced for r in rows] == [1, 1, 1, 1, 1, 0]
    assert [len(n) for n in new] == [len(t) for t in texts]
    assert new[0] not in (secret, new[1]) and new[0].upper() == new[1] and new[2].lower() == new[0]
    assert len({new[3][at : at + 50] for at in range(0, 500, 50)}) == 10 and new[3] != new[4].lower()


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(8)
    return [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]


def test_dates_of_all_formats_are_replaced_and_stay_linked(spark):
    texts = ["born 12/05/1984.", "born 1984-05-12", "12.05.1984", "5/25/1984", "25/5/1984", "1984-05-25", "1871-02-03", "29.02.2000", "31/02/1984", "13/13/1984", "see /12/05/1984/", "1.2.3.1984"]
    new = replaced(spark, texts)
    assert all(a != b for a, b in zip(texts[:8], new[:8], strict=True)) and new[8:11] == texts[8:11]
    day, month, year = re.fullmatch(r"born (\d\d)/(\d\d)/(19\d\d)\.", new[0]).groups()
    assert new[1] == f"born {year}-{month}-{day}" and new[2] == f"{day}.{month}.{year}"
    month, day, year = new[3].split("/")
    assert new[4] == f"{day}/{month}/{year}" and new[5] == f"{year}-{int(month):02}-{int(day):02}"
    assert new[6].startswith("18") and new[7].startswith("29.02.20")


def test_no_two_days_of_a_century_meet_and_all_are_real(spark):
    first = datetime.date(1900, 1, 1)
    days = [(first + datetime.timedelta(i)).isoformat() for i in range(36524)]
    new = replaced(spark, days)
    assert set(new) == set(days)


def test_phone_numbers_and_one_letter_names(spark):
    texts = ["call (555) 010-4477 now", "+1 (555) 010-4477", "555-010-4477", "part 5555-010-4477"]
    new = replaced(spark, texts)
    number = re.sub("[^0-9]", "", new[0])
    assert number != "5550104477" and re.fullmatch(r"call \(\d{3}\) \d{3}-\d{4} now", new[0])
    assert re.sub("[^0-9]", "", new[1]) == "1" + number and new[2].replace("-", "") == number and new[3] == texts[3]
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    names = [t[0] for t in replaced(spark, [f"{c}@mail.example.com" for c in letters])]
    assert sorted(names) == sorted(letters) and all(a != b for a, b in zip(names, letters, strict=True))
    assert len({(letters.index(b) - letters.index(a)) % 36 for a, b in zip(letters, names, strict=True)}) > 10


def test_columns_with_clashing_names_and_very_long_texts(spark):
    text = "word " * 100_000 + "from 10.2.3.4"
    docs = spark.createDataFrame([(1, text, "a", "b", "c", 9)], "doc_id long, text string, _old string, _new string, __done string, n_replaced int")
    row = pseudonyms.pseudonymise(docs, "key").first()
    assert row.text[:500_005] == text[:500_005] and row.text != text
    assert (row._old, row._new, row["__done"], row.n_replaced) == ("a", "b", "c", 1)

"""Pseudonyms, decontamination, near copies and sharding, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasonwise.llm import decontamination, near_copies, pseudonyms, sharding

# Invented values of the formats looked for; none belongs to anybody.
PERSONAL = {
    "card": "4111111111111111",
    "card_spaced": "5500 0000 0000 0004",
    "ip": "10.1.2.3",
    "phone": "+1 (212) 555-0100",
    "ssn": "123-45-6789",
    "iban": "DE89 3704 0044 0532 0130 00",
    "date": "1984-02-29",
    "date_us": "12/25/2020",
    "email": "some.one@example.org",
    "secret": 'token = "0123456789abcdef0123456789abcdef01234567"',
}
HARMLESS = ["4111111111111112", "999.1.1.1", "2021-02-30", "000-12-3456", "DE88 3704 0044 0532 0130 00", "version 12", "a@b"]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r["text"] for r in pseudonyms.pseudonymise(docs, key).orderBy("doc_id").collect()]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    values = list(PERSONAL.values())
    texts = [f"See {v}, please." for v in values] + [f"Again {v}" for v in values]
    found = replaced(spark, texts)
    first, second = found[: len(values)], found[len(values) :]
    shape = lambda t: re.sub("[0-9]+" if t.count(".") == 3 else "[0-9a-z]", "x", t)
    for old, a, b in zip(values, first, second):
        new = a.removeprefix("See ").removesuffix(", please.")
        assert new != old and old not in a and b == f"Again {new}"
        # The name in an address keeps its length, not its dots.
        assert shape(new) == shape(old) or "@" in old and len(new) == len(old) and new.endswith("@example.org")
    new = dict(zip(PERSONAL, (a.removeprefix("See ").removesuffix(", please.") for a in first)))
    assert luhn(new["card"]) and luhn(new["card_spaced"]) and new["card"][0] == "4"
    assert all(int(p) < 256 for p in new["ip"].split("."))
    account = new["iban"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert new["date"].startswith("19") and new["phone"].startswith("+1 (")


def test_pseudonyms_leave_invalid_numbers_and_odd_texts(spark):
    odd = [*HARMLESS, None, "", "no numbers \x01 here \x02", "x" * 50_000]
    assert replaced(spark, odd) == odd
    assert replaced(spark, ["\x02\x03 4111111111111111 \x01"])[0].startswith("\x02\x03 4")


def test_pseudonyms_differ_by_value_and_key(spark):
    texts = [f"10.0.{i // 256}.{i % 256}" for i in range(600)]
    found = replaced(spark, texts)
    assert len(set(found)) == len(texts)
    assert replaced(spark, texts[:3], "other") != found[:3]


def test_neighbouring_numbers_are_told_apart(spark):
    pairs = ["4111111111111111 4111111111111111 10.0.0.1", "10.0.0.1 +1 (212) 555-0100 2020", "+1 (212) 555-0100 4111111111111111"]
    a, b, c = (t.split(" ") for t in replaced(spark, pairs))
    assert a[0] == a[1] == c[-1] != "4111111111111111" and a[2] == b[0] != "10.0.0.1"
    assert b[1:4] == c[:3] and b[4] == "2020"


def test_accounts_of_every_length_end_where_their_country_says(spark):
    # Specimen accounts from the banks' own guides; none belongs to anybody.
    accounts = [
        "AT61 1904 3002 3457 3201",
        "BE68 5390 0754 7034",
        "CZ65 0800 0000 1920 0014 5399",
        "ES91 2100 0418 4502 0005 1332",
        "HU42 1177 3016 1111 1018 0000 0000",
        "NO93 8601 1117 947",
        "PL61 1090 1014 0000 0712 1981 2874",
        "RO49 AAAA 1B31 0075 9384 0000",
        "SE45 5000 0000 0583 9825 7466",
    ]
    tails = ["", " BIC CAIXESBB", " 12", " ABC 4111111111111111"]
    found = replaced(spark, [a + t for a in accounts for t in tails])
    for i, account in enumerate(accounts):
        alone, *followed = found[i * len(tails) : (i + 1) * len(tails)]
        assert alone != account and alone[:2] == account[:2] and len(alone) == len(account)
        assert followed[:2] == [alone + t for t in tails[1:3]]
        assert followed[2].startswith(alone + " ABC 4") and "4111111111111111" not in followed[2]


def test_telephone_numbers_of_many_countries_end_with_their_last_digit(spark):
    # Made-up numbers in the usual spellings of their countries.
    numbers = ["+33 1 23 45 67 89", "+61 2 9876 5432", "+44 (0)20 7946 0958", "+7 495 123-45-67", "+49 30 901820", "+354 555 1234"]
    tails = ["", " 2024", ", 12"]
    found = replaced(spark, [n + t for n in numbers for t in tails])
    for i, number in enumerate(numbers):
        alone, *followed = found[i * len(tails) : (i + 1) * len(tails)]
        assert alone != number and re.sub("[0-9]", "0", alone) == re.sub("[0-9]", "0", number)
        assert alone.split(" ")[0] == number.split(" ")[0] and followed == [alone + t for t in tails[1:]]


def test_spellings_of_a_telephone_number_share_a_pseudonym(spark):
    # A made-up number; the last text has another number behind it.
    texts = ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+44 20 7946 0958 12"]
    plain, joined, home, followed = replaced(spark, texts)
    assert plain != texts[0] and joined == plain.replace(" ", "")
    assert home == plain.replace("+44 ", "+44 (0)") and followed == f"{plain} 12"


def test_dates_with_a_time_are_replaced(spark):
    day, moment = replaced(spark, ["1987-05-12", "1987-05-12T08:30"])
    assert day != "1987-05-12" and moment == f"{day}T08:30"


def test_a_card_after_a_code_like_an_account_is_found(spark):
    card, after_code = replaced(spark, ["4111 1111 1111 1111", "AT12 4111 1111 1111 1111"])
    assert after_code == f"AT12 {card}" and card != "4111 1111 1111 1111"


def test_pseudonym_count_replaces_a_column_of_its_name(spark):
    docs = spark.createDataFrame([("4111111111111111 10.0.0.1", "x")], "text string, n string")
    row = pseudonyms.pseudonymise(docs, "k", count="n").first()
    assert row["n"] == 2
    assert pseudonyms.pseudonymise(docs.limit(0), "k").count() == 0


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def overlap(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_contamination_equals_a_search_for_every_window(spark):
    draw = random.Random(3)
    vocabulary = ["A", "b", "É", "é", "c7", "dd", "ß"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 12, 5, 30, 30])] + [(7, None), (8, "--"), (9, "b b")]
    items.append((10, items[0][1]))
    docs = [text(60) for _ in range(20)] + [f"{text(9)}, {items[k][1].upper()}! {text(400)}" for k in range(7)] + [None, "", "b B b"]
    docs += docs[:3]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("n_hit", F.lit("clash"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.mark_contamination(table, bench).orderBy("doc_id").collect()
    assert len(found) == len(docs)
    for row, doc in zip(found, docs):
        n, hit, ids = overlap(doc, items)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (n, hit, ids)
        assert row["contaminated"] == (hit > 0 and 20 * hit >= n)
    kept = decontamination.drop_contaminated(table, bench)
    assert kept.columns == table.columns and kept.count() == sum(not r["contaminated"] for r in found)
    assert decontamination.drop_contaminated(table, bench.limit(0)).count() == len(docs)


def components(values):
    group = list(range(len(values)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2:
                x, y = top(i), top(j)
                group[max(x, y)] = min(x, y)
    return [top(i) for i in range(len(values))]


def test_near_copies_equal_all_pairs_even_where_thousands_are_alike(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64)]
    for _ in range(700):
        values.append(draw.choice(values) ^ 1 << draw.randrange(64) ^ draw.choice([0, 1 << draw.randrange(64)]))
    values += [draw.getrandbits(64) for _ in range(100)] + [0, 0, (1 << 64) - 1]
    rows = [(i, int(np.array([v], "u8").view("i8")[0])) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.with_group(table).collect()}
    assert [found[i] for i in range(len(values))] == components(values)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    docs = [(5, long), (2, long + " end"), (2, long + " end"), (None, long), (7, "something else entirely"), (8, None), (9, ""), (None, "alone here")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    kept = near_copies.drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 2, 7, 8]
    assert near_copies.drop_near_copies(table.limit(0)).count() == 0


def test_fingerprint_counts_every_run_of_words():
    assert near_copies.fingerprint(None) == near_copies.fingerprint(" \n") == 0
    assert near_copies.fingerprint("A  b\tC") == near_copies.fingerprint("a b c")
    assert near_copies.fingerprint("é") != near_copies.fingerprint("É")


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark):
    rows = [(i, f"text {i % 7}") for i in range(3000)] + [(None, None)] * 5 + [(4, "again")] * 3
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert len(found) == len(rows) and set(found["shard"]) == set(range(24))
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {24} and 60 < len(moved) < 200
    assert found[found["doc_id"] == 4]["shard"].nunique() == 1


def test_rows_follow_weights_and_move_only_into_what_grew(spark):
    before = [sharding.Shard("a", "a1", 0), sharding.Shard("a", "a2", 1), sharding.Shard("b", "b1", 2, 2.0), sharding.Shard("b", "b1", 3, 0.0)]
    after = [*before[:2], sharding.Shard("b", "b1", 2, 6.0), before[3]]
    ids = spark.range(8000)
    found = ids.select(sharding.place([F.col("id")], before).alias("x"), sharding.place([F.col("id")], after).alias("y")).toPandas()
    assert 0.46 < (found["x"] == 2).mean() < 0.54 and 0.71 < (found["y"] == 2).mean() < 0.79
    assert set(found[found["x"] != found["y"]]["y"]) == {2} and 3 not in set(found["x"])
    with pytest.raises(ValueError):
        sharding.place([F.col("id")], [before[3]])

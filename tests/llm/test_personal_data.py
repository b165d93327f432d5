"""Personal data against plain regular expressions with a loop over their matches.

All addresses, numbers and accounts here are made up for the test.
"""

import random
import re

from symseries.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()


def plain(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if passes(k, m[0])] for k, p in PATTERNS.items()}


def card(rng, n):
    head = "".join(rng.choices("0123456789", k=n - 1))
    return next(head + d for d in "0123456789" if luhn(head + d))


def made_up(rng):
    parts = ["a", "Z9", ".", "@", "-", "+", " ", "\n", "(", ")", "_", "é", "😀", "b.c", "1", "25", "255", "256", "0007", "x@y.z", "@q.r", "1.2.3.4", "+49 30 (123) 45-67", "9.9.9"]
    cards = [card(rng, n) for n in (16, 17, 19)]
    cards += [" ".join(c[i : i + 4] for i in range(0, len(c), 4)) for c in cards]
    return "".join(rng.choices(parts + cards, k=rng.randint(0, 40)))


def spans(row, kind):
    return [(s.start, s.end) for s in row[kind]]


def test_base_kinds_equal_plain_patterns(spark):
    rng = random.Random(11)
    texts = [None, "", *(made_up(rng) for _ in range(3000)), "1." * 20_000, "x@y.zz " * 4000, "+1 234 567 89\n" * 3000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(1, "", 0), (None, "a@b.c", 0)], "doc_id long, text string, more int").repartition(4)
    found = find_personal_data(df).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "a@b.c" if r.doc_id is None else texts[r.doc_id]
        assert {k: spans(r, k) for k in PATTERNS} == plain(text), repr(text)


def test_long_runs_take_linear_time(spark):
    texts = ["1" * 1_000_000, "a" * 1_000_000, "a." * 500_000 + "@", "+1" + " " * 1_000_000]
    row = find_personal_data(spark.createDataFrame([(1, " ".join(texts))], "doc_id long, text string")).first()
    assert not any(row[k] for k in PATTERNS)


def test_checksums_and_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB82WEST12345698765432", "GB83WEST12345698765432", "DE89370400440532013000",
             "Her social security number is 123-45-6789.", "part 123-45-6789", "amex 378282246310005", "order 378282246310005"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], round(s.score, 1)) for s in r.more] for r in find_personal_data(df).collect()}
    assert found == {0: [("iban", "GB82 WEST 1234 5698 7654 32", 1.2)], 1: [("iban", texts[1], 0.8)], 2: [], 3: [("iban", texts[3], 0.8)],
                     4: [("ssn", "123-45-6789", 0.6)], 5: [], 6: [("short_card", "378282246310005", 0.6)], 7: []}


def test_account_numbers_end_where_their_country_says(spark):
    accounts = ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO9386011117947", "MT84MALT011000012345MTLCAST001S"]
    around = [("IBAN ", " BIC DEUTDEFF"), ("", " 2024 EUR 100"), ("AT61 ", " A"), ("é😀 ", " "), ("", " DE89370400440532013000 ")]
    cases = [(before, account, after) for account in accounts for before, after in around]
    df = spark.createDataFrame([(i, "".join(c)) for i, c in enumerate(cases)], "doc_id long, text string")
    for r in find_personal_data(df).collect():
        before, account, after = cases[r.doc_id]
        text = "".join(cases[r.doc_id])
        found = [text[s.start : s.end] for s in r.more if s.kind == "iban"]
        assert found == [account, *(["DE89370400440532013000"] if "DE89370400440532013000" in after else [])], text


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0

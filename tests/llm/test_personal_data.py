"""Personal data: strict spans against plain regular expressions, and what the trees add."""

import random
import re

from flowcube.llm import personal_data
from tests.llm.corpus import documents, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_sum(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def strict_spans(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for found in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", found.group())
            right = {
                "email": True,
                "ip": kind != "ip" or all(int(x) < 256 for x in found.group().split(".")),
                "card": 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                spans.append((found.start(), order, f"{kind}:{found.start()}:{found.end()}"))
    return ",".join(span for *_, span in sorted(spans))


def invented(draw):
    """A card number, a phone number and an address, all made up."""
    card = "4" + "".join(draw.choices("0123456789", k=14))
    card += next(d for d in "0123456789" if luhn_sum(card + d) % 10 == 0)
    phone = f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    return card, phone, ".".join(str(draw.randrange(1, 255)) for _ in range(4))


# All numbers and addresses here are made up for the test.
ODD = [
    "a@b.c@d.e x_a@b.c_d@e.f", "1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1", "\x01a@b.c\x01 x", "4111 1111 1111 1111", "9" * 5000,
    "é@b.c 😀 a+b@c-d.e-f.gh. ", "+1 (2)", "+44 20 7946 0958, 1", "5 4111111111111111", "4111111111111111-", None, "", "a." * 900 + "@x.y",
    "+" * 50 + "123456789", "12 " * 300, "$1 \\1 a@b.cd",
    "+49 30 12 34 56 78", "+1 2 3 4 5 6 7 8 9",
]


def test_strict_spans_match_plain_expressions(spark):
    got = personal_data.find_personal_data(documents(spark, ODD).selectExpr("*", "lang as spans")).collect()
    assert {r.doc_id: r.base_spans for r in got} == {i: strict_spans(t) for i, t in enumerate(ODD)}
    for row in got:
        counts = [row.n_email, row.n_ip, row.n_card, row.n_phone]
        assert counts == [row.base_spans.count(kind) for kind in PATTERNS]
        assert {*filter(None, row.base_spans.split(","))} <= {*row.spans.split(",")}
    assert personal_data.find_personal_data(documents(spark, ODD).limit(0)).count() == 0


def test_numbers_that_run_into_others_are_found(spark):
    draw = random.Random(7)
    texts, planted = [], {}
    for i in range(300):
        card, phone, address = invented(draw)
        wrong = card[:-1] + str((int(card[-1]) + 1) % 10)
        if i % 3:
            texts.append(f"{sentence(i, 9)} {card} {sentence(-i, 3)} {phone} so {address} or {wrong} {sentence(i + 0.5, 5)}")
        else:
            texts.append(f"{sentence(i, 9)} {phone} {card} {sentence(-i, 5)}")
            planted[i] = {phone, card}
    texts += [sentence(("clean", i), 60) for i in range(50)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}

    def matches(i):
        spans = [span.split(":") for span in got[i].spans.split(",") if span]
        return {texts[i][int(a) : int(b)] for _, a, b in spans}

    caught = sum(len(planted[i] & matches(i)) for i in planted)
    assert sum(got[i].base_spans == "" for i in planted) > 90 and caught >= 0.95 * 2 * len(planted)
    assert all(got[i].spans == "" for i in range(300, 350))
    assert sum(got[i].spans != got[i].base_spans for i in range(300) if i % 3) <= 4

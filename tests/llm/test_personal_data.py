"""Personal data compared with plain pattern searches, and weak signs that agree. All names,
numbers and addresses are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tillaudit.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()
            if good:
                found.append((rank, m.start(), m.end(), kind))
    return found


PARTS = ["a.b@c-d.example.com", "x@y.z_q@w.example.org", "@", "1.2.3.4", "999.1.1.1.1.2", "010.020.0255.000001", "4539578763621486",
         "4539-5787 6362 1486", "4539--5787636214861", "+1 (017) 555-7713", "+49.30.1234-567", "+1", "é", "Ünï", "\n", " ", " ", ",", "-", "7", "ab",
         "1234567890123456789", "4111111111111111 0", "user%+1@", "\U0001f600"]


def test_sure_kinds_equal_plain_searches(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(500)]
    texts += [None, "", "x" * 100_000, "7" * 60_000, "1 " * 30_000, "a@b.c " * 9_000, "a@b" + ".c" * 30_000, *texts[:3]]
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    rows = personal_data.find_personal_data(frame).collect()
    assert len(rows) == len(texts) and {r["kind"] for r in rows} == {"kept"}
    for row in rows:
        base = [tuple(s) for s in row["spans"] if s["kind"] in personal_data.BASE]
        assert base == plain_spans(texts[row["doc_id"]]), texts[row["doc_id"]][:200]
    assert personal_data.find_personal_data(frame.limit(0)).count() == 0


def test_agreeing_signs_add_names_and_numbers(spark):
    rng = random.Random(7)
    prose = lambda: " ".join(rng.choices("we saw the old house near a river and went home".split(), k=20))
    texts = []
    for i in range(300):
        person = f"{rng.choice(personal_data.GIVEN_NAMES)} {rng.choice(['Miller', 'Weber', 'Garcia', 'Durand'])}"
        texts.append([
            f"{prose()} signed Mr {person}, mail p{i}@mail.example.com, tel (030) 1234-{1000 + i}. {prose()}",
            f"{prose()} the United Museum was shut, order 1234567{90000000 + i} {prose()}",
            prose(),
        ][i % 3])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in personal_data.find_personal_data(frame).collect()}
    assert all(len(got[i]) == 3 and "(030)" in got[i][-1] for i in range(0, 300, 3))
    assert all(got[i] == [] for i in range(300) if i % 3)


def test_reliable_labelers_outweigh_an_unreliable_one():
    # Three labelers agree with the hidden truth, the fourth votes at random.
    groups = [{"kind": "name", "form": v, "listed": v, "context": v, "nearby": w, "size": 2, "opens": False, "n": n}
              for v, n in ((1, 50), (-1, 500)) for w in (1, 0)]
    chances = personal_data.label_chances(groups)
    assert min(chances[:2]) > 0.9 and max(chances[2:]) < 0.1
    weights = personal_data.fit_span_classifier(groups, chances)
    scores = [sum(weights[f] for f in personal_data._features(g)) for g in groups]
    assert min(scores[:2]) > 0 > max(scores[2:])


def test_card_numbers_pass_the_checksum(spark):
    rng = random.Random(8)
    numbers = ["".join(rng.choices("0123456789", k=rng.randint(1, 19))) for _ in range(300)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", personal_data.passes_luhn(F.col("n")).alias("ok")).collect()
    assert all(r["ok"] == luhn(r["n"]) for r in rows)

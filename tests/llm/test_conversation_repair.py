"""Repair of conversations: the grammar, the cheapest edits and the repaired turns."""

import random
from itertools import product as combinations

from starmart.llm.conversation_repair import (
    Rope,
    cheapest_repairs,
    re_pair,
    repair_conversations,
)

# All turns here are made up for the tests.


def is_sound(roles: str) -> bool:
    pairs = roles[1:] if roles[:1] == "s" else roles
    return not roles or bool(pairs) and pairs == "ua" * (len(pairs) // 2)


def every_repair(symbols: str, insertions: int = 3):
    """Cost and edits of every way to repair ``symbols`` with few insertions per gap."""
    options = []
    for symbol in symbols:
        edits = [("", 3, "D")]
        if symbol != "x":
            extra = symbol.isupper()
            edits += [(symbol.lower(), extra, "K"), ("u", 2 + extra, "R"), ("a", 2 + extra, "R")]
        options.append(edits)
    gaps = ["".join(roles) for size in range(insertions) for roles in combinations("ua", repeat=size)]
    for chosen in combinations(*options):
        for added in combinations(gaps, repeat=len(symbols) + 1):
            roles, edits, cost = added[0], "I" * len(added[0]), 2 * len(added[0])
            for (role, price, edit), more in zip(chosen, added[1:]):
                roles, edits, cost = roles + role + more, edits + edit + "I" * len(more), \
                    cost + price + 2 * len(more)
            if is_sound(roles):
                yield cost, edits


def test_repairs_are_the_cheapest_of_all():
    texts = ["".join(t) for size in range(3) for t in combinations("suaoUAx", repeat=size)]
    texts += ["uua", "aau", "sxa", "uxx", "saU"]
    assert cheapest_repairs(texts) == [min(every_repair(text)) for text in texts]


def test_grammar_spells_its_texts():
    generator = random.Random(3)
    texts = ["".join(generator.choices("uaU", k=generator.randrange(40))) for _ in range(50)]
    texts += ["", "u" * 33, "ua" * 50]
    grammar = re_pair(texts)

    def spell(symbol: int) -> str:
        if symbol < len(grammar.letters):
            return grammar.letters[symbol]
        return "".join(map(spell, grammar.rules[symbol - len(grammar.letters)]))

    assert ["".join(map(spell, string)) for string in grammar.strings] == texts
    assert all(len(string) < 12 for string in grammar.strings[-2:])


def test_long_ropes_compare_like_texts():
    generator = random.Random(5)

    def rope(text: str) -> Rope:
        built = Rope("")
        while text:
            size = generator.randrange(1, 50)
            built, text = built + Rope(text[:size]), text[size:]
        return built

    for _ in range(200):
        first = "".join(generator.choices("DIK", weights=[1, 1, 50], k=300))
        at = generator.randrange(300)
        second = first[:at] + generator.choice("DIKR") + first[at + 1:]
        assert (rope(first) < rope(second)) == (first < second)
        assert str(rope(first)) == first


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"),
        (1, 1, "user", "Hello?", "x"), (1, 4, "assistant", "Hi", "x"),
        (2, None, None, None, None), (None, 3, "user", "Anyone?", "x"),
        (None, 4, "assistant", "Yes. ", "x"),
    ], "conv_id int, turn int, role string, text string, place string")
    report, repaired = repair_conversations(turns)
    assert {tuple(row) for row in report.collect()} == {
        (1, 2, 0, 1, 1, 1, 4, "KKDK"), (2, 0, 1, 0, 0, 0, 3, "D"), (None, 0, 0, 0, 0, 0, 0, "KK")}
    assert {tuple(row) for row in repaired.collect()} == {
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi"),
        (None, 1, "user", "Anyone?"), (None, 2, "assistant", "Yes. ")}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    report, repaired = repair_conversations(turns)
    assert report.isEmpty() and repaired.isEmpty()

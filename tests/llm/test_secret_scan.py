"""Values in a sensitive context. All credentials here are made up for the tests."""

import random
import string

from panelspark.llm import secret_scan

SECRET = "Zx8Qp2Lw9Vb4Nt7Rk3Ys6"


def novel(text):
    return [text[s.start:s.end] for s in secret_scan.scan(text) if secret_scan.KINDS[s.kind] == "novel"]


def test_repeated_secret_is_found_at_each_place():
    line = f"the credential is >{SECRET}\n"
    assert novel(line * 3) == [SECRET] * 3
    assert novel(f"{line}connect with {SECRET}, then wait") == [SECRET]
    assert novel(f"the credential is {SECRET}. Use {SECRET} here") == [f"{SECRET}."]
    for gap in range(2020, 2060):  # a copy across the edge of the surroundings
        assert novel(SECRET + " " * gap + line) == [SECRET]


def test_every_value_within_reach_is_measured():
    assert SECRET in novel(f"credential production-database {SECRET}")
    assert novel(f"credential deadbeefdeadbeef {SECRET}") == [SECRET]
    assert novel(f"private configuration={SECRET}") in ([SECRET], [f"configuration={SECRET}"])
    assert novel(f"credential\n{SECRET}") == novel(f"credential {'.' * 25} {SECRET}") == []
    assert novel("auth=" * 50_000) == []


def test_long_random_values_are_novel():
    rng = random.Random(3)
    for alphabet in (string.ascii_letters + string.digits + "+/", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.digits):
        for length in (12, 40, 100, 256, 700, 3200, 20_000):
            value = "".join(rng.choices(alphabet, k=length))
            for text in (f"the signature is >{value}\n", f"the signature is >sk-{value}\n"):
                assert [(s.start, s.end) for s in secret_scan.novel_spans(text, [])] == [(18, len(text) - 1)]
    for repeated in ("-", "x", "0", "ab", "0123456789ABCDEF"):
        assert novel(f"the signature is >{repeated * 200}\n") == []

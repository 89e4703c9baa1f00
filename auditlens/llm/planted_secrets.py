"""Made-up secrets and harmless look-alikes, planted in real text to train the tagger of the secret scan.

Real texts name no secrets that fixed patterns miss, so the tagger would only learn to repeat the patterns.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

NAMES = ("pwd", "pass", "passphrase", "credential", "credentials", "auth", "auth_key", "private_key", "access_key", "signing_key", "client_key", "pin")


def _drawn(draw: Random, letters: str, least: int, most: int) -> str:
    return "".join(draw.choices(letters, k=draw.randint(least, most)))


def secret(draw: Random) -> list[str]:
    """The words of one secret: a value that no one would write by chance, or a shorter one behind a telling name."""
    kind = draw.randrange(7)
    if kind == 0:  # a short prefix names the issuer
        value = _drawn(draw, ascii_lowercase, 2, 4) + draw.choice("_-") + _drawn(draw, ascii_letters + digits, 20, 48)
    elif kind == 1:  # a signed token in three parts
        value = ".".join(_drawn(draw, ascii_letters + digits + "-_", *size) for size in ((16, 40), (24, 120), (24, 64)))
    elif kind == 2:
        value = _drawn(draw, ascii_letters + digits + "+/", 28, 88) + "=" * draw.randrange(3)
    elif kind == 3:
        value = _drawn(draw, digits + "ABCDEF", 24, 64)
    elif kind == 4:
        value = _drawn(draw, ascii_letters + digits, 24, 48)
    else:
        value = _drawn(draw, ascii_letters + digits + draw.choice(("", "!#$%&*@_-")), 8, 18)
    value = draw.choice(("{}", "{}", '"{}"', "'{}'", "{}.", "{},")).format(value)
    if kind < 5 and draw.random() < 0.5:
        return [value]
    name = draw.choice(NAMES)
    name = draw.choice((name, name.upper(), name.capitalize()))
    return draw.choice(([f"{name}:", value], [name, "=", value], [f"{name}={value}"], [name, ":", value]))


def look_alike(draw: Random) -> list[str]:
    """Words that look unusual but give nothing away: addresses, numbers, dates, paths, identifiers, or a telling name in prose."""
    word, other = _drawn(draw, ascii_lowercase, 3, 10), _drawn(draw, ascii_lowercase, 2, 9)
    number = _drawn(draw, digits, 1, 4)
    return draw.choice((
        [f"{word}.{other}{number}@{other}.example.com"],
        [f"https://www.{word}.example/{other}/{number}/{word}-{other}.html?id={number}"],
        [f"/usr/{word}/{other}/{word}_{other}{number}.txt"],
        [".".join(_drawn(draw, digits, 1, 3) for _ in range(4))],
        [_drawn(draw, digits, 5, 20)],
        [f"20{_drawn(draw, digits, 2, 2)}-0{draw.randint(1, 9)}-1{draw.randrange(10)}T1{draw.randrange(10)}:3{draw.randrange(10)}:00Z"],
        [f"+{number}-{_drawn(draw, digits, 3, 3)}-{_drawn(draw, digits, 4, 7)}"],
        ["-".join(_drawn(draw, digits + "abcdef", n, n) for n in (8, 4, 4, 4, 12))],
        [word + other.capitalize() + word.capitalize() + number],
        [f"{word}_{other}_{word}", "=", f"{other}({number})"],
        [_drawn(draw, ascii_uppercase, 2, 4) + "-" + number], [f"{other.capitalize()}{word.capitalize()}'s"],
        [word[0], "=", f"{other}.{word}(({number[0]},{number}));"],
        ["the", draw.choice(NAMES), word], [draw.choice(NAMES).capitalize(), "and", other], [f"{word}:", other], [word, "=", number]))

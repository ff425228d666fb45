"""Synthetic training passages with PII formats that the regex patterns miss, and with hard negatives.

All values are randomly generated from the formats below, so none is taken from a real person.
"""

import random
import re
from collections.abc import Iterator

from barlytics.llm.pii_features import TITLES
from barlytics.llm.pii_patterns import Span, luhn_sum

# "#" is a random digit and a placeholder in braces is a random value of that type.
# "{check}" is a valid Luhn check digit and "{typo}" is an invalid one.
FORMATS = {
    "email": (
        "{word}@{word}.{tld}",
        "{word}.{word}@{word}.{word}.{tld}",
        "{word}.##@{word}#.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} [at] {word} [dot] {tld}",
        "{word} (at) {word} (dot) {tld}",
        "{word}(at){word}.{tld}",
        "{word}.{word}[at]{word}.{tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}[.]{byte}[.]{byte}[.]{byte}",
        "2###:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
    ),
    "card": (
        "###############{check}",
        "#### #### #### ###{check}",
        "####-####-####-###{check}",
        "####.####.####.###{check}",
        "3### ###### ####{check}",
        "3#############{check}",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    "person": ("{Word}", "{Word} {Word}", "{Word} {Word}-{Word}"),
}
HARD_NEGATIVE_FORMATS = (
    "#",
    "##",
    "####",
    "#######",
    "#.#",
    "#.##.#",
    "##.##%",
    "##:##",
    "##:##:##",
    "#,###,###.##",
    "20##-0#-1#",
    "1#.0#.20##",
    "1#/0#/19##",
    "19##-20##",
    "(20##)",
    "## ## ###",
    "978-#-###-#####-#",
    "9##.{byte}.{byte}.3##",
    "###############{typo}",
    "#### #### #### ###{typo}",
    "3### ###### ####{typo}",
    '"{hex}{hex}{hex}{hex}#"',
    "{word}##",
    "@{word}",
    "{Word} {Word} #",
)
# Context words that may precede each kind of PII, and the punctuation that may follow any value.
CONTEXT_CUES = {
    "email": ("email", "E-Mail:", "write to"),
    "ip": ("IP", "address", "host"),
    "card": ("card", "Karte", "carte", "tarjeta"),
    "phone": ("call", "phone:", "Tel.", "fax"),
}
TRAILING_PUNCTUATION = ("", "", "", ".", ",", ";", "!", ")")
FILLER_TEMPLATES = (
    "{word}",
    "{word}",
    "{word}",
    "{word},",
    "{word}.",
    "{Word}",
    "{Word}.",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es")


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfghklmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "{word}": lambda: _random_word(rng),
        "{Word}": lambda: _random_word(rng).title(),
        "{tld}": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "{byte}": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "{hex}": lambda: f"{rng.getrandbits(16):04x}",
    }
    value = re.sub(
        "|".join(map(re.escape, generators)),
        lambda match: generators[match[0]](),
        template,
    )
    check = -luhn_sum([int(digit) for digit in value + "0" if digit.isdigit()])
    return value.format(check=check % 10, typo=(check + rng.randint(1, 9)) % 10)


def _random_filler_words(rng: random.Random) -> list[str]:
    return [
        _fill_template(rng.choice(FILLER_TEMPLATES), rng)
        for _ in range(rng.randrange(4))
    ]


def generate_passages(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield passages with ground-truth spans. Each has one or two values, about 40% of which are hard negatives."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2))):
            kind = rng.choice([*FORMATS, None, None, None])
            if kind == "person":
                cue = [rng.choice(TITLES) + rng.choice((".", ""))]
            else:
                cue = (
                    [rng.choice(CONTEXT_CUES[kind])]
                    if kind and rng.random() < 0.3
                    else []
                )
            text += "".join(f"{word} " for word in [*_random_filler_words(rng), *cue])
            value = _fill_template(
                rng.choice(FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), rng
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{rng.choice(TRAILING_PUNCTUATION)} "
            end_of_value = len(text)
            text += f"{_random_word(rng)} "
        yield (
            text[:end_of_value]
            if rng.random() < 0.2
            else text + " ".join(_random_filler_words(rng))
        ), spans

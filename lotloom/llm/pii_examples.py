"""Synthetic labelled sentences for training the PII span model when no annotated corpus is available.

All names, numbers and keys are randomly generated. PII values and hard negatives are inserted into filler text, with
and without a preceding cue word.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from lotloom.llm.pii_spans import (
    PII_CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Each template placeholder expands to a random character from its alphabet; ~ expands to a random word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "§": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Templates that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~## AT ~ DOT co DOT uk",
        "~é@~.fr",
        "~ @ ~.de",
    ],
    "ip": [
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
        "fe80::&&&&:&&&&:&&&&",
        "2a0#:&&&&::&&",
    ],
    "card": [
        "%###############",
        "4###############",
        "%### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "+1 (###) ###-####",
        "+%# #########",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE00##################",
        "FR00 #### #### #### #### #### ###",
        "GB00 BANK #### #### #### ##",
    ],
    "secret": [
        prefix + ("^" * 16 if prefix.isupper() else "#" + "*" * 31)
        for prefix in KEY_PREFIXES
    ],
}
# Templates that may or may not be PII, depending on the preceding words.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["%#########", "###-####", "0%# #######", "0%### ######"],
    "national_id": ["#########", "### ## ####"],
    "secret": ["&" * 18, "&" * 32, "&" * 40, "*" * 10, "*" * 24, "~~##", "~~!#"],
}
_NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "20##0%2#",
        "19##-20##",
        "1#:3#:4#",
        "20##-0%-2# 1#:4#",
        "17###########",
    ),
    *(
        "%.#.##.####",
        "% ### ###",
        "%#.###.###",
        "%#####.##",
        "0.########",
        "978-#-##-######-#",
        "### ### ### ### ###",
    ),
    *(
        "19## 19## 20## 20##",
        "%# %# %# %# %#",
        "https://~.org/~/~-####",
        "~_~_~_v#",
        "~: ~~",
        "~=~~",
        "~ = ~(~)",
    ),
    *(
        "~ at ~ dot ~~",
        "AB##############",
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "~-~-~-20##",
        "~~~~",
        "~~~~~",
    ),
]
# Non-secrets that can follow a secret's cue word in prose or code: words, identifiers, calls and placeholders.
_NON_PII_AFTER_CUE_TEMPLATES = [
    *(
        "~~",
        "~~",
        "~~~",
        "~~~~",
        "~-~~",
        "§~~",
        "§~§~",
        "~§~",
        "~~)",
        "~~:",
        "~/~~",
        "/~/~.~",
        "``~~``",
    ),
    *(
        "~_~",
        "~~_~",
        "~_~_~~",
        "_~_~)",
        "~.~~",
        "~.~_~",
        "~._~.~~",
        "§~.§~",
        "~(~)",
        "~~()",
        "~.~_~()",
        "~_~(~",
    ),
    *(
        "~.~(",
        "~.~(#)",
        "~~[#]",
        "~[~]",
        "~.~[-#]",
        "~(~[#])",
        "${~_~}",
        "$~_~",
        "<~-~>",
        "{~~}",
        "xxxxxxxx",
    ),
]
_SYLLABLES = "the an in er on re sch ung eau ment ción ado st ly nd ou qu tion ing es it ar th wh".split()


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows, each with a sentence in ``text`` and its ground-truth ``spans``."""
    rng = random.Random(seed)
    rows = [_generate_sentence(rng) for _ in range(count)]
    return spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice([1, 1, 2])):
        kind, prefix, value = _generate_item(rng)
        quote = '"' if prefix.endswith('"') else ""
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += (
            prefix
            + value
            + quote
            + rng.choice([" ", " ", " ", ", ", ". ", ".\n"])
            + _generate_filler(rng)
        )
    return (text.upper() if rng.random() < 0.15 else text).rstrip(), spans


def _generate_item(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random item's PII kind (``None`` for a negative example), cue prefix and value."""
    kind = rng.choice([*KINDS, "phone", "card", "secret", "secret"])
    draw = rng.random()
    if draw < 0.3:
        templates, cues = _UNAMBIGUOUS_TEMPLATES[kind], []
    elif draw < 0.55:
        templates = _UNAMBIGUOUS_TEMPLATES[kind] + 2 * _AMBIGUOUS_TEMPLATES.get(
            kind, []
        )
        cues = PII_CUES[kind]
    elif draw < 0.7 and kind in _AMBIGUOUS_TEMPLATES:
        kind, templates, cues = (
            None,
            _AMBIGUOUS_TEMPLATES[kind],
            rng.choice([NON_PII_CUES, []]),
        )
    elif draw < 0.7:
        kind, templates, cues = (
            None,
            [*_NON_PII_TEMPLATES, *["#" * 16] * 8],
            NON_PII_CUES,
        )
    elif draw < 0.85:
        kind = None
        templates = _NON_PII_AFTER_CUE_TEMPLATES
        cues = PII_CUES["secret"]
    else:
        kind = None
        templates = _NON_PII_TEMPLATES
        cues = []
    prefix = (
        rng.choice(cues) + rng.choice([" ", ": ", "=", ' = "', " is ", " no. "])
        if cues
        else ""
    )
    return (
        kind,
        prefix,
        _with_check_digits(rng, kind, _fill_template(rng, rng.choice(templates))),
    )


def _with_check_digits(rng: random.Random, kind: str | None, value: str) -> str:
    """Set valid check digits on all IBANs but only half of the cards, since a mistyped card number is still PII."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_filler(rng: random.Random) -> str:
    return _fill_template(rng, "~ " * rng.randrange(5))

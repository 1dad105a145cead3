"""Generate labelled examples for the tagger by inserting synthetic values between corpus words.

Every value is randomly generated from a format template. None is real PII or a working credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from daytally.llm.char_tagger import LabelledText
from daytally.llm.pii_patterns import Span

# In a format, {d4} expands to four digits and {l2-9} to between two and nine lowercase letters.
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase + "aeiounrst" * 2,
    "u": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "m": string.ascii_letters + string.digits * 2,
    "s": " ",
    "p": "!#$%&*+-./:;<=>?_|~",
    "n": "\n",
    "w": "éüñçßдляэтоΩαβ中文字。，«»—…€\t",
}
PII_FORMATS = {
    "email": (
        "{l2-10}@{l3-9}.{l2-3}",
        "{l1-8}.{l2-10}@{l3-9}.{l2-3}",
        "{l2-9}.{d1-4}@{l3-6}{d0-2}.{l3-9}.{l2-3}",
        "{l2-8}_{l2-8}{d0-3}@{l3-7}-{l2-6}.{l2-3}",
        "{l3-9} [at] {l3-9} [dot] {l2-3}",
        "{l3-9}(at){l3-9}.{l2-3}",
    ),
    "ip": (
        "{d1-3}.{d1-3}.{d1-3}.{d1-3}",
        "1{d2}.{d2-3}.{d1-3}.{d1-3}",
        "{x4}:{x3-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}",
    ),
    "card": (
        "{d15-16}",
        "{d16}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "{d4} {d6} {d5}",
    ),
    "phone": (
        "+{d1-2} ({d3}) {d3}-{d4}",
        "+{d1-3} {d2-3} {d3-4} {d4}",
        "+{d10-12}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "0{d2-3} {d3-4} {d4}",
        "0{d1} {d2} {d2} {d2} {d2}",
    ),
    "id_number": (
        "{d3}-{d2}-{d4}",
        "{u2}{d2} {d4} {d4} {d4} {d4} {d2-4}",
        "{u2}{d20-22}",
    ),
    "secret": ("{x32}", "{x40}", "{x48-64}", "{m24-44}", "{l2-3}_{m24-40}"),
}
NON_PII_FORMATS = (
    *(
        "{d1-2}",
        "{d3-4}",
        "{d5-7}",
        "{d1-3},{d3}",
        "{d1-3},{d3},{d3}",
        "{d1-2}.{d1-5}",
        "{d1-2}%",
    ),
    *(
        "20{d2}-0{d1}-{d2}",
        "{d1-2}/{d1-2}/20{d2}",
        "{d2}.0{d1}.19{d2}",
        "19{d2}-20{d2}",
        "({d4})",
    ),
    *(
        "{d1-2}:{d2}",
        "{d2}:{d2}:{d2}",
        "${d1-4}.{d2}",
        "+{d1-3}",
        "{d1-3}-{d1-3}",
        "{d1-3}{l1-3}",
    ),
    *(
        "{d1}.{d1}",
        "v{d1}.{d1-2}.{d1-2}",
        "{d1}.{d1-2}.{d1}",
        "{u1-3}{d1-3}",
        "{u2}-{u2-4}",
    ),
    *(
        "{d1-2}, {d1-4}, {d1-3}",
        "{d1-2} {u1}{l2-8} {d4}",
        "[{d1-2}]",
        "({l2-8})",
        "@{l3-9}",
    ),
    *(
        "https://{l3}.{l3-9}.{l3}/{l2-9}",
        "{l3-9}.{l2-3}",
        "{l2-8}_{l2-8}",
        "{l2-7}{u1}{l2-7}",
    ),
    *(
        "{l1-9} {l1-9} {l1-9}",
        "{u1}{l2-9}",
        "{l12-40}",
        "{u2-12} {u2-20}",
        "{l2-8}-{l2-8}",
    ),
    *("[{l3-12}]", "{l2-9}({l3-9}{d0-1})", "{l2-8}.{l2-8}_{l2-8}", "{l4-12}{d1-2}"),
    *(
        "{p1-6}",
        "{s2-20}",
        "{n1-40}",
        "{w2-20}",
        "{l2-8} = {d1-3}",
        '{l2-8} = "{l2-9}"',
    ),
)
_CONTEXT_FORMATS = (
    *(" {} ",) * 8,
    *(
        " {}. ",
        " {}, ",
        " {}.\n",
        "\n{} ",
        " {}\n",
        " ({}) ",
        " <{}> ",
        ": {} ",
        "={} ",
    ),
    *(' = "{}" ', " '{}' ", " {}!! ", " {}{p1-3} "),
)
_PLACEHOLDER = re.compile(r"\{([a-z])(\d+)(?:-(\d+))?\}")
_VALUES_PER_EXAMPLE = 8
_MAX_WORDS_BETWEEN = 6
_UPPER_CASE_FRACTION = 0.05


def generate_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[LabelledText]:
    """Yield examples that interleave words from `texts` with synthetic PII and hard negatives."""
    rng = random.Random(seed)
    words = re.sub(r"[0-9@]", "", " ".join(texts)).split()
    for _ in range(count):
        text, spans = "", []
        for _ in range(_VALUES_PER_EXAMPLE):
            kind = rng.choice(list(PII_FORMATS)) if rng.random() < 0.4 else None
            value = _fill_template(
                rng.choice(PII_FORMATS.get(kind, NON_PII_FORMATS)), rng
            )
            value = value.upper() if rng.random() < _UPPER_CASE_FRACTION else value
            prefix, suffix = _fill_template(rng.choice(_CONTEXT_FORMATS), rng).split(
                "{}"
            )
            start = rng.randint(0, len(words))
            text += (
                " ".join(words[start : start + rng.randint(1, _MAX_WORDS_BETWEEN)])
                + prefix
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix
        yield LabelledText(text, spans)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet_key, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet_key], k=length))

    return _PLACEHOLDER.sub(expand_placeholder, template)

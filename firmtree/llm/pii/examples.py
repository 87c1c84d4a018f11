"""Generate synthetic labelled training examples from an unlabelled corpus.

Corpus excerpts provide the context, and the regex patterns label any PII they already contain.
Synthetic values are inserted in many formats, along with hard negatives that only resemble PII.
"""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, digits

from firmtree.llm.pii.patterns import Span, luhn_remainder, pattern_spans
from firmtree.llm.pii.training import EXAMPLE_CHARS, LabelledText

# Placeholders: # is a digit, X a hex digit, B a number from 0 to 255, W a word, M a mailbox
# and T a top-level domain. Templates under None are negative (non-PII) examples.
PII_TEMPLATES = {
    "email": (
        "M@W.T",
        "M@W#.W.T",
        "M [at] W [dot] T",
        "M[at]W[dot]T",
        "M(at)W.T",
        "M (at) W.T",
        "M at W dot T",
        "M@W[.]T",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXX:XXXX:XXXX",
        "2XXX:XXX::XXXX:XXXX",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    None: (
        "####-##-##",
        "##.##.####",
        "##/##/#### ##:##:##",
        "version #.##.#",
        "#.#",
        "(####)",
        "####-####",
        "$#,###,###.##",
        "no. ######",
        "isbn ###-#-##-######-#",
        "B",
        "@W",
        "at W",
        "www.W.T/W",
        'W = "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX"',
    ),
}
_MAILBOX_TEMPLATES = ("W", "W.W", "W_W", "W##", "W.##")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "io")
_LEFT_DELIMITERS = (" ", " ", " ", " ", "\n", ": ", " <", ' "')
_RIGHT_DELIMITERS = (" ", " ", " ", "\n", ". ", ", ", "> ", '" ', "! ")
_PLAIN_SHARE = 0.15


def make_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[LabelledText]:
    """Generate ``count`` short labelled texts, using random words if the excerpts have none."""
    rng = random.Random(seed)
    words = re.findall(r"\b[a-z]{2,9}\b", " ".join(excerpts)[: 100 * count])
    words += ["".join(rng.choices(ascii_lowercase, k=3 + n % 6)) for n in range(count)]
    excerpts = [
        *(excerpt for excerpt in excerpts if excerpt.strip()),
        " ".join(words[-200:]),
    ]
    return [_make_example(rng, rng.choice(excerpts), words) for _ in range(count)]


def _make_example(rng: random.Random, excerpt: str, words: list[str]) -> LabelledText:
    start = rng.randrange(max(len(excerpt) - EXAMPLE_CHARS, 1))
    if rng.random() < _PLAIN_SHARE:
        return _slice_excerpt(excerpt, start, EXAMPLE_CHARS)
    kind = rng.choice(list(PII_TEMPLATES))
    value = _fill_template(rng, rng.choice(PII_TEMPLATES[kind]), words)
    if kind == "card":
        value = value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
        )
    prefix = rng.choice(_LEFT_DELIMITERS)
    suffix = rng.choice(_RIGHT_DELIMITERS)
    spans = [Span(kind, len(prefix), len(prefix + value))] if kind else []
    context_chars = max(EXAMPLE_CHARS - len(prefix + value + suffix), 0)
    left_chars = rng.randint(0, context_chars)
    return _concat_labelled_texts(
        _slice_excerpt(excerpt, start, left_chars),
        LabelledText(prefix + value + suffix, spans),
        _slice_excerpt(excerpt, start + left_chars, context_chars - left_chars),
    )


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "X": lambda: rng.choice(digits + "abcdef"),
        "B": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "W": lambda: rng.choice(words),
        "M": lambda: _fill_template(rng, rng.choice(_MAILBOX_TEMPLATES), words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _slice_excerpt(excerpt: str, start: int, length: int) -> LabelledText:
    text = excerpt[start : start + length]
    return LabelledText(text, pattern_spans(text))


def _concat_labelled_texts(*parts: LabelledText) -> LabelledText:
    text, spans = "", []
    for part in parts:
        spans += (
            Span(kind, start + len(text), end + len(text))
            for kind, start, end in part.spans
        )
        text += part.text
    return LabelledText(text, spans)

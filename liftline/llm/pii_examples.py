"""Generate labelled spans without manual annotation by inserting synthetic PII and hard negatives into corpus text.

In the format strings, ``#`` is a digit and ``{w}`` is a corpus word (``{W}`` for upper case). ``_FIELD_GENERATORS``
fills the remaining placeholders.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from liftline.llm.pii_patterns import Span, find_pattern_spans

# Formats for each PII kind, including several that the regexes do not cover.
FORMATS = {
    "email": (
        "{w}@{w}.{tld}",
        "{w}.{w}@{w}.{tld}",
        "{w}.##@{w}#.{w}.{tld}",
        "{w}_{w}#@{w}-{w}.{tld}",
        "{w}[at]{w}[dot]{tld}",
        "{w}.{w}(at){w}.{tld}",
        "{w} [at] {w} [dot] {tld}",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "{octet}[.]{octet}[.]{octet}[.]{octet}",
        "{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}",
        "{quad}:{quad}::{quad}:{quad}",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "### ### ####",
    ),
    "secret": ("{hex}", "{key}", "{KEY}", "sk_{key}", "sk-{hex}"),
}
SECRET_CONTEXTS = (
    ('token = "', '"'),
    ("api_key=", ""),
    ("password=", ""),
    ("secret: ", ""),
    ("Bearer ", ""),
    ("", ""),
)
# Formats with digits or punctuation that are not PII.
HARD_NEGATIVES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "#.#",
    "#.#.",
    "#.##",
    "##.#%",
    "v#.#.#",
    "#.##.#",
    "$#,###.##",
    "#,###,###",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "(####)",
    "[##]",
    "##-##",
    "## ###",
    "{W}-##",
    "{w}##",
    "@{w}",
    "{w}.{tld}",
    "www.{w}.{tld}",
    "https://{w}.{tld}/{w}/###",
    "{w} at {w}",
    "{w}-{w}",
    "{w}_{w}",
    "{w}'s",
    "({w})",
    "[{w}]",
    '"{w}"',
    '{w} = "{w}"',
    "{w}: {w}",
    "{w}{w}{w}{w}",
    "{W} {W} {W}",
    "{W}{W}{W}",
    "{W}-{W} #.#",
    "{w}{marks} {w}{marks}",
    "{W}{marks} {W}{marks}",
    "{marks} {w} {marks}",
    "{w}.{marks}",
    "{foreign}",
)
_FIELD_GENERATORS = {
    "tld": lambda rng: rng.choice(
        ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
    ),
    "octet": lambda rng: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
    "quad": lambda rng: f"{rng.getrandbits(16):x}",
    "hex": lambda rng: rng.randbytes(rng.randint(8, 20)).hex(),
    "key": lambda rng: "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    ),
    "KEY": lambda rng: "".join(
        rng.choices(string.ascii_uppercase + string.digits, k=rng.randint(20, 28))
    ),
    "marks": lambda rng: rng.choice(string.punctuation)
    * rng.choice((1, 1, 2, 3, 3, 12)),
    "foreign": lambda rng: "語" * rng.randint(5, 40),
}
# Fallback text for when the corpus is too small.
_PLAIN_TEXT = "Please write to us or call the office, and we will answer quickly.\nThe report was sent last week. "
_CONTEXT_CHARS = 56


class LabelledText(NamedTuple):
    text: str
    spans: Sequence[Span]


class SyntheticExampleGenerator:
    """Samples short passages from ``texts`` and inserts one synthetic value in the middle of each."""

    def __init__(self, texts: Sequence[str], seed: int):
        self._random = Random(seed)
        self._prose = "\n".join([*texts, _PLAIN_TEXT * 3])
        self._words = re.findall(r"\b[a-z]{2,10}\b", self._prose)

    def _field(self, match: re.Match) -> str:
        if match[0] == "#":
            return self._random.choice(string.digits)
        if match[1] in _FIELD_GENERATORS:
            return _FIELD_GENERATORS[match[1]](self._random)
        word = self._random.choice(self._words)
        return word.upper() if match[1] == "W" else word

    def _fill(self, formats: Sequence[str]) -> str:
        return re.sub(r"#|\{(\w+)\}", self._field, self._random.choice(formats))

    def _context(self) -> tuple[str, str]:
        """Sample left and right context from the corpus, with whitespace or punctuation at the insertion point."""
        start = self._random.randrange(len(self._prose) - 2 * _CONTEXT_CHARS)
        before, after = (
            self._prose[pos : pos + _CONTEXT_CHARS].strip()
            for pos in (start, start + _CONTEXT_CHARS)
        )
        prefix, suffix = self._random.choices(
            (("", ""), "()", "<>", '""'), (17, 1, 1, 1)
        )[0]
        before += self._fill((" ", " ", " ", " ", " ", ": ", "\n", "{marks} "))
        return (
            before + prefix,
            suffix + self._fill((" ", " ", " ", ". ", ", ", "\n", "{marks} ")) + after,
        )

    def example(self, kind: str | None) -> LabelledText:
        """Generate a passage containing a synthetic value of ``kind``, or a hard negative if ``kind`` is ``None``."""
        (before, after), value = self._context(), self._fill(
            FORMATS[kind] if kind else HARD_NEGATIVES
        )
        if kind == "secret":
            prefix, suffix = self._random.choice(SECRET_CONTEXTS)
            before, after = before + prefix, suffix + after
        before, after = (
            context if self._random.random() < 0.95 else ""
            for context in (before, after)
        )
        text = before + value + after
        synthetic_spans = [Span(kind, len(before), len(before + value))] if kind else []
        return LabelledText(text, find_pattern_spans(text) + synthetic_spans)

"""Generate labelled PII training examples from an unlabelled corpus.

Corpus excerpts are weakly labelled with the regex patterns, then augmented with synthetic values: PII, including
formats that the patterns miss, and hard negatives such as dates, prices and version numbers.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii.patterns import Span, find_pattern_spans
from tillhouse.llm.pii.tagger import PADDING, TRAINING_WINDOW, Example
from tillhouse.llm.sampling import bounded_sample

EXCERPT_CHARS = 400

# In a template, each # becomes a random digit and each {name} a random value. Square brackets mark the PII span.
_PII_TEMPLATES = {
    "email": (
        "[{word}@{word}.{domain}]",
        "[{word}.{word}@{word}.{domain}]",
        "[{word}.{number}@{word}#.{word}.{domain}]",
        "[{word}_{word}##@{word}-{word}.{domain}]",
        "[{word}(at){word}(dot){domain}]",
        "[{word}.{word} (at) {word}.{domain}]",
    ),
    "ip": (
        "[{byte}.{byte}.{byte}.{byte}]",
        "[{byte}.{byte}.{byte}.{byte}]:####",
        "[{hextet}:{hextet}:{hextet}:{hextet}:{hextet}:{hextet}:{hextet}:{hextet}]",
    ),
    "card": (
        "[################]",
        "[4###############]",
        "[#### #### #### ####]",
        "[####-####-####-####]",
    ),
    "phone": (
        "[+# (###) ###-####]",
        "[+## ## #### ####]",
        "[+###########]",
        "[(###) ###-####]",
        "[###-###-####]",
    ),
    "secret": (
        "{key}=[{hex}]",
        '{key} = "[{hex}]"',
        "{key}: [{token}]",
        "[AKIA{capitals}]",
        "[ghp_{token}]",
    ),
}
_NON_PII_TEMPLATES = (
    "{number}",
    "####",
    "20##-0#-1#",
    "##/##/19##",
    "##:##",
    "19##-19##",
    "#.#",
    "v#.{number}.#",
    "Version #.#",
    "${number}.##",
    "{number},###,###",
    "{number}%",
    "No. ######",
    "({number})",
    "@{word}",
    "{marks}",
    "{word}{marks} {marks}",
    "{shout}",
    "{shout}! {shout}",
    "{word}={number}",
    "www.{word}.{domain}",
    "https://{word}.{domain}/{word}/{number}",
)
_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_SECRET_KEY_NAMES = ("password", "passwd", "secret", "token", "api_key")
_SEPARATORS = (" ", " ", " ", " ", "\n", ". ", ", ")


class _RandomTemplateValues(dict):
    """Mapping for `str.format_map` that generates a new random value on each placeholder lookup."""

    def __init__(self, rng: Random):
        super().__init__()
        self.random = rng

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def __missing__(self, name: str) -> str:
        string_specs = {
            "word": (string.ascii_lowercase, 2, 9),
            "shout": (string.ascii_uppercase, 3, 18),
            "marks": (string.punctuation + "\t\r" + "é" * 20, 1, 4),
            "number": (string.digits, 1, 3),
            "hextet": (string.hexdigits[:16], 2, 4),
            "hex": (string.hexdigits[:16], 14, 40),
            "capitals": (string.ascii_uppercase + string.digits, 16, 16),
            "token": (string.ascii_letters + string.digits, 20, 40),
        }
        choices = {"byte": range(256), "domain": _DOMAINS, "key": _SECRET_KEY_NAMES}
        return (
            self._run(*string_specs[name])
            if name in string_specs
            else str(self.random.choice(choices[name]))
        )


def _fill_template(template: str, rng: Random) -> str:
    with_digits = "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
    return with_digits.format_map(_RandomTemplateValues(rng))


def _sample_window(excerpt: str, spans: Sequence[Span], rng: Random) -> Example:
    """Return a random window of the excerpt, with its spans shifted and clipped to that window."""
    offset = rng.randint(0, max(len(excerpt) - TRAINING_WINDOW, 0))
    shifted = [
        Span(kind, max(start - offset, 0), min(end - offset, TRAINING_WINDOW))
        for kind, start, end in spans
    ]
    return excerpt[offset : offset + TRAINING_WINDOW], [
        span for span in shifted if span.start < span.end
    ]


def _inject_synthetic_value(text: str, rng: Random) -> Example:
    """Insert a synthetic value into `text` at a word boundary and return the labelled window."""
    kind = rng.choice([*_PII_TEMPLATES, None, None])
    template = (
        rng.choice(_PII_TEMPLATES[kind])
        if kind
        else f"[{rng.choice(_NON_PII_TEMPLATES)}]"
    )
    prefix, value, suffix = (
        _fill_template(part, rng)
        for part in re.split(r"[][]", template + rng.choice(_SEPARATORS))
    )
    insert_at = (
        text.rfind(
            " ",
            0,
            rng.randint(0, max(TRAINING_WINDOW - len(prefix + value + suffix), 0)),
        )
        + 1
    )
    # Occasionally left-pad the window to mimic the start of a text.
    pad_length = rng.randint(0, insert_at) if rng.random() < 0.2 else 0
    left_context = PADDING * pad_length + text[pad_length:insert_at] + prefix
    spans = [Span(kind, len(left_context), len(left_context + value))] if kind else []
    return (left_context + value + suffix + text[insert_at:])[:TRAINING_WINDOW], spans


def generate_labelled_examples(
    excerpts: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate labelled windows, about two thirds with a synthetic value. Random words allow for empty `excerpts`."""
    rng = Random(seed)
    excerpts = [*excerpts, *(_fill_template("{word} " * 14, rng) for _ in range(50))]
    labelled = [(excerpt, find_pattern_spans(excerpt)) for excerpt in excerpts]
    windows = (_sample_window(*rng.choice(labelled), rng) for _ in range(num_examples))
    return [
        (
            (text, spans)
            if spans or rng.random() < 1 / 3
            else _inject_synthetic_value(text, rng)
        )
        for text, spans in windows
    ]


def sample_excerpts(docs: DataFrame, sample_size: int) -> list[str]:
    """Collect up to `sample_size` short excerpts, selecting documents and offsets deterministically by text hash."""
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts_df = docs.select(
        text_hash.alias("draw"),
        F.substring("text", start, EXCERPT_CHARS).alias("excerpt"),
    )
    return [
        row.excerpt
        for row in bounded_sample(excerpts_df, sample_size).collect()
        if row.excerpt
    ]

"""Generate labelled PII training examples for an unannotated corpus.

Synthetic values are inserted among words from the corpus, along with hard negatives: numbers and codes that are
not PII. No value comes from the corpus, so a tagger trained on these examples does not memorise real personal data.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.llm.sampling import bounded_sample, hash_uniform
from holdover.llm.texts import whole_text

# Template placeholders: "#" is a digit, "%" a number up to 255, "~" a hex digit, "^" an uppercase letter or digit,
# "&" a name and "*" a top-level domain.
_VALUE_TEMPLATES = {
    "email": (
        "&@&.*",
        "&.&@&.*",
        "&.##@&#.&.*",
        "&_&#@&-&.*",
        "& @ &.*",
        "& [at] & [dot] *",
        "&.& [at] &.*",
        "&(at)&.*",
        "& (at) & (dot) *",
        "&[at]&[dot]*",
    ),
    "ip": (
        "%.%.%.%",
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "2~~~:~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
        "2~~~:~~~~::~~~~:~~~:~~~~",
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
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "######",
    "########",
    "#.#",
    "#.#.",
    "v#.##.#",
    "#,###,###",
    "$###.##",
    "#.######",
    "19##-20##",
    "20##-0#-1#",
    "1#.0#.20##",
    "1#/0#/20##",
    "1#:##:##",
    "20##-0#-2# 1#:##",
    "(19##)",
    "[##]",
    "978-#-###-#####-#",
    "~" * 12,
    "~" * 32,
    '& = "' + "~" * 40 + '"',
    "&=" + "~" * 18,
    "^" * 20,
    "@&",
    "www.&.*",
    "https://&.*/&/####",
    "&.&",
    "at",
    "at &.",
    "(&)",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_CONTEXT_TEMPLATES = (
    *["{}"] * 8,
    "{}.",
    "{},",
    "{}!!",
    "({})",
    '"{}"',
    "<{}>",
    ":{};",
    "{}###",
    "{}$$$",
    "{}%%%",
    "{}***",
)
_EXCERPT_LENGTH = 400
_EXAMPLE_LENGTH = 180


def generate_synthetic_examples(
    docs: DataFrame,
    text: str = "text",
    *,
    n_examples: int = 2200,
    max_documents: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Generate short examples with the ``text`` and ``spans`` columns that ``train_tagger`` expects.

    Args:
        max_documents: Maximum number of documents to sample for context words. Each contributes one
            400-character excerpt at a random offset. If the excerpts contain no words, random letters are used.
    """
    full_text = whole_text(text)
    start = (
        hash_uniform(full_text)
        * F.greatest(F.length(full_text) - _EXCERPT_LENGTH, F.lit(0))
    ).cast("int") + 1
    sample = bounded_sample(docs.select(text), max_documents).select(
        F.substring(full_text, start, _EXCERPT_LENGTH)
    )
    excerpts = [
        [word for word in excerpt.split() if not re.search(r"[\d@]", word)]
        for (excerpt,) in sample.collect()
    ]
    rng = random.Random(seed)
    vocabularies = [*filter(None, excerpts), [_random_name(rng) for _ in range(200)]]
    texts, spans = zip(
        *[_generate_example(rng.choice(vocabularies), rng) for _ in range(n_examples)]
    )
    return docs.sparkSession.createDataFrame(pa.table({"text": texts, "spans": spans}))


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    pii_rate = rng.choice((0.03, 0.15, 0.25))
    while len(text) < _EXAMPLE_LENGTH:
        draw = rng.random()
        if draw >= 2 * pii_rate:
            text += rng.choice(words) + " "
            continue
        kind = rng.choice(list(_VALUE_TEMPLATES)) if draw < pii_rate else None
        value = "".join(
            _fill_placeholder(char, rng)
            for char in rng.choice(_VALUE_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES))
        )
        prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
        text += prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (value.upper() if rng.random() < 0.1 else value) + suffix + " "
    return text.rstrip(), spans


def _fill_placeholder(char: str, rng: random.Random) -> str:
    match char:
        case "#":
            return rng.choice(string.digits)
        case "%":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        case "~":
            return rng.choice("0123456789abcdef")
        case "^":
            return rng.choice(string.ascii_uppercase + string.digits)
        case "&":
            return _random_name(rng)
        case "*":
            return rng.choice(_TOP_LEVEL_DOMAINS)
    return char


def _random_name(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "aeinorst" * 2, k=rng.randint(2, 9))
    )

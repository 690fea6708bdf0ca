"""Generate PII training data for an unlabelled corpus by injecting synthetic entities into it.

Names are derived from the passage's own words, so the model can only learn their shape and context.
Some names repeat without a cue, and some phrases are hard negatives that only resemble PII.
"""

import random
import re
from typing import NamedTuple

# Templates by entity kind, with the entity in braces. Placeholders: N = name, n = word, # = digit.
_PHRASE_TEMPLATES = {
    "person": [
        "my name is {N N}",
        "my name is {N}",
        "Dear {N},",
        "Dear {N N},",
        "Mr. {N}",
        "Mr. {N N}",
        "Mrs. {N}",
        "Ms. {N N}",
        "Dr. {N}",
        "Dr. {N N}",
        "Prof. {N}",
        "contact {N N}",
        "signed {N N}",
        "regards, {N N}",
        "Herr {N}",
        "Frau {N N}",
        "Monsieur {N}",
        "Madame {N N}",
        "Señor {N}",
        "Señora {N N}",
    ],
    "email": [
        "{n.##@n.example.com}",
        "{n@n.example}",
        "{n[at]n.example}",
        "{n(at)n.example}",
    ],
    "ip": ["{1#.##.1##.#}", "{1##.#.##.##}"],
    "card": ["card {#### ###### #####}", "card {4###############}"],
    "phone": [
        "{+1 (###) 555-####}",
        "{+## ### #######}",
        "{(###) 555-####}",
        "call {###-555-####}",
        "phone: {0## ### ####}",
        "tel. {0###/######}",
    ],
    None: [
        "in {N}",
        "near {N N}",
        "the {N N}",
        "{N}",
        "{N N N N N}",
        "{N. N}",
        "{N. N N}",
        "{N, N, N, N, N}",
        "is {N}",
        "version {#.#}",
        "in {19##}",
        "on {20##-0#-1#}",
        "{#,###}",
        "order {########}",
        "{###} n",
        "{n#n##}",
        "{n=#n##n}",
    ],
}
_SUFFIXES = ("", "", ".", ",")
_PREFIXES = ("", "", "n. ", "n, ")
_WORDS_PER_REPEAT = 6
_PLACEHOLDER_PATTERN = re.compile(r"(.*)\{(.*)\}(.*)")


class AnnotatedExample(NamedTuple):
    """A text and its (kind, start, end) entity spans, with offsets in code points."""

    text: str
    spans: list[tuple[str, int, int]]


def inject_synthetic_entities(
    passage: str, seed: int, min_repeats: int = 0
) -> AnnotatedExample:
    """Insert non-adjacent synthetic phrases before lowercase words and annotate their entities.

    Names and name-like negatives repeat at least ``min_repeats`` times without a cue. If
    ``min_repeats`` is nonzero, they can also start a sentence or clause, or end the text.
    """
    rng = random.Random(seed)
    vocab = re.findall(r"[a-z]{5,}", passage) or ["sample", "example"]
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "n": lambda: rng.choice(vocab),
        "N": lambda: rng.choice(vocab)[:5].title()
        + "".join(rng.choices("aeiknorz", k=3)),
    }

    def render(template: str) -> str:
        return re.sub(
            r"#|N|(?<![a-z])n(?![a-z])", lambda match: generators[match[0]](), template
        )

    phrases = []
    for kind in ("person", None, None, rng.choice(list(_PHRASE_TEMPLATES))):
        cue, template, suffix = _PLACEHOLDER_PATTERN.fullmatch(
            rng.choice(_PHRASE_TEMPLATES[kind])
        ).groups()
        entity = render(template)
        phrases.append((cue, entity, kind, render(suffix) or rng.choice(_SUFFIXES)))
        for _ in range(min_repeats + rng.randrange(4) if "N" in template else 0):
            prefix = render(rng.choice(_PREFIXES)) if min_repeats else ""
            phrases.append((prefix, entity.split()[-1], kind, rng.choice(_SUFFIXES)))

    words = passage.split(" ")
    # Pad the passage. With dense repeats, ordinary words would usually precede a name and be
    # mistaken for cues.
    min_slots = len(phrases) * (_WORDS_PER_REPEAT if min_repeats else 1)
    words += rng.choices(vocab, k=max(min_slots - sum(map(str.islower, words)), 0))
    slots = [pos for pos, word in enumerate(words) if word.islower()]
    positions = rng.sample(slots, len(phrases))
    if min_repeats:
        positions[rng.randrange(len(positions))] = len(words)
        words.append("")
    insertions = dict(zip(positions, phrases))
    text, spans = "", []
    for pos, word in enumerate(words):
        if pos in insertions:
            cue, entity, kind, suffix = insertions[pos]
            if kind:
                spans.append((kind, len(text + cue), len(text + cue + entity)))
            text += f"{cue}{entity}{suffix} "
        text += f"{word} "
    return AnnotatedExample(text, spans)

"""Synthetic labelled training sentences: fake PII and hard negatives embedded in text sampled from the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from rackrank.llm.pii.features import CUE_PATTERN, GIVEN_NAMES
from rackrank.llm.pii.patterns import Span

# Template syntax: angle brackets mark the entity. A placeholder in braces expands to a word (w), a capitalized word
# (W), a byte value (b), one of several alternatives separated by "|", or a given number of characters: digits (d),
# hex digits (h), alphanumerics (m) or uppercase alphanumerics (M). Name placeholders are a common given name (G),
# an initial (I), a surname (S) and a full name (N).
PII_TEMPLATES = {
    "email": (
        "<{w}{|.|_|+}{w}@{w}.{com|org|net|de|co.uk}>",
        "<{w}{|.}{d2}@{w}{|1|7}.{w}.{com|org|net|fr}>",
        "<{w} at {w} dot {com|org|net|edu}>",
        "<{w} dot {w} at {w} dot {com|org|net}>",
        "<{w} [at] {w} [dot] {com|org|net}>",
        "<{w}(at){w}(dot){com|org|de}>",
    ),
    "ip": (
        "<{b}.{b}.{b}.{b}>",
        "{host|from|IP:} <{b}.{b}.{b}.{b}>{|:8080}",
        "<2001:{h4}:{h4}:{h4}:{h4}:{h4}:{h3}:{h4}>",
        "<{fe80|2001:db8}::{h4}:{h4}:{h3}>",
    ),
    "card": (
        "<{d16}>",
        "{card|Visa|card number:} <{d15}{|1|8}>",
        "<{d4} {d4} {d4} {d4}>",
        "<{d4}-{d4}-{d4}-{d4}>",
        "<{d4} {d6} {d5}>",
    ),
    "phone": (
        "<+{d1} ({d3}) {d3}-{d4}>",
        "<+{d2} {d2}{|0} {d3}{|4} {d4}>",
        "<+{d1}-{d3}-{d3}-{d4}>",
        "{|call |Tel: }<({d3}) {d3}-{d4}>",
        "{|call |phone }<{d3}-{d3}-{d4}>",
        "<{d3}.{d3}.{d4}>",
        "<0{d1} {d2} {d2} {d2} {d2}>",
        "{phone|Tel.|call|mobile:|fax} <{d3}{| }{d3}{| }{d4}>",
    ),
    "national_id": (
        "{|SSN |SSN: }<{d3}-{d2}-{d4}>",
        "{passport|Passport:|SSN} <{|C|X}{d9}>",
    ),
    "secret": (
        '{token|TOKEN|secret|api_key} = "<{h40}>"',
        "{token|secret|key|API_KEY}{=|: | = }<{h32}>",
        "{token|secret|key}{=|: | = }'<{m24}7>'",
        "{password|passwd|Password}{=|: | is }<{w}{d3}>",
        "<AKIA{M15}7>",
        "<{ghp_|sk-|sk_live_}{m35}4>",
    ),
    "person": (
        "{Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sra}{.|} <{W} {W}>",
        "{Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sra}{.|} <{W}>{,| said| and| was}",
        "{my name is|My name is|Name:} <{W} {W}>",
    ),
    "address": (
        "<{b} {W} {Street|Avenue|Road|Lane|Drive|St|Ave|Boulevard}>",
        "<{d4} {W} {W} {Street|Avenue|Road|Way}>",
        "<{b} {rue|avenue|boulevard} {de la |du |}{W}>",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "{version|Version|v|release|section|Figure} {d1}{|.0|.2.1}",
    "{W}{| License,| BY-SA} {d1}.{d1}",
    "{b}",
    "{b} {W}",
    "{b}, {b} and {b}",
    "{b} {b} {d1} {d4} {b}",
    "{in|since|©} {19|20}{d2}{|-2020}",
    "20{d2}-{d2}-{d2}{| 10:45:00}",
    "{d2}{/01/|.12.}20{d2}",
    "{d2} {March|July|October} 19{d2}",
    "{at |}{d2}:{d2}{|:30| pm}",
    "{$|€|}{b}{.|,}{d2}{|%| km}",
    "{b},{d3},{d3}",
    "{d1}.{d8}",
    "{order|invoice|item|No.|#} {d5}{|31|9024|73015}",
    "ISBN 978-{d1}-{d3}-{d5}-{d1}",
    "{pages|pp.} {b}-{b}",
    "{commit|checksum|sha1} {h40}",
    "{mp3|x86|H2O|B12|3rd|4K|utf8|1920x1080}",
    "{the|a|this} {key|token|secret|name|dot|password} {is|of|to|was} {w}",
    "{w} at {w}",
    "{b} ms",
    "@{w}",
)
# Person names without a preceding cue, and hard negatives: capitalized words that are not person names.
BARE_NAME_TEMPLATES = (
    "{w} <{W} {W}>",
    "{w}{|||,} <{N}>",
    "{w} {ask|contact|call|tell|meet|met|thank|with|by|from|to|for|and} <{N}>",
    "{w}. {Ask|Contact|Call|Dear|Hello|Hi|Thanks,|Regards,} <{N}>",
    "{w}{ ask| tell| thank| met|. Dear|. Hello|. Hi|. Thanks,} <{W}>",
    "{w} <{G}>",
    "{w}. <{G} {S}>",
    "{w}. <{W} {W}> {said|says|wrote}",
    "{w}. <{N}> {said|asked|told|lives|works|called|replied}",
)
NAME_HARD_NEGATIVE_TEMPLATES = (
    "{w} {the|the|a|this|our|in|in|at|near} {W} {W}",
    "{w} the {|GNU |EU }{W} {W} {W}",
    "{w} {W} {License|University|Company|Bank|Group|River|Park|City|Station|Hotel|Act|Inc|Ltd}",
    "{w} {New|North|South|East|West|San|Los|United|Lake|Mount} {W}",
    "{w}{|||,} {W}",
    "{w}. {W} {W}",
    "{w}. {W} {W}",
    "{w}. {W} {W}. {W} {W}",
    "{w}. {W} {de|der|la|le|el|von|de la} {W}",
    "{w}. {I}. {W}",
    "{w}. {I}. {I}. {W}",
    "{w}. {W} {W} {W} {W} {W} {W}",
)
NAME_PARTS = {
    "G": [name.title() for name in sorted(GIVEN_NAMES)],
    "I": ascii_uppercase,
    "S": (*["{W}"] * 7, "{W}-{W}", "{O'|Mc}{W}", "{de|van|von|van der|de la} {W}"),
    "N": (
        *["{W} {S}"] * 4,
        "{G} {S}",
        "{G} {W} {S}",
        "{W} {W} {W}",
        "{W} {I}. {W}",
        "{I}. {W}",
    ),
}
ALPHABETS = {
    "d": digits,
    "h": "0123456789abcdef",
    "m": ascii_letters + digits,
    "M": ascii_uppercase + digits,
}
ENDINGS = ("", "", "", "", "", ".", ",", ";", "!!", ")", "***", "%%%")
NAME_ENDINGS = (" {w} {w}", " {w} {w}", " {w}.", ", {w} {w}", ". {W} {w}", ".", "")
DEFAULT_PROSE = "Please write to us if the parcel is late. We answer within a day, and Our staff will gladly help."
PLACEHOLDER_PATTERN = re.compile(r"\{([^{}]*)\}")


def generate_labelled_sentences(
    texts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Generate `count` sentences with their spans as code point offsets, excluding corpus words that could be PII."""
    has_cue = re.compile(CUE_PATTERN).search
    prose = [
        word
        for text in (*texts, DEFAULT_PROSE)
        for prev_word, word in pairwise([".", *text.split()])
        if not has_cue(word) and (prev_word[-1] in ".!?" or not word[0].isupper())
    ]
    generator = _SentenceGenerator(prose, Random(seed))
    return (generator.sentence() for _ in range(count))


class _SentenceGenerator:
    def __init__(self, prose: list[str], rng: Random):
        self._prose, self._random = prose, rng
        self._words = [
            word.lower()
            for word in prose
            if word.isascii() and word.isalpha() and len(word) > 2
        ]

    def sentence(self) -> tuple[str, list[Span]]:
        rng = self._random
        text = self._phrase()
        spans = []
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.6:
                kind = rng.choice(list(PII_TEMPLATES))
                prefix, entity, suffix = re.split(
                    "[<>]",
                    PLACEHOLDER_PATTERN.sub(
                        self._fill, rng.choice(PII_TEMPLATES[kind])
                    ),
                )
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
                text += prefix + entity + suffix
            else:
                text += PLACEHOLDER_PATTERN.sub(
                    self._fill, rng.choice(HARD_NEGATIVE_TEMPLATES)
                )
            text += f"{rng.choice(ENDINGS)} {self._phrase()}"
        ending = rng.choice(NAME_ENDINGS)
        if rng.random() < 0.3:
            prefix, name, suffix = re.split(
                "[<>]",
                PLACEHOLDER_PATTERN.sub(
                    self._fill, rng.choice(BARE_NAME_TEMPLATES) + ending
                ),
            )
            spans.append(Span("person", len(text + prefix), len(text + prefix + name)))
            text += prefix + name + suffix
        elif rng.random() < 0.5:
            text += PLACEHOLDER_PATTERN.sub(
                self._fill, rng.choice(NAME_HARD_NEGATIVE_TEMPLATES) + ending
            )
        return text, spans

    def _phrase(self) -> str:
        start = self._random.randrange(len(self._prose))
        return "".join(
            f"{word} "
            for word in self._prose[start : start + self._random.randint(0, 5)]
        )

    def _fill(self, match: re.Match) -> str:
        rng, placeholder = self._random, match[1]
        if "|" in placeholder:
            return rng.choice(placeholder.split("|"))
        if placeholder in NAME_PARTS:
            return PLACEHOLDER_PATTERN.sub(
                self._fill, rng.choice(NAME_PARTS[placeholder])
            )
        if placeholder == "b":
            return str(rng.randrange(256))
        if placeholder in "wW":
            word = rng.choice(self._words)
            return word.title() if placeholder == "W" else word
        return "".join(rng.choices(ALPHABETS[placeholder[0]], k=int(placeholder[1:])))

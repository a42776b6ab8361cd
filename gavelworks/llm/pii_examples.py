"""Synthetic labelled training data for the default PII tagger.

All names, numbers and secrets are randomly generated. The examples cover entity formats and
contexts; for a specific corpus, prefer training a tagger on annotated texts from that corpus.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from gavelworks.llm.pii_patterns import Span, is_card
from gavelworks.llm.pii_tokens import CUES, GIVEN_NAMES


class _Scenario(NamedTuple):
    """Newline- or pipe-separated templates that introduce an entity and repeat it without a hint.

    ``<kind:...>`` marks a labelled span and ``{...}`` is a value placeholder.
    """

    weight: int
    openings: str
    mentions: str


_NAME = _Scenario(
    weight=4,
    openings="""
        {title}. <name:{last}> | {title} <name:{last}> | {title}. <name:{rare} {last}>
        <name:{given} {last}> | <name:{given} {initial}. {last}> | <name:{rare} {last}> ({email})
        {naming}: <name:{rare} {last}> | {naming} <name:{given} {last}>
        {naming} {word} <name:{rare} {last}> | {naming} <name:{rare} {last}>
        {naming}, <name:{rare} {last}>""",
    mentions="""
        <name:{last}> | {word}. <name:{last}> | <name:{last}>'s | <name:{LAST}>
        {word}. {Word} <name:{last}> | {word}, <name:{last}>""",
)
_SECRET = _Scenario(
    weight=2,
    openings="""
        {secret} = "<secret:{random}>" | {secret} <secret:{random}> | <secret:{random}>
        {secret}: <secret:{password}> | {secret}=<secret:{password}>
        {secret} {word} <secret:{password}> | {secret}: <secret:{word}>""",
    mentions="<secret:{again}>",
)
_ACCOUNT = _Scenario(
    weight=2,
    openings="""
        {account}: <account:{number}> | {account} {word} <account:{number}>
        {account} <account:{number}> | <account:{d3}-{d2}-{d4}>
        {account}: <account:{password}> | {account}: <account:{word}>
        <account:{card}> {d3}.{d2}.{d2}.{d2} | {d4} <account:{card}> | <account:{card}> {d4}""",
    mentions="<account:{again}>",
)
_PHONE = _Scenario(
    weight=2,
    openings="""
        {phone}: <local_phone:{d3}-{d3}-{d4}> | {phone} <local_phone:({d3}) {d3}-{d4}>
        {phone} {word} <local_phone:{d3}-{d4}> | {phone}. <local_phone:0{d3} {d3}{d4}>
        <local_phone:{d3}-{d3}-{d4}> | <local_phone:({d3}) {d3}-{d4}>
        {phone} {word} {word} <local_phone:{d3} {d3} {d4}>""",
    mentions="<local_phone:{again}>",
)
# The regexes read adjacent numbers as a single sequence and so detect neither.
_ADJACENT_ENTITIES = _Scenario(
    weight=1,
    openings="""
        <local_phone:+1 ({d3}) {d3}-{d4}> <account:{card}> | <account:{card}> <account:{card}>
        <local_phone:+1 ({d3}) {d3}-{d4}> 1{d2}.{d2}.1{d2}.{d2}""",
    mentions="{word}",
)
_ADDRESS = _Scenario(
    weight=1,
    openings="""
        <address:{d2} {last} {street}> | <address:{d3} {rare} {last} {street}>
        <address:{d4} {last} {street}> | <address:{street} {last} {d2}>""",
    mentions="<address:{again}>",
)
# Cue words and capitalised words that do not indicate PII.
_HARD_NEGATIVE = _Scenario(
    weight=6,
    openings="""
        {naming}. {last} | {naming} {word}. {last} | {naming} {word} {word} {last}
        {title} {word} {last} | {title} {word}. {last} {Word} | <secret:{random}> {last}
        {secret}. {last} | {secret} {last} | {secret} {word} {last} | {secret} {word} {d2}, {last}
        {secret} = "<secret:{random}>" {last} | {secret} = "<secret:{random}>" {initial}. {last}
        {phone} {word} {last} | {phone} {word} {d2} {last} | {last} {word} {d3}-{d4}
        {account} {word} {word} {last} | {account} {word} {d4} {word} {last}
        {street_word} {word} {last} | {street_word} {word} {d4}. {last}
        {last} {word} {street_word} | {lower}.{d2}@example.org {word}. {last}""",
    mentions="{last} | {word}. {last} | {lower} | {word}. {Word} {last} | {word}, {last} | {LAST}",
)
_SCENARIOS = (
    _NAME,
    _SECRET,
    _ACCOUNT,
    _PHONE,
    _ADJACENT_ENTITIES,
    _ADDRESS,
    _HARD_NEGATIVE,
)


def generate_synthetic_examples(
    count: int = 500, seed: int = 1
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random texts containing a few entities and hard negatives, with ground-truth spans."""
    rng = random.Random(seed)

    def sample_phrase(templates: str, values: _TemplateValues) -> str:
        return rng.choice(re.split(r"\s*[|\n]\s*", templates.strip())).format_map(
            values
        )

    for _ in range(count):
        phrases = []
        for scenario in rng.choices(
            _SCENARIOS, [scenario.weight for scenario in _SCENARIOS], k=3
        ):
            values = _TemplateValues(rng)
            phrases.append(sample_phrase(scenario.openings, values))
            values["again"] = "".join(re.findall(r"<\w+:(.*?)>", phrases[-1]))
            repeat_count = rng.choice((0, 0, 0, 1, 2, 4))
            phrases += [
                sample_phrase(scenario.mentions, values) for _ in range(repeat_count)
            ]
        rng.shuffle(phrases)
        annotated_text = ""
        for phrase in phrases:
            filler = " {word}" * rng.randint(1, 4) + rng.choice([" ", " ", ". ", "\n"])
            annotated_text += filler.format_map(values) + phrase
        yield _parse_annotations(annotated_text)


class _TemplateValues(dict):
    """Values fixed for one scenario, such as a name. Missing keys are resampled on each lookup."""

    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        rare_name, last_name = self._word(), self._word()
        super().__init__(
            given=rng.choice(sorted(GIVEN_NAMES)).title(),
            rare=rare_name.title(),
            last=last_name.title(),
            LAST=last_name.upper(),
            lower=last_name,
            email=f"{rare_name}.{last_name}@example.com",
        )

    def __missing__(self, name: str) -> str:
        rng = self._rng
        if cues := CUES.get(name.removesuffix("_word")):
            cue = rng.choice(cues.split())
            use_title_case = name in ("title", "street") or (
                name in CUES and rng.random() < 0.3
            )
            return (
                cue.title()
                if use_title_case
                else cue.upper() if rng.random() < 0.1 else cue
            )
        if name in ("d2", "d3", "d4"):
            return self._signs(string.digits, int(name[1]))
        samplers = {
            "word": self._word,
            "Word": lambda: self._word().title(),
            "initial": lambda: rng.choice(string.ascii_uppercase),
            "password": lambda: rng.choice((str, str.title))(self._word()) + self["d2"],
            "random": self._key,
            "number": self._number,
            "card": self._card,
        }
        return samplers[name]()

    def _signs(self, alphabet: str, length: int = 1) -> str:
        return "".join(self._rng.choices(alphabet, k=length))

    def _word(self) -> str:
        syllables = range(self._rng.randint(2, 4))
        return "".join(
            self._signs("bdfgklmnprstvz") + self._signs("aeiou") for _ in syllables
        )

    def _key(self) -> str:
        letters = self._rng.choice(
            ("abcdef", "ABCDEF", string.ascii_letters + string.digits)
        )
        return self._signs(letters + string.digits, self._rng.randint(28, 48))

    def _number(self) -> str:
        prefix = self._signs("CDEFX", self._rng.choice((0, 0, 1, 2)))
        return prefix + self._signs(string.digits, self._rng.randint(7, 12))

    def _card(self) -> str:
        prefix = self._signs(string.digits, 15)
        return next(
            filter(is_card, (prefix + check_digit for check_digit in string.digits))
        )


def _parse_annotations(annotated_text: str) -> tuple[str, list[Span]]:
    text, *rest = re.split(r"<(\w+):(.*?)>", annotated_text)
    spans = []
    for kind, entity, trailing_text in zip(rest[::3], rest[1::3], rest[2::3]):
        spans.append(Span(kind, len(text), len(text) + len(entity)))
        text += entity + trailing_text
    return text, spans

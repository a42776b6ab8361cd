"""Convert a text into the nodes and edges of a skip-chain CRF.

Most tokens in a corpus show no hint of PII and are treated as non-entities, which keeps the graph
small. A token becomes a node if it or its context provides a hint, if it repeats such a token
anywhere in the text, or if it could continue the same entity as one of these.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from gavelworks.llm.pii_patterns import Span, is_card

# Cue words that indicate nearby PII, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "naming": "name named nom nombre dear signed regards sincerely author attn patient contact",
    "secret": "password passwd pwd passwort contraseña token secret apikey key bearer",
    "account": "ssn passport iban account username login konto",
    "phone": "phone tel telephone telefon teléfono téléphone fax mobile call",
    "street": "street avenue road lane boulevard drive straße rue calle avenida",
}

# Common given names in English, German, French and Spanish texts.
GIVEN_NAMES = frozenset(
    """alice anna barbara carlos carmen charles daniel david elizabeth emily emma françois george
    hans helen isabel jacques james jane javier jean jennifer jessica john jorge joseph juan julia
    jürgen karen klaus laura linda lisa lucía luis manuel margaret maria maría marie mary matthew
    michael michel miguel mohammed monika nathalie nicolas olivia pablo patricia paul pedro peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william
    wolfgang""".split()
)

_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}

# AWS access key IDs, which may have too few digits to be detected as random strings.
_ACCESS_KEY = "AKIA[0-9A-Z]{16}"

# Prefilter: a text that does not match this pattern has no nodes and no regex spans.
HINT_PATTERN = "(?i)[0-9@]|(^|[^a-z])({})($|[^a-z])".format(
    "|".join([*_CUE_BY_WORD, *sorted(GIVEN_NAMES), _ACCESS_KEY])
)

_TOKEN = re.compile(r"(\w+(?:(?:-|['’](?!s\b)|(?<=\d)\.(?=\d))\w+)*)")
_DIGIT = re.compile("[0-9]")


class TokenGraph:
    """A tokenised text with the token indices of its ``nodes`` and the locally ``hinted`` ones."""

    def __init__(self, text: str, known_spans: Iterable[Span]) -> None:
        """Build the graph. Tokens in ``known_spans`` are not nodes, but hint at their repeats."""
        parts = _TOKEN.split(text)
        self._gaps, self._words = parts[::2], parts[1::2]
        self._vocabulary = set(self._words)
        self._cues = {word: _find_cue(word) for word in self._vocabulary}
        self.starts, position = [], 0
        for gap, word in zip(self._gaps, self._words):
            self.starts.append(position + len(gap))
            position += len(gap) + len(word)

        self._settled = bytearray(len(text))
        self._echoes = set()
        for kind, start, end in known_spans:
            self._settled[start:end] = b"\1" * (end - start)
            if kind == "email":
                # A multi-word local part is usually the owner's name.
                names = re.findall(
                    "[a-z]{2,}", text[start:end].lower().partition("@")[0]
                )
                self._echoes.update(names if len(names) > 1 else ())
            elif kind == "phone":
                self._echoes.add("".join(_DIGIT.findall(text[start:end]))[-7:])
        self._common = {
            word
            for word, start in zip(self._words, self.starts)
            if word.islower() and not self._settled[start]
        }
        self._echoes -= self._common

        self.hinted = self._continued(self._hints())
        hinted_keys = {
            _key(self._words[idx]) for idx in self.hinted if len(self._words[idx]) > 2
        }
        assigned_values = {
            self._words[idx] for idx in self.hinted if self._is_assigned(idx)
        }
        repeated_words = {
            word
            for word in self._vocabulary
            if (_is_capitalised_or_has_digit(word) or word in assigned_values)
            and _key(word) in hinted_keys
        }
        repeat_indices = (
            idx for idx, word in enumerate(self._words) if word in repeated_words
        )
        self.nodes = sorted(self.hinted | self._continued(repeat_indices))

    def end(self, idx: int) -> int:
        """Return a token's exclusive end offset in the text."""
        return self.starts[idx] + len(self._words[idx])

    def is_glued(self, idx: int) -> bool:
        """Return whether a token can belong to the same entity as the previous token."""
        if not 0 < idx < len(self._words):
            return False
        gap = self._gaps[idx]
        prev_word = self._words[idx - 1]
        if prev_word.isdigit() and self._words[idx][0].isdigit():
            return gap in (" ", " (", ") ", ")")
        return gap == " " or (gap == ". " and _word_shape(prev_word) == "X")

    def chain_edges(self) -> Iterator[tuple[int, int]]:
        """Yield pairs of indices into ``nodes`` for adjacent tokens that can share an entity."""
        for node, (prev_idx, idx) in enumerate(zip(self.nodes, self.nodes[1:])):
            if idx == prev_idx + 1 and self.is_glued(idx):
                yield node, node + 1

    def first_mentions(self) -> Iterator[int]:
        """For each node, yield the index in ``nodes`` of its first matching mention."""
        first_node_by_key: dict[str, int] = {}
        for node, idx in enumerate(self.nodes):
            word = self._words[idx]
            yield (
                first_node_by_key.setdefault(_key(word), node)
                if len(word) > 2
                else node
            )

    def features(self, idx: int) -> list[str]:
        """Return a fixed-length list of features for a token and its context."""
        word, gap = self._words[idx], self._gap(idx)
        shape, lower = _word_shape(word), word.lower()
        coarse_shape = "given" if lower in GIVEN_NAMES else shape.partition(":")[0]
        prev_word = self._words[idx - 1] if self.is_glued(idx) else ""
        next_word = self._words[idx + 1] if self.is_glued(idx + 1) else ""
        return [
            f"shape {shape}",
            f"hinted {idx in self.hinted} {coarse_shape}",
            f"common word {word != lower and lower in self._common}",
            f"echo {_key(word) in self._echoes} {coarse_shape}",
            f"gap {gap} {coarse_shape}",
            f"cue and gap {self._cue(idx - 1)} {gap} {coarse_shape}",
            *(
                f"cue {step} {self._cue(idx + step)} {coarse_shape}"
                for step in (-3, -2, -1, 0, 1, 2)
            ),
            f"before {prev_word and _word_shape(prev_word)} {shape}",
            f"after {next_word and _word_shape(next_word)} {shape}",
            f"before a capital {next_word.istitle()} {coarse_shape}",
            f"after a given name {prev_word.lower() in GIVEN_NAMES} {coarse_shape}",
        ]

    def _hints(self) -> Iterator[int]:
        candidate_words = {word for word in self._vocabulary if self._is_telling(word)}
        for idx, word in enumerate(self._words):
            if word in candidate_words:
                yield idx
            if cue := self._cues[word]:
                window_start = max(0, idx - 2) if cue == "street" else idx + 1
                is_candidate = (
                    _is_capitalised
                    if cue in ("title", "naming")
                    else _is_capitalised_or_has_digit
                )
                for neighbour in range(window_start, min(idx + 4, len(self._words))):
                    if is_candidate(self._words[neighbour]) or self._is_assigned(
                        neighbour
                    ):
                        yield neighbour

    def _is_telling(self, word: str) -> bool:
        if not _is_capitalised_or_has_digit(word):
            return False
        is_known = word.lower() in GIVEN_NAMES or _key(word) in self._echoes
        return is_known or _word_shape(word) in (
            "random",
            "card",
            "9:3-2-4",
            "9:3-3-4",
            "9:3-4",
        )

    def _is_assigned(self, idx: int) -> bool:
        return self._gap(idx) == "=" and self._cue(idx - 1) in ("secret", "account")

    def _continued(self, token_indices: Iterable[int]) -> set[int]:
        """Expand tokens by up to two adjoining candidates on each side, excluding known spans."""
        expanded = set()
        for idx in token_indices:
            if self._settled[self.starts[idx]]:
                continue
            expanded.add(idx)
            for step in (-1, 1):
                for neighbour in (idx + step, idx + 2 * step):
                    can_merge = self.is_glued(max(neighbour, neighbour - step))
                    if not can_merge or not _is_capitalised_or_has_digit(
                        self._words[neighbour]
                    ):
                        break
                    if not self._settled[self.starts[neighbour]]:
                        expanded.add(neighbour)
        return expanded

    def _cue(self, idx: int) -> str | None:
        return self._cues[self._words[idx]] if 0 <= idx < len(self._words) else None

    def _gap(self, idx: int) -> str:
        """Return the highest-priority separator between a token and the previous token."""
        gap = self._gaps[idx].replace(":", "=") if idx else "\n"
        return next(
            (char for char in "=,\n.(" if char in gap), "other" if gap.strip() else " "
        )


def _find_cue(word: str) -> str | None:
    """Look up a word's cue category, using the last part of compounds such as ``db_password``."""
    return _CUE_BY_WORD.get(word.lower().replace("-", "_").rpartition("_")[2])


def _is_capitalised(word: str) -> bool:
    return word[0].isupper()


def _is_capitalised_or_has_digit(word: str) -> bool:
    return _is_capitalised(word) or bool(_DIGIT.search(word))


def _key(word: str) -> str:
    """Return a normalised key for matching mentions, ignoring case, hyphens and dots."""
    return word.casefold().replace("-", "").replace(".", "")


def _word_shape(word: str) -> str:
    if re.fullmatch(_ACCESS_KEY, word):
        return "random"
    if not _DIGIT.search(word):
        return (
            "x"
            if not word[0].isupper()
            else "XX"[: len(word)] if word.isupper() else "Xx"
        )
    if re.fullmatch("[0-9]{13,19}", word) and is_card(word):
        return "card"
    if re.fullmatch("[0-9.-]+", word):
        lengths = (min(len(group), 10) for group in re.split("[.-]", word)[:4])
        return "9:" + "-".join(map(str, lengths))
    is_random = len(word) >= 20 and len(re.findall("[0-9][A-Za-z]", word)) >= 3
    return "random" if is_random else "X9" if word.isupper() else "x9"

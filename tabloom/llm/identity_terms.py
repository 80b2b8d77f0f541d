"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "turkish",
        "russian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Finds and swaps identity terms using case-insensitive, whole-word matching."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._alternatives = {
            term.lower(): [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._alternatives))})\b"

    def counterfactuals(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield an (original, counterfactual) sentence pair for each possible identity term substitution."""
        for sentence in _SENTENCE.findall(text):
            for term in sorted(
                {match.lower() for match in re.findall(self.pattern, sentence)}
            ):
                segments = re.split(rf"(?i)\b{re.escape(term)}\b", sentence)
                yield from (
                    (sentence, replacement.join(segments))
                    for replacement in self._alternatives.get(term, ())
                )

"""Lexicon and regex labeling functions for toxicity. Each either votes "toxic" or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saldo.llm.letters import spaced_words
from saldo.llm.terms import TermFinder

# Distinct vote patterns are collected to the driver, and n functions can produce 2**n of them.
MAX_LABELING_FUNCTIONS = 22

# Common abusive terms by category and language. A trailing * matches any suffix.
LEXICONS = {
    "stupidity": "idiot*, moron*, imbecile*, cretin*, stupid, dumbass*, dimwit*, halfwit*",
    "worthlessness": "loser, losers, scum, scumbag*, worthless, pathetic, lowlife*, vermin",
    "profanity": "fuck*, motherfuck*, bullshit, asshole*, bitch, bitches, bastard, bastards",
    "hostility": "shut up, go to hell, screw you, i hate you, nobody likes you, drop dead",
    "threats": "kill yourself, i will kill you, i will hurt you, hope you die, you deserve to die",
    "german": "arschloch, dummkopf, vollidiot*, mistkerl, abschaum, halt die fresse",
    "french": "connard*, salaud*, salope*, abruti*, crétin*, imbécile*, ta gueule",
    "spanish": "gilipollas, pendejo*, cabrón, estúpido*, imbécil, vete a la mierda",
}
# RE2 patterns, matched against the raw text, for abuse that the lexicons miss.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such )?an? (?:\w+ )?(?:fool|joke|disgrace|pig)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@%]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "disguised_insults": r"(?i)\b(?:[1!]d[i1!][o0]t|id[1!][o0]t|idi0t|m0r[o0]n|stup[1!]d|l0ser)",
    "expulsion": r"(?i)\b(?:go back (?:to )?where you came from|your kind should)",
}
# Labeling functions over all lexicons combined: (minimum distinct words, minimum total strength).
_TERM_FREQUENCY_THRESHOLDS = {
    "two_words": (2, 0.0),
    "three_words": (3, 0.0),
    "dense": (1, 1.5),
    "denser": (2, 2.2),
}


class LabelingFunctions:
    """Lexicon, regex and term-frequency labeling functions, each assigned one bit of a bitmask."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ) -> None:
        self.names = (*lexicons, *patterns, *_TERM_FREQUENCY_THRESHOLDS)
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there may be {MAX_LABELING_FUNCTIONS} voters at most; unite some lexicons"
            )
        self._patterns = dict(enumerate(patterns.values(), len(lexicons)))
        term_masks: dict[str, int] = {}
        for bit, terms in enumerate(lexicons.values()):
            term_masks |= {term: term_masks.get(term, 0) | 1 << bit for term in terms}
        self.finder = TermFinder(term_masks)
        self._bits = np.array(list(term_masks.values()), np.int64)

    def vote(self, texts: list[str]) -> pa.Array:
        """Return each text's votes as an integer bitmask."""
        votes = np.zeros(len(texts), np.int64)
        matches = self.finder.find(spaced_words(texts))
        np.bitwise_or.at(votes, matches.text, self._bits[matches.term])
        raw_texts = pa.array(texts, pa.string())
        for bit, pattern in self._patterns.items():
            votes[np.asarray(pc.match_substring_regex(raw_texts, pattern))] |= 1 << bit
        word_counts = np.bincount(matches.text, minlength=len(texts))
        strength = np.bincount(matches.text, matches.strength, len(texts))
        for name, (min_words, min_strength) in _TERM_FREQUENCY_THRESHOLDS.items():
            meets_threshold = (word_counts >= min_words) & (strength >= min_strength)
            votes[meets_threshold] |= 1 << self.names.index(name)
        return pa.array(votes)

    def unpacked(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into one boolean column per labeling function."""
        return votes[:, None] >> np.arange(len(self.names)) & 1 == 1


def parse_lexicon_terms(lexicon: str) -> list[str]:
    """Parse a comma-separated list of words and phrases into terms."""
    entries = [entry.strip() for entry in lexicon.split(",")]
    exact_terms = dict(zip(entries, spaced_words(entries), strict=True))
    stems = [term[:-1] for entry, term in exact_terms.items() if entry.endswith("*")]
    return [term for term in (*exact_terms.values(), *stems) if term.strip()]

"""Labeling functions for toxicity: lexicons and regex patterns that each vote "toxic" or abstain."""

import re
from collections.abc import Iterable
from itertools import groupby

# Common abusive English words, by category. Other languages are covered by terms mined from labeled data.
LEXICONS = {
    "insult": "cretin dimwit dumbass halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown clowns despicable loser losers lowlife pathetic worthless",
    "disgust": "degenerate disgusting filth scum scumbag subhuman trash vermin vile",
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fucker fucking motherfucker shit wanker",
}
_ABUSE = "|".join(" ".join(LEXICONS.values()).split())

# Hostile phrases as (trigger words, regex). The regex only runs if a trigger word is present, avoiding most searches.
PATTERNS = {
    "name_calling": ("you", rf"\byou(?:'re| are)?(?: \w+){{0,3}} (?:{_ABUSE})\b"),
    "dismissal": (
        "shut hell nobody",
        r"\b(?:shut (?:up|your mouth)|go to hell|nobody (?:likes|wants) you)\b",
    ),
    "death_wish": (
        "yourself die dead",
        r"\b(?:kill yourself|hope you die|you (?:should|deserve to) die|drop dead)\b",
    ),
    "threat": (
        "you",
        r"\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    ),
    "masked_profanity": (
        "ck cking tch 1diot stup1d m0ron",
        r"\b(?:f[*#@]ck(?:ing)?|b[*!]tch|1diot|stup1d|m0ron)\b",
    ),
}

# Votes are voter names prefixed with "#". Terms never contain "#", so the two cannot collide.
VOTES = tuple(
    f"#{name}"
    for name in (*LEXICONS, *PATTERNS, "mined_word", "mined_stem", "several_words")
)

# Words are alphanumeric runs. A translation table replaces ASCII separators with spaces much faster than a regex.
_ASCII_SEPARATOR_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
)
_NON_ASCII_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_SHORTEST_STEM, _LONGEST_STEM = 3, 7


def extract_words(text: bytes) -> tuple[str, set[str]]:
    """Return the lowercased text and its distinct words."""
    lower_text = text.decode(errors="replace").lower()
    return lower_text, set(
        _NON_ASCII_SEPARATORS.sub(
            " ", lower_text.encode().translate(_ASCII_SEPARATOR_TABLE).decode()
        ).split()
    )


def extract_terms(words: Iterable[str]) -> set[str]:
    """Return the words, each marked by a trailing space, and their stems (prefixes of three to seven characters)."""
    terms = stems = {word + " " for word in words}
    for length in range(_LONGEST_STEM, _SHORTEST_STEM - 1, -1):
        stems = {stem[:length] for stem in stems}
        terms |= stems
    return terms


class Voters:
    """The built-in labeling functions plus those based on `mined` terms. Also extracts `watched` terms as features."""

    def __init__(self, mined: Iterable[str] = (), watched: Iterable[str] = ()) -> None:
        self.mined = frozenset(mined)
        self.watched = frozenset(watched)
        terms_by_prefix = groupby(
            sorted(self.mined | self.watched),
            lambda term: term[:_SHORTEST_STEM].rstrip(),
        )
        self._openings = {prefix: tuple(terms) for prefix, terms in terms_by_prefix}
        self._lexicons = {name: set(words.split()) for name, words in LEXICONS.items()}
        self._patterns = {
            name: (set(triggers.split()), re.compile(pattern))
            for name, (triggers, pattern) in PATTERNS.items()
        }

    def clues(self, text: bytes) -> list[str]:
        """Return the sorted features of the full text: its votes and any `watched` terms it contains."""
        lower_text, words = extract_words(text)
        candidates = [word for word in words if word[:_SHORTEST_STEM] in self._openings]
        terms = extract_terms(
            word
            for word in candidates
            if f"{word} ".startswith(self._openings[word[:_SHORTEST_STEM]])
        )
        stems = tuple(term for term in terms & self.mined if not term.endswith(" "))
        matches = {name: words & lexicon for name, lexicon in self._lexicons.items()}
        matches["mined_word"] = {
            term[:-1] for term in terms & self.mined if term.endswith(" ")
        }
        matches["mined_stem"] = stems and {
            word for word in candidates if word.startswith(stems)
        }
        votes = [name for name, matched_words in matches.items() if matched_words]
        votes += [
            name
            for name, (triggers, pattern) in self._patterns.items()
            if triggers & words and pattern.search(lower_text)
        ]
        if len(set().union(*matches.values())) > 1:
            votes.append("several_words")
        return sorted({f"#{name}" for name in votes} | terms & self.watched)

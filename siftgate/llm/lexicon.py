"""The weighted lexicon used for toxicity scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. An entry ending in `*` is a stem and matches any word with that prefix.

    `bias` is the log-odds that a text with no matches is toxic. An entry's weight is the log-odds that one match adds
    in a 100-word text. Matches that fall inside one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Abusive terms in English, German, French and Spanish, grouped by severity: threats and obscene insults, plain
# insults, and words that are often used harmlessly.
_SEVERE = """asshole*, bastard, bitch*, cunt*, fuck*, go to hell, hope you die, i will kill you, kill yourself,
    motherfuck*, piece of shit, scumbag*, whore*, arschloch, hurensohn, wichser, connard*, fils de pute, salope*,
    cabrón, gilipollas, hijo de puta"""
_INSULTS = """cretin*, dumbass*, idiot*, imbecil*, loser, losers, moron*, scum, shut up, stupid, worthless, abschaum,
    dummkopf, halt die fresse, vollidiot*, abruti*, ta gueule, estupida, estupido, pendejo*"""
_MILD = "clown, creep, disgusting, dumb, freak, garbage, hate you, jerk, pathetic, shit, trash, ugly, vermin"

# Benign phrases that contain these terms and would otherwise be false positives.
_ALLOWLIST = """bastard sword, circus clown, clean and jerk, clown fish, dumb luck, dumb terminal, feature creep,
    freak accident, garbage bag*, garbage can, garbage collect*, garbage truck*, idiot proof, jerk chicken,
    keep it simple stupid, knee jerk, pathetic fallacy, pond scum, scope creep, soap scum, take out the trash,
    trash bag*, trash bin, trash can, trash cans, ugly duckling"""


def _split_entries(entries: str) -> list[str]:
    return [entry.strip() for entry in entries.split(",")]


BASE_LEXICON = Lexicon(
    {
        entry: weight
        for group, weight in ((_SEVERE, 6.0), (_INSULTS, 3.5), (_MILD, 2.5))
        for entry in _split_entries(group)
    },
    _split_entries(_ALLOWLIST),
)

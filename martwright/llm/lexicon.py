"""Tokenize text and map the tokens to input symbols for the abusive-clause grammar."""

import re
from collections.abc import Mapping

from martwright.llm.transducers import Symbol

# Built-in vocabulary. Insults and threats are English only; insults in other languages are learned in training.
_KNOWN_WORDS = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch bitches cretin cretins dimwit dumbass halfwit idiot idiots
        imbecile imbeciles jackass loser losers moron morons scum scumbag scumbags""",
    Symbol.MILD_INSULT: """
        brainless clown clowns coward creep disgusting dumb filth fool fools freak idiotic jerk liar moronic
        pathetic repulsive stupid trash ugly vermin vile worthless""",
    Symbol.THREAT: "choke drown hurt kill lynch murder punch rape shoot slaughter stab strangle torture",
    Symbol.TARGET: "he he's her him she she's them they they're you you're your yourself yourselves dich toi vous",
    Symbol.SPEAKER: "i i'd i'll i'm we we'd we'll we're",
    Symbol.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not wasn't weren't won't
        wouldn't jamais kein keine nicht niemals nunca pas""",
    Symbol.REPORT: """
        alleged called claimed claims posted quoted reported said says shouted testified threatened told tweeted
        writes wrote yelled dijo disait sagte""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.CLAUSE_END: ". ! ? ; but",
}
KNOWN_TERMS = {
    word: symbol for symbol, words in _KNOWN_WORDS.items() for word in words.split()
}
KNOWN_TERMS["\n"] = Symbol.LINE_END

# A term is an exact word, or a stem of one of these lengths plus "*", which matches any longer word with that prefix.
_STEM_LENGTHS = range(8, 3, -1)
_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?;,:\n"“”„«»]""")


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and clause delimiters."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def terms_of(word: str) -> list[str]:
    """Return the exact and wildcard terms that match a word, most specific first."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length < len(word)),
    ]


class Lexicon(dict):
    """Memoized mapping from a token to the symbol of its most specific matching term."""

    def __init__(self, terms: Mapping[str, Symbol]):
        super().__init__()
        self._terms = terms
        self._openings = {term[: _STEM_LENGTHS[-1]] for term in terms}

    def __missing__(self, token: str) -> Symbol:
        candidate_terms = (
            terms_of(token) if token[: _STEM_LENGTHS[-1]] in self._openings else ()
        )
        self[token] = next(
            (self._terms[term] for term in candidate_terms if term in self._terms),
            Symbol.WORD,
        )
        return self[token]

    def symbols_of(self, text: str) -> bytes:
        return bytes(map(self.__getitem__, tokenize(text)))

"""Classify a term as abusive or merely mentioned, based on its context window."""

import math
import re

_WINDOW_CHARACTERS = 160
_WINDOW_WORDS = 5

# Cue words in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quotes word term slur insult means "
    "sagte schrieb nannte wort begriff schimpfwort dit écrit traité mot terme insulte "
    "dijo escribió llamó palabra término insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dir dein deine toi vous espèce tú eres usted".split()
)

# The baseline log-odds that a term is abusive, followed by the contribution of each cue.
_UNMARKED = 2.0
_QUOTED = -4.0
_REPORTED = -2.5
_ADDRESSED = 1.0

_QUOTATION = re.compile(
    r"""(?<!\w) (?: "(?=\S)[^"]*" | '(?=\S)(?:[^']|\b'\b)*'(?!\w) | “[^”]*” | „[^“”]*[“”] | «[^»]*» | ‘[^’]*’ )""",
    re.VERBOSE,
)
_SENTENCE_END = re.compile(r"[.!?]\s")
_WORD = re.compile(r"\w+")

# Parts of a name-calling phrase: the opener, optional modifiers, and words that may follow the insult.
_NAME_CALLING_PHRASES = (
    "you are|you're|you’re|youre|u r|you|what|such|shut up|get lost|go away|"
    "du bist|du|so ein|tu es|vous êtes|espèce de|espèce d|eres|pedazo de"
)
_INTENSIFIERS = (
    "a|an|so|such|really|just|little|big|complete|completely|total|totally|absolute|utter|utterly|"
    "fucking|damn|bloody|dumb|stupid|pathetic|ein|eine|un|une|una|tan"
)
_CLAUSE_STARTS = "and|but|who|if|und|et|y"

_PREFIX_WINDOW_CHARACTERS = 60
_NAME_CALLING_PREFIX = re.compile(
    rf"\b(?:{_NAME_CALLING_PHRASES})(?:[ ,]+(?:{_INTENSIFIERS}))*[ ,'’]+\Z"
)
_NAME_CALLING_SUFFIX = re.compile(rf" *(?:[^\w -]|\Z|(?:{_CLAUSE_STARTS})\b)")


def is_name_calling(text: str, start: int, end: int) -> bool:
    """Return whether the word at `start:end` in lowercase `text` ends a phrase such as "you are a ..." or "what a ..."."""
    return bool(
        _NAME_CALLING_SUFFIX.match(text, end)
        and _NAME_CALLING_PREFIX.search(
            text, max(start - _PREFIX_WINDOW_CHARACTERS, 0), start
        )
    )


def abuse_probability(text: str, line_start: int, start: int, end: int) -> float:
    """Return the probability that the term at `start:end` in lowercase `text` is abusive. Mentions score below 0.5.

    Enclosing quotation marks, a line starting with `>` and reported-speech cues lower the probability,
    while second-person words raise it. The context window is limited to the term's line.
    """
    left_context = text[max(start - _WINDOW_CHARACTERS, 0) : start].rpartition("\n")[2]
    right_context = text[end : end + _WINDOW_CHARACTERS].partition("\n")[0]
    quotations = _QUOTATION.finditer(left_context + text[start:end] + right_context)
    is_quoted = text[line_start] == ">" or any(
        match.start() < len(left_context) < match.end() for match in quotations
    )
    context_words = {
        *_WORD.findall(_SENTENCE_END.split(left_context)[-1])[-_WINDOW_WORDS:],
        *_WORD.findall(_SENTENCE_END.split(right_context)[0])[:_WINDOW_WORDS],
    }
    log_odds = (
        _UNMARKED
        + _QUOTED * is_quoted
        + _REPORTED * bool(context_words & _REPORTING_WORDS)
        + _ADDRESSED * bool(context_words & _SECOND_PERSON_WORDS)
    )
    return 1 / (1 + math.exp(-log_odds))

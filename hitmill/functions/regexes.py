"""Translate rule patterns from Perl or Python regex syntax for the engines that run them.

Nearly all patterns run on the JVM. Those that are unsupported there, or could overflow its stack,
fall back to the `regex` module.
"""

import itertools
import re
from collections.abc import Iterable, Sequence

_TOKEN_RE = re.compile(
    r"""
      (?P<set>     \[ \^? \]? (?: \[:\^?[a-z]+:\] | \\. | [^\]\\] )* \] )
    | (?P<escape>  \\ (?: x\w{2} | u\w{4} | U\w{8} | [NpP]\{[^}]*\} | [pP]\w | g<\w+> | [0-9]{1,3} | [A-Za-z] )
                   | \(\?P=\w+\) )
    | (?P<repeat>  [*+?] | \{ (?: [0-9]+ | [0-9]*,[0-9]* ) \} )
    | (?P<open>    \( (?: \?P?<\w+> | \?[A-Za-z-]+ (?=[):]) :? )? )
    | (?P<close>   \) )
    | (?P<branch>  \| )
    | (?P<special> [.^$] )
    | (?P<literal> \\?. )
    """,
    re.VERBOSE | re.DOTALL,
)

_PERL_ONLY_RE = re.compile(
    r"""
      \\Q (?P<quoted> .*? ) (?: \\E | \Z )
    | \\x \{ (?P<code> [0-9A-Fa-f]{1,6} ) \}
    | \\k < (?P<name> \w+ ) >
    | \\c (?P<control> [A-Za-z] )
    | \\ .
    """,
    re.VERBOSE | re.DOTALL,
)

# Match Python semantics: LF is the only line terminator, and classes such as \d are Unicode-aware.
_PYTHON_FLAGS = "(?dU)"

# JVM equivalents of the POSIX classes that do not map directly to a property of the same name.
_POSIX_CLASSES = {
    "word": r"\w",
    "ascii": r"\p{ASCII}",
    "xdigit": r"\p{XDigit}",
    "punct": r"\p{Punct}$+<=>^`|~",
}

# The JVM may recurse on each repetition of a group. Up to this many repetitions are safe.
_MAX_SAFE_REPEATS = 16

# Alternations with more branches than this are split into groups of this size, each guarded by a lookahead.
_BRANCHES_PER_LOOKAHEAD = 8
_LOOKAHEAD_LENGTH = 6


def to_python_regex(pattern: str) -> str:
    """Rewrite the Perl escapes that the `regex` module does not support."""

    def translate_escape(escape: re.Match) -> str:
        match escape.lastgroup:
            case "quoted":
                return re.escape(escape["quoted"])
            case "code":
                return rf"\U{escape['code']:0>8}"
            case "name":
                return f"(?P={escape['name']})"
            case "control":
                return rf"\x{ord(escape['control']) % 32:02X}"
        return escape[0]

    return _PERL_ONLY_RE.sub(translate_escape, pattern)


def to_jvm_regex(pattern: str) -> str:
    """Translate a valid pattern to JVM syntax. The result is equivalent, provided the JVM can compile it."""
    return _PYTHON_FLAGS + _TOKEN_RE.sub(_translate_token, to_python_regex(pattern))


def _translate_token(token: re.Match) -> str:
    text = token.group()
    if token.lastgroup == "set":
        return "[" + re.sub(
            r"(?s)\[:(\^?)([a-z]+):\]|\\U\w{8}|\\.|[\[&]",
            _translate_char_class_member,
            text[1:],
        )
    # JVM group names may contain only ASCII letters and digits.
    if named_group := re.fullmatch(r"\(\?P?<(\w+)>", text):
        return f"(?<g{named_group[1].encode().hex()}>"
    if text.startswith("(?P="):
        return rf"\k<g{text[4:-1].encode().hex()}>"
    if text.startswith("{,"):
        return "{0" + text[1:]
    if re.fullmatch(r"\\(?:0[0-7]?|[0-7]{3})", text):
        return rf"\x{int(text[1:], 8):02X}"
    if text.startswith(r"\U"):
        return rf"\x{{{text[2:]}}}"
    return {"{": r"\{", r"\Z": r"\z", r"\v": r"\x0B"}.get(text, text)


def _translate_char_class_member(member: re.Match) -> str:
    if posix_class := member[2]:
        return (
            f"[{member[1]}"
            + _POSIX_CLASSES.get(posix_class, rf"\p{{{posix_class.title()}}}")
            + "]"
        )
    # Escape `[` and `&`, which the JVM would parse as nested classes and intersections.
    return "\\" + member[0] if member[0] in "[&" else _translate_token(member)


def has_repeated_group(pattern: str) -> bool:
    """Return whether the pattern repeats a group often enough to overflow the JVM stack on long input."""
    for prev_token, token in itertools.pairwise(
        _TOKEN_RE.finditer(to_python_regex(pattern))
    ):
        if (
            prev_token.lastgroup == "close" or prev_token[0] in (r"\R", r"\X")
        ) and token.lastgroup == "repeat":
            max_repeats = (
                "1" if token[0] == "?" else token[0].strip("{}").rpartition(",")[2]
            )
            if not max_repeats.isdigit() or int(max_repeats) > _MAX_SAFE_REPEATS:
                return True
    return False


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals such that every match of the pattern contains at least one of them.

    Takes the longest run of literal characters from each top-level alternative. Returns an empty list
    if there is no such guarantee, e.g. for a pattern with inline flags, comments or no literal characters.
    """
    alternatives = [[""]]
    depth = 0
    for token in _TOKEN_RE.finditer(to_python_regex(pattern)):
        kind, text, runs = token.lastgroup, token.group(), alternatives[-1]
        if kind == "open" and (
            text[-1].isalpha() or token.string.startswith("(?#", token.start())
        ):
            return []
        depth += (kind == "open") - (kind == "close")
        if depth == 0 and kind == "branch":
            alternatives.append([""])
        elif depth == 0 and kind == "literal":
            runs[-1] += text[-1]
        else:
            if kind == "repeat":
                runs[-1] = runs[-1][:-1]
            runs.append("")
    literals = [max(runs, key=len) for runs in alternatives]
    return literals if all(literals) else []


def map_to_shortest_prefix(words: Iterable[str]) -> dict[str, str]:
    """Map each word to its shortest prefix in `words`, which may be the word itself."""
    prefixes: dict[str, str] = {}
    current_prefix = None
    for word in sorted(set(words)):
        if current_prefix is None or not word.startswith(current_prefix):
            current_prefix = word
        prefixes[word] = current_prefix
    return prefixes


def build_keyword_regex(words: Sequence[str]) -> str:
    """Build a regex that captures every occurrence of the words in group 1. They must be sorted and prefix-free.

    The JVM tries the branches of an alternation sequentially at every position. A cheap lookahead on
    the next few characters rules out most positions. For the rest, merging common prefixes into a trie
    and guarding wide alternations by their first characters leaves few attempts, regardless of word count.
    """
    chars_by_position = itertools.islice(zip(*words, strict=False), _LOOKAHEAD_LENGTH)
    lookahead = "".join(
        f"[{''.join(map(re.escape, sorted(set(chars))))}]"
        for chars in chars_by_position
    )
    return f"(?={lookahead})(?=({_build_trie_regex(words)}))"


def _build_trie_regex(words: Sequence[str]) -> str:
    if len(words) == 1:
        return re.escape(words[0])
    branches = [
        (re.escape(first_char), _build_trie_regex([word[1:] for word in group]))
        for first_char, group in itertools.groupby(words, key=lambda word: word[0])
    ]
    return _build_alternation(branches)


def _build_alternation(branches: Sequence[tuple[str, str]]) -> str:
    if len(branches) == 1:
        return "".join(branches[0])
    if len(branches) <= _BRANCHES_PER_LOOKAHEAD:
        return f"(?:{'|'.join(first_char + rest for first_char, rest in branches)})"
    groups = [
        branches[i : i + _BRANCHES_PER_LOOKAHEAD]
        for i in range(0, len(branches), _BRANCHES_PER_LOOKAHEAD)
    ]
    return f"{_build_lookahead(branches)}(?:{'|'.join(_build_lookahead(group) + _build_alternation(group) for group in groups)})"


def _build_lookahead(branches: Sequence[tuple[str, str]]) -> str:
    return f"(?=[{''.join(first_char for first_char, _ in branches)}])"

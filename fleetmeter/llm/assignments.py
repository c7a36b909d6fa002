"""Lex assignments in source code and configuration, and find the literals that flow into a sensitive name.

Lexing and constant propagation both run in time linear in the text length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

# Confidence that a name with one of these suffixes holds a secret.
_SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase secret apikey secretkey privatekey accesskey",
    0.9: "token pwd credential credentials authorization signingkey encryptionkey masterkey licensekey",
    0.6: "key auth pass",
}
_SUFFIX_WEIGHTS = {
    suffix: weight
    for weight, suffixes in _SENSITIVE_SUFFIXES.items()
    for suffix in suffixes.split()
}
_SENSITIVE_STEMS = [
    suffix
    for suffix in _SUFFIX_WEIGHTS
    if not any(other != suffix and other in suffix for other in _SUFFIX_WEIGHTS)
]

_ASSIGNMENT_TARGET = re.compile(
    r"""
    <(?P<tag>[A-Za-z_][\w.-]*+)>(?=[^<>\n]++</(?P=tag)>)
    | ^[ \t]*+ \#[ \t]*+define[ \t]++ (?P<macro>[A-Za-z_]\w*+) [ \t]++
    | ^[ \t]*+ (?P<names>[A-Za-z_][\w.]*+ (?:,[ \t]*+[A-Za-z_][\w.]*+)++) [ \t]++ :?=(?!=) [ \t]*+ \(?+
    | (?<![\w.-]) -{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']?\]?
      (?: [ \t]*+:[ \t]*+[A-Za-z_][\w.\[\]]*+ (?=[ \t]++=) )?
      [ \t]*+ (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)


def _compile_operand_pattern(inner_punctuation: str) -> re.Pattern:
    """Compile a regex for a quoted or bare value. A bare value may contain ``inner_punctuation`` unless an assignment follows it."""
    bare_char = r"""[^\s"'`,;&<>(){}\[\]=:]"""
    return re.compile(
        rf"""
        [rbuf]{{0,2}} (?: (?P<fence>"{{3}}|'{{3}}) (?P<block>(?s:.*?)) (?P=fence)
                        | (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote) )
        | (?![\w.]++(?:[(\[]|://))
          (?P<bare> \$\{{[\w.-]++\}} | {bare_char}++ (?: [{inner_punctuation}]++ (?![\w.-]++[=:(\[]) {bare_char}++ )*+ =*+ )
        """,
        re.VERBOSE,
    )


_OPERAND = _compile_operand_pattern(r",;&=:(){}\[\]")
# An assignment nested in another's value, as in a connection string, ends before the next one, which limits rescanning.
_NESTED_OPERAND = _compile_operand_pattern(r",;&(){}\[\]")
_INDENTED_BLOCK = re.compile(
    r"[|>][+-]?[ \t\r]*+\n(?P<indent>[ \t]++)(?P<block>\S.*+(?:\n(?P=indent).*+)*+)"
)
_OPEN_PAREN = re.compile(r"\(\s*+")
_PLUS = re.compile(r"[ \t]*+\+\s*+")
_PLUS_OR_ADJACENT = re.compile(r"""\s*+(?:\+\s*+|(?=["']))""")
_COMMA = re.compile(r"[ \t]*+,\s*+")
_REFERENCE = re.compile(r"\$\{([\w.-]+)\}|\$([A-Za-z_]\w*)")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_WORD_OR_VARIABLE = re.compile(r"[^\W\d]++(?:[.,;:&-]++[^\W\d]++)*+[.!?]*")
# A letters-only token still counts as a literal if it is long, is not a camelCase identifier, and ends the line.
_LETTERS_AS_VALUE = re.compile(
    r"(?![A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)++\b)[A-Za-z]{14,}+[ \t\r]*+(?:$|#)", re.M
)
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|\{.*\}|%\(?\w+[)%]s?|change_?me|placeholder"
    rf"|(?:your|example|dummy|placeholder)[a-z_ -]*(?:{'|'.join(_SENSITIVE_STEMS)}|word|phrase|here|value)"
)
_MAX_JOINED_PLACEHOLDER_LENGTH = 256
# At or above this entropy, the plausibility of a value, and of any value containing it, is exactly 1.
_ENTROPY_SATURATION_BITS = 1000
_MAX_CHAR_COUNT = 1 << 48


class Literal(NamedTuple):
    """A literal's character range ``[start, end)``, the sensitive name it flows into, and a score from 0 to 1."""

    start: int
    end: int
    name: str
    score: float


class _Operand(NamedTuple):
    """An operand's span, the name it may reference, and the literal text to use if that name does not resolve."""

    span: tuple[int, int]
    name: str | None
    literal: str


@dataclass(frozen=True)
class _Value:
    """A summary of a value for scoring, which stays small no matter how many constants are concatenated.

    ``counts`` holds character frequencies, or ``None`` once entropy saturates. ``text`` is kept if it could be a placeholder.
    """

    counts: Counter | None
    text: str | None

    @classmethod
    def of(cls, text: str) -> "_Value":
        return cls(_counts_unless_saturated(Counter(text)), text)

    @classmethod
    def joined(cls, parts: Sequence["_Value"]) -> "_Value":
        if len(parts) == 1:
            return parts[0]
        if any(part.counts is None for part in parts):
            return cls(None, None)
        counts = Counter()
        texts = [part.text for part in parts]
        for part in parts:
            counts.update(part.counts)
        keep_text = (
            None not in texts and sum(map(len, texts)) <= _MAX_JOINED_PLACEHOLDER_LENGTH
        )
        return cls(
            _counts_unless_saturated(counts), "".join(texts) if keep_text else None
        )

    @cached_property
    def plausibility(self) -> float:
        """Return 0 for a placeholder, otherwise a score that increases with entropy: 0.5 at 14 bits, 0.9 at 47."""
        if self.text is not None and (
            len(self.text) < 6 or _PLACEHOLDER.fullmatch(self.text)
        ):
            return 0.0
        return (
            1.0 if self.counts is None else 1 - 0.5 ** (_entropy_bits(self.counts) / 14)
        )


@dataclass(eq=False)
class _Assignment:
    """An assignment of the concatenated ``operands`` to ``name``."""

    name: str
    operands: list[_Operand]
    value: _Value | None = None
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Assignment"] = field(default_factory=list)


def find_sensitive_literals(text: str, min_score: float) -> Iterator[Literal]:
    """Yield every literal that flows into a sensitive name, directly or through constants and concatenation.

    The score is the name's weight times the plausibility of the full constant-folded value. A literal that flows into
    several names is reported for the highest-scoring one.
    """
    lower_text = text.lower()
    if not any(stem in lower_text for stem in _SENSITIVE_STEMS):
        return
    assignments = list(_parse_assignments(text))
    _propagate_constants(assignments)
    targets = [
        (weight * candidate.value.plausibility, candidate)
        for candidate in assignments
        if (weight := _get_sensitivity_weight(candidate.name))
    ]
    visited = set()
    for score, target in sorted(targets, key=lambda pair: -pair[0]):
        stack = [target] if score >= min_score else []
        while stack:
            if (assignment := stack.pop()) not in visited:
                visited.add(assignment)
                stack += assignment.sources
                yield from (
                    Literal(start, end, target.name, score)
                    for start, end in assignment.literals
                )


def _parse_assignments(text: str) -> Iterator[_Assignment]:
    parsed_end = 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        names = target[target.lastgroup].split(",")
        position = target.end()
        if target.start() < parsed_end:
            operand = _NESTED_OPERAND.match(text, position)
            yield _Assignment(names[0], [_classify_operand(operand)] if operand else [])
            continue
        for name in names:
            operands, parsed_end = _parse_expression(text, position)
            comma = _COMMA.match(text, parsed_end)
            yield _Assignment((name if comma else names[-1]).strip(), operands)
            if not comma:
                break
            position = comma.end()


def _parse_expression(text: str, position: int) -> tuple[list[_Operand], int]:
    """Parse the concatenated operands starting at ``position``; return them and their end offset."""
    if block := _INDENTED_BLOCK.match(text, position):
        return [_classify_operand(block)], block.end()
    operands = []
    end = position
    concat_pattern = _PLUS
    if open_paren := _OPEN_PAREN.match(text, position):
        position = open_paren.end()
        concat_pattern = _PLUS_OR_ADJACENT
    while operand := _OPERAND.match(text, position):
        operands.append(_classify_operand(operand))
        if not (concat_match := concat_pattern.match(text, end := operand.end())):
            break
        position = concat_match.end()
    return operands, end


def _classify_operand(operand: re.Match) -> _Operand:
    span = operand.span(operand.lastgroup)
    content = operand[operand.lastgroup]
    if reference := _REFERENCE.fullmatch(content):
        return _Operand(span, reference[1] or reference[2], "")
    if operand.lastgroup != "bare":
        return _Operand(span, None, content)
    is_name = _WORD_OR_VARIABLE.fullmatch(content) and not _LETTERS_AS_VALUE.match(
        operand.string, span[0]
    )
    return _Operand(span, content, "" if is_name else content)


def _propagate_constants(assignments: list[_Assignment]) -> None:
    """Constant-fold each value. A name resolves to its latest prior assignment or else, as in config files, its first."""
    bindings = {assignment.name: assignment for assignment in reversed(assignments)}
    for assignment in assignments:
        parts = []
        for span, name, literal in assignment.operands:
            if (source := bindings.get(name, assignment)) is not assignment:
                if source.value is None:
                    source.value = _Value.of(
                        "".join(
                            operand.literal
                            for operand in source.operands
                            if operand.name not in bindings
                        )
                    )
                assignment.sources.append(source)
                parts.append(source.value)
            elif literal:
                assignment.literals.append(span)
                parts.append(_Value.of(literal))
        assignment.value = _Value.joined(parts)
        bindings[assignment.name] = assignment


def _get_sensitivity_weight(name: str) -> float:
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    return max(_SUFFIX_WEIGHTS.get("".join(parts[-count:]), 0.0) for count in (1, 2))


def _entropy_bits(counts: Counter) -> float:
    length = counts.total()
    return sum(count * math.log2(length / count) for count in counts.values())


def _counts_unless_saturated(counts: Counter) -> Counter | None:
    capped_counts = Counter(
        {character: min(count, _MAX_CHAR_COUNT) for character, count in counts.items()}
    )
    return (
        capped_counts
        if _entropy_bits(capped_counts) < _ENTROPY_SATURATION_BITS
        else None
    )

"""Normalize a statement to its *point*: a canonical claim that is stable under paraphrasing.

Each clause is split into phrases, relations and numbers. The words of a phrase stay grouped, and
each phrase keeps its semantic role, so "corn yield rose" differs from "yield loss rose" and from
"yield rose in corn". Only the order of those parts, synonyms and stop words are normalized. A
clause with an ambiguous structure keeps its original order.
"""

import re
import string
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import pairwise, zip_longest
from typing import NamedTuple

_COMPARISON_LOOKAHEAD = r"(?=.*\b(?:than|compared)\b)"

# Synonym patterns for comparisons, trends and states. The first match takes precedence.
RELATION_PATTERNS = {
    "tie": "match(?:ed|es)?|equal(?:l?ed|s)?|on (?:a )?par|in line with|the same as|as well as"
    "|(?:similar|comparable) to|kept pace",
    "under": r"(?:beaten|out\w+ed|exceeded|surpassed) by|trail(?:ed|s)?|lag(?:ged|s)?(?: behind)?"
    rf"|underperform\w*|(?:fell )?(?:below|behind|short of)|(?:lower|worse|less|weaker){_COMPARISON_LOOKAHEAD}",
    "over": r"outperform\w*|beats?|exceed\w*|surpass\w*|topped|above|ahead of"
    rf"|(?:higher|better|more|greater|stronger){_COMPARISON_LOOKAHEAD}",
    "up": r"rose|ris(?:es?|en|ing)|increas\w+|rais(?:e[sd]?|ing)|boost\w*|improv\w+|lift(?:ed|s)?"
    r"|climb\w*|went up|higher",
    "down": r"fell|fall(?:s|en|ing)|decreas\w+|declin\w+|drop(?:ped|s)?|lower(?:ed|s)?|went down"
    r"|reduce[sd]?(?![ -](?:n|nitrogen|rate)\b)",
    "steady": "unchanged|steady|stable|(?:stayed|remained) the same",
    "high": "high|elevated",
    "low": "low|deficient|insufficient|inadequate",
    "sufficient": "sufficient|adequate",
    "uniform": "uniform|consistent",
    "uneven": "uneven|patchy|variable|irregular",
    "strong": "strong|vigorous|robust",
    "weak": "weak|poor",
}

# Canonical subjects of a finding, mapped to their synonym patterns.
SUBJECT_PATTERNS = {
    "control": r"(?:untreated )?(?:control|check)(?! (?:an?|the|your)\b)"
    "|untreated(?: plots?| strips?)?|ntc",
    "region": "(?:regional|state) (?:average|mean|benchmark)|region|peers|benchmark"
    "|(?<=above |below | than )average",
    "product": "products?|treatments?",
}
MEASURE_PATTERNS = {
    "yield": r"(?:grain )?y[ie]{2}ld\w*",
    "moisture": "(?:grain )?moisture(?: content)?",
    "stand": "(?:plant )?(?:stand(?: counts?)?|population)|emergence",
    "vigor": "(?:early )?vigou?r",
    "biomass": "biomass|fresh weight",
    "nitrogen": "nitrogen|n",
    "phosphorus": "phosphorus|p",
    "potassium": "potassium|potash|k",
    "sulfur": "sulf?(?:ph)?ur|s",
    "nitrate": "nitrates?",
    "om": "organic matter|om",
}
QUALIFIER_PATTERNS = {
    "not": "not|no|without|nothing|neither|nor|failed to",
    "never": "never",
    "cannot": "can ?not",
    "maybe": "(?-i:may)|might|could|perhaps|possibly",
    "supposing": "would|whether|if",
    "rarely": "rarely|seldom",
    "hardly": "hardly|barely",
    "almost": "almost|nearly",
}

# "Better" means "higher" only for these measures. For moisture or lodging, lower is better.
_HIGHER_IS_BETTER_MEASURES = ("yield", "stand", "vigor", "biomass")
_EVALUATIVE_PATTERN = re.compile(
    "improv|better|worse|perform|beat|trail|lag|ahead|behind", re.IGNORECASE
)

# Attribution words, which are normally excluded from the claim. They are kept in statements like
# "the crew was late" and "sulfur was not measured", which are findings in themselves.
REPORTING_NOUNS = frozenset("crew data results sheet".split())
REPORTING_VERBS = frozenset(
    """entered found listed lists logged measured noted observed recorded reported reports saw seen
    show showed shows""".split()
)

# Function words and emphasis words that do not contribute to a claim in any report.
STOP_WORDS = frozenset(
    """a about also an approximately are around as at be been being by came clearly compared did do
    does for had has have here however in indeed is it its levels notably of on overall reached
    reading remained roughly stayed stood summary than that the their there these this to using was
    we were when with""".split()
)

# Degree modifiers. Omitting one makes a statement less precise but does not change its claim.
DEGREE_WORDS = frozenset(
    """again considerably greatly markedly modestly noticeably quite really sharply slightly
    somewhat strongly very""".split()
)

# The semantic role that each preposition assigns to the following phrase.
_PREPOSITION_ROLES = {
    **dict.fromkeys(["by", "using", "with"], "by"),
    **dict.fromkeys(["at", "in", "on"], "in"),
    **{word: word for word in ("around", "for", "to", "when")},
}
# A number after these prepositions is a level, date or condition rather than the size of a change.
_NUMBER_ROLES = frozenset("at for in on to using with".split())
_ARTICLES = frozenset("a an the its their".split())
_HAVE_VERBS = frozenset("had has have".split())
_LINKING_VERBS = frozenset(
    "is are was were be been reached remained stayed stood came".split()
)
_LINKING_WORDS = _LINKING_VERBS | {"of", "at"}

_LEXICON = {
    **QUALIFIER_PATTERNS,
    **RELATION_PATTERNS,
    **SUBJECT_PATTERNS,
    **MEASURE_PATTERNS,
}
# The regex engine can reject an alternative on its first character only if it is case-sensitive and
# ungrouped. So scan lowercased text, and match only ``known`` tokens against the named groups.
_TOKEN_PATTERN = re.compile(
    r"(?P<figure>(?<![\w.])-?[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]+)?+(?!%\w))"
    r"""|(?P<sign>(?<=\w)\+|[^-+\w\s.,;:!?'"‘’“”()\[\]*#`/–—•…])"""
    rf"|\b(?=\w)(?:(?P<known>{'|'.join(_LEXICON.values())})|(?P<other>\w+))\b"
)
_KNOWN = re.compile(
    "|".join(rf"(?P<{term}>{pattern})\b" for term, pattern in _LEXICON.items())
    + r"|(?P<other>\w+)",
    re.IGNORECASE,
)
# Lowercases the characters that ``re.IGNORECASE`` matches to a-z. Unlike ``lower``, it keeps offsets.
_LOWERCASE_TABLE = str.maketrans(
    string.ascii_uppercase + "\u0130\u0131\u017f\u212a", string.ascii_lowercase + "iisk"
)
_TOKEN_KINDS = {
    "figure": "figure",
    **dict.fromkeys(RELATION_PATTERNS, "relation"),
    **dict.fromkeys(QUALIFIER_PATTERNS, "qualifier"),
}
_COMPARISONS = ("over", "under", "tie")
_WORD_PATTERN = re.compile(r"\w+")

# A short introductory phrase ending in a comma, unless it says where or when the statement applies.
_INTRO_PHRASE_PATTERN = re.compile(
    r"\W*(?!(?:In|With|Under|After|Before|During|Among)\b)([A-Z][a-z]*(?: [a-z]+){1,5}), "
)
_CLAUSE_BREAK_PATTERN = re.compile(
    r",? (?:and|but|while|whereas|although) |[,;] ", re.IGNORECASE
)
_TEXT_REPLACEMENTS = {
    re.compile(r"an['’]t\b"): "annot",
    re.compile(r"n['’]t\b"): " not",
    re.compile(r"[Ii](?<!\w.)n (?:brief|short), "): "",
    re.compile(r"['’]s\b"): "",
    re.compile("out-?yield"): "yield exceed",
    re.compile(r"per ?cent\b"): "%",
    re.compile(r"[−–](?<!\w.)(?=[0-9])"): "-",
}
_SUFFIX_PATTERN = re.compile(r"(?<=\w{3})(?:ed|(?<!s)e?s|e)$")
_FILLER_CANDIDATES = (
    REPORTING_NOUNS | REPORTING_VERBS | DEGREE_WORDS | STOP_WORDS | {"level"}
)

# Size limits for the token, introductory phrase and clause caches.
_MAX_CACHE_ENTRIES = 1 << 16
_MAX_CACHED_TEXT_CHARS = 200


class ParsedStatement(NamedTuple):
    """A statement's canonical ``claim``, with its framing phrases and degree modifiers.

    ``frames`` holds possible boilerplate, such as an introductory phrase or "the gauge read", which
    can only be confirmed across all texts. ``degrees`` pairs each degree modifier with its clause.
    """

    claim: str
    frames: list[str]
    degrees: list[str]


class _Token(NamedTuple):
    """A token whose regex ``group`` is ``figure``, ``sign``, ``other`` or a lexicon key."""

    text: str
    group: str
    kind: str
    lower: str
    meaning: str


class _Clause(NamedTuple):
    """A parsed clause. ``said`` is its canonical form, or None if it has only filler words."""

    said: str | None
    stands_alone: bool
    frames: tuple[str, ...]
    degrees: tuple[str, ...]


class _ClausePart(NamedTuple):
    """A ``phrase``, ``figure``, ``relation`` or ``qualifier``; ``gap`` is the preceding filler."""

    kind: str
    gap: list[str]
    tokens: list[_Token]

    @property
    def role(self) -> str:
        if not self.gap:
            return ""
        if "compared" in self.gap:
            return "than"
        if self.kind == "figure" and (_LINKING_VERBS | REPORTING_VERBS).isdisjoint(
            self.gap
        ):
            return next(
                (word for word in reversed(self.gap) if word in _NUMBER_ROLES), ""
            )
        role = next(
            (
                _PREPOSITION_ROLES[word]
                for word in reversed(self.gap)
                if word in _PREPOSITION_ROLES
            ),
            "",
        )
        return role if self.kind == "phrase" or role == "to" else ""

    @property
    def words(self) -> list[str]:
        """The canonical form of each token. Unit symbols keep their case, since mg is not Mg."""
        if self.kind != "figure":
            return [token.meaning for token in self.tokens]
        return [
            (
                token.text
                if token.group == "other" and len(token.text) <= 2
                else token.meaning
            )
            for token in self.tokens
        ]


def parse_statement(statement: str) -> ParsedStatement:
    """Parse a statement into its canonical claim, framing phrases and degree modifiers."""
    text = statement
    for pattern, replacement in _TEXT_REPLACEMENTS.items():
        text = pattern.sub(replacement, text)
    frames = set()
    degrees = set()
    clauses = []
    all_independent = True
    if (intro_match := _INTRO_PHRASE_PATTERN.match(text)) and (
        intro_frames := _parse_intro_frames(intro_match[1])
    ) is not None:
        frames = set(intro_frames)
        text = text[intro_match.end() :]

    for clause in map(_parse_clause, _CLAUSE_BREAK_PATTERN.split(text)):
        frames.update(clause.frames)
        degrees.update(clause.degrees)
        if clause.said is not None:
            clauses.append(clause.said)
            all_independent &= clause.stands_alone

    claim = (
        "; ".join(sorted(clauses) if all_independent else clauses) or statement.lower()
    )
    return ParsedStatement(
        claim + "?" * statement.endswith("?"), sorted(frames), sorted(degrees)
    )


def _memoize(read: Callable) -> Callable:
    """Add a bounded cache that, unlike ``lru_cache``, works on executors without this package."""
    cache = {}

    def wrapper(*args: str) -> object:
        if args in cache:
            return cache[args]
        result = read(*args)
        if len(cache) >= _MAX_CACHE_ENTRIES:
            cache.clear()
        if len(args[0]) <= _MAX_CACHED_TEXT_CHARS:
            cache[args] = result
        return result

    return wrapper


@_memoize
def _parse_intro_frames(opening: str) -> tuple[str, ...] | None:
    """Return an introductory phrase's frames, or None if it must be parsed as a clause.

    It counts as a clause if it contains a lexicon term, number or symbol.
    """
    if any(token.group != "other" for token, _ in _tokens(opening)):
        return None
    return (opening.lower(),) if _parts(opening) else ()


@_memoize
def _parse_clause(text: str) -> _Clause:
    parts = _parts(text)
    frames = (" ".join(parts.pop(0).words),) if _has_reporting_frame(parts) else ()
    canonical = _normalize_clause(parts)
    degrees = [
        f"{word} {canonical}"
        for word in DEGREE_WORDS.intersection(_WORD_PATTERN.findall(text.lower()))
    ]
    is_independent = bool(parts) and _is_independent_clause(parts)
    return _Clause(canonical if parts else None, is_independent, frames, tuple(degrees))


def _tokens(clause: str) -> Iterator[tuple[_Token, int]]:
    """Yield each token in a clause with its end offset."""
    lowercased = (
        clause.lower() if clause.isascii() else clause.translate(_LOWERCASE_TABLE)
    )
    for match in _TOKEN_PATTERN.finditer(lowercased):
        (start, end), group = match.span(), match.lastgroup
        if group == "known":
            group = _KNOWN.match(clause, start).lastgroup
        yield _build_token(clause[start:end], group), end


@_memoize
def _build_token(text: str, group: str) -> _Token:
    if group == "figure":
        canonical = str(Decimal(text.replace(",", "")).normalize())
    else:
        canonical = (
            group if group in _LEXICON else _SUFFIX_PATTERN.sub("", text.lower())
        )
    return _Token(
        text, group, _TOKEN_KINDS.get(group, "phrase"), text.lower(), canonical
    )


def _is_generic_phrase(part: _ClausePart) -> bool:
    return all(token.group == "other" and token.text.islower() for token in part.tokens)


def _is_filler_word(
    token: _Token, clause: str, end: int, earlier: list[_ClausePart], gap: list[str]
) -> bool:
    """Return whether a word is filler in context. Uppercase marks a name, e.g. a block or state."""
    word = token.lower if token.group == "other" else ""
    if word in REPORTING_NOUNS:
        next_word = _WORD_PATTERN.search(clause, end)
        return bool(next_word) and next_word[0].lower() in REPORTING_VERBS
    if word in REPORTING_VERBS:
        return not any(part.kind == "qualifier" for part in earlier)
    if word == "level":
        return _LINKING_VERBS.isdisjoint(gap)
    is_name = (
        token.text.isupper() and not clause.isupper() and (earlier or len(word) > 1)
    )
    return word in DEGREE_WORDS or (word in STOP_WORDS and not is_name)


def _parts(clause: str) -> list[_ClausePart]:
    parts, gap, previous_kind = [], [], None
    for token, end in _tokens(clause):
        if token.lower in _FILLER_CANDIDATES and _is_filler_word(
            token, clause, end, parts, gap
        ):
            gap.append(token.lower)
            continue
        kind = token.kind
        connectors = (
            set(gap) - _ARTICLES if gap and kind == previous_kind == "phrase" else None
        )
        is_adjacent = (
            not gap and kind == "phrase" and previous_kind in ("phrase", "figure")
        )
        if is_adjacent or (connectors and connectors <= _HAVE_VERBS):
            parts[-1].tokens.append(token)
        elif connectors == {"of"}:
            parts[-1].tokens.extend([_build_token("of", "other"), token])
        else:
            parts.append(_ClausePart(kind, gap, [token]))
            previous_kind = kind
        gap = []
    return parts


def _has_reporting_frame(parts: list[_ClausePart]) -> bool:
    """Return whether a leading generic phrase introduces a number for another named subject."""
    return (
        {part.kind for part in parts} == {"phrase", "figure"}
        and _is_generic_phrase(parts[0])
        and not parts[0].role
        and _LINKING_WORDS.isdisjoint(parts[1].gap)
        and parts[1].role in ("", "for")
        and any(
            part.kind == "phrase" and not _is_generic_phrase(part) for part in parts[1:]
        )
    )


def _is_independent_clause(parts: list[_ClausePart]) -> bool:
    """Return whether a clause has its own subject and predicate, and so can be reordered."""
    has_predicate = any(part.kind in ("relation", "figure") for part in parts)
    return parts[0].kind == "phrase" and not parts[0].role and has_predicate


def _normalize_clause(parts: list[_ClausePart]) -> str:
    parts_by_kind = {"qualifier": [], "figure": [], "relation": [], "phrase": []}
    for part in parts:
        parts_by_kind[part.kind].append((part.role, part.words))
    relations = parts_by_kind["relation"]
    phrases = parts_by_kind["phrase"]
    normalized = None
    if len(parts_by_kind["figure"]) == 1 and not relations:
        normalized = [
            words if i == 0 else (role, words)
            for i, (role, words) in enumerate(phrases)
        ]
        # Without a relation, the "at" in "pH at 6" only introduces the value.
        parts_by_kind["figure"] = [
            (role.removeprefix("at"), words) for role, words in parts_by_kind["figure"]
        ]
    elif len(parts_by_kind["figure"]) <= 1 and len(relations) == 1:
        relation_idx = [part.kind for part in parts].index("relation")
        operands = (
            [part for part in side if part.kind == "phrase"]
            for side in (parts[:relation_idx], parts[relation_idx:])
        )
        (relation,) = parts[relation_idx].words
        normalized = (
            _normalize_comparison
            if relation in _COMPARISONS
            else _normalize_description
        )(relation, *operands)
        if normalized and not set(normalized[1][-1:]) & set(_HIGHER_IS_BETTER_MEASURES):
            normalized.append(
                bool(_EVALUATIVE_PATTERN.search(parts[relation_idx].tokens[0].text))
            )
        if relation in _COMPARISONS and not _has_simple_operands(parts):
            normalized = None
    if normalized is None:
        return str(
            [
                _get_literal_form(part, next_part)
                for part, next_part in zip_longest(parts, parts[1:])
            ]
        )

    # Keep negation scope: "yield rose without nitrogen" is not "yield did not rise with nitrogen".
    scoped_qualifiers = [
        (
            part.words,
            next_part.words if next_part and next_part.kind == "phrase" else [],
        )
        for part, next_part in zip_longest(parts, parts[1:])
        if part.kind == "qualifier"
    ]
    return str([sorted(scoped_qualifiers), parts_by_kind["figure"], normalized])


def _has_simple_operands(parts: list[_ClausePart]) -> bool:
    """Return whether no operand is a number ("above 200") or qualified ("corn without sulfur")."""
    return not any(
        (part.kind, next_part.kind) in [("relation", "figure"), ("qualifier", "phrase")]
        for part, next_part in pairwise(parts)
    )


def _get_literal_form(part: _ClausePart, after: _ClausePart | None) -> tuple:
    """Return a part's role and words, for clauses that keep their original order.

    A relation before an unknown word, as in "lower leaves", cannot safely be mapped to a synonym.
    """
    is_attributive = (
        part.kind == "relation"
        and after
        and not after.gap
        and _is_generic_phrase(after)
    )
    return (
        part.role,
        "by" in part.gap,
        part.tokens[0].lower if is_attributive else part.words,
    )


def _normalize_comparison(
    relation: str, before: list[_ClausePart], after: list[_ClausePart]
) -> list:
    """Return the comparison type, the compared measure, and the operands with the greater first."""
    operands = [
        [word for part in side for word in part.words] for side in (before, after)
    ]
    measures = MEASURE_PATTERNS.keys() & {*operands[0], *operands[1]}
    is_instrumental = any(
        part.role == "by" and measures & set(part.words) for part in before + after
    )
    compared_measure = (
        list(measures) if len(measures) == 1 and not is_instrumental else []
    )
    operands = [
        [word for word in words if word not in compared_measure]
        + [
            part.role
            for part in side[1:]
            if part.role and part.words != compared_measure
        ]
        for words, side in zip(operands, (before, after))
    ]
    if relation == "tie":
        return ["tie", compared_measure, sorted(operands)]
    return [
        "differs",
        compared_measure,
        operands if relation == "over" else operands[::-1],
    ]


def _normalize_description(
    relation: str, before: list[_ClausePart], after: list[_ClausePart]
) -> list | None:
    """Return the state or trend, its target, and the other phrases by role; None if ambiguous."""
    if (
        before
        and all(part.role for part in before + after)
        and before[-1].words[-1] in MEASURE_PATTERNS
    ):
        *before, fronted_phrase = before
        modifier_tokens = fronted_phrase.tokens[:-1]
        subject_tokens = fronted_phrase.tokens[-1:]
        before += [
            fronted_phrase._replace(tokens=modifier_tokens),
            _ClausePart("phrase", [], subject_tokens),
        ]
    subjects, objects = (
        [part for part in side if not part.role] for side in (before, after)
    )
    if len(subjects) > 1 or len(objects) > 1 or not subjects + objects:
        return None
    target = (objects or subjects)[0]
    modifiers = [
        (part.role or "by", part.words) for part in before + after if part is not target
    ]
    return [relation, target.words, sorted(modifiers)]

"""Java regular expressions and short name lists for detecting personal data (PII) in text."""

from typing import NamedTuple


class Script(NamedTuple):
    """Naming conventions for one writing system, and the letters used to generate pseudonyms."""

    letters: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    female_names: list[str]
    male_names: list[str]


# Common given names that are rarely also ordinary words. The consonants exclude those that end a
# surname suffix, so that a generated stem is never mistaken for a stem plus suffix.
SCRIPTS = [
    Script(
        r"\p{IsLatin}",
        "bdfgklmnprstv",
        "aeiou",
        "a",
        "o",
        """Alice Amanda Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah
        Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie
        Mary Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
        """Ahmed Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier
        John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Mohammed Pablo Paul
        Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    ),
    Script(
        r"\p{IsCyrillic}",
        "бгдзклмпрст",
        "аеиоу",
        "ина",
        "ан",
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ),
    Script(
        r"\p{IsGreek}",
        "βγδζκλμνπρτ",
        "αειο",
        "ία",
        "ος",
        "Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
        "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    ),
]

# Titles that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Madam Frau Mme Madame Mlle Sra Señora Srta Госпожа Κυρία".split(),
    "male": "Mr Sir Herr Herrn Monsieur Sr Señor Господин Κύριος".split(),
    "given": "Dr Prof Professor Доктор".split(),
}

# Self-introduction phrases that precede a name.
_NAME_INTRO_PATTERNS = [
    "[Mm]y name is",
    "[Ii]ch heiße",
    "[Mm]ein Name ist",
    "[Jj]e m['’]appelle",
    "[Mm]e llamo",
    "[Мм]еня зовут",
    "[Μμ]ε λένε",
]

# Particles that precede a surname. They are preserved when the name is replaced.
_SURNAME_PARTICLE = (
    "(?:(?:van|von)(?: de[nr])?|de(?: l(?:as?|os))?|d[aiu]|del|dos|bin|ibn) "
)

# Gender and case suffixes of Russian and Greek surnames. They are preserved on replacement.
SURNAME_SUFFIX = "(?<=..)(?:(?:ов|ев|ёв|ин)(?:а|у|ым|ой|е|ы)?|ск(?:ий|ая|ого|ой|ому)|[οό]ς|ο[υύ]|[ηήαά]ς?)$"

# Grammatical case suffixes of Russian names.
CASE_SUFFIX = r"(?<=\p{IsCyrillic}{3})(?:ого|ому|[оеы]м|[оеи]й|ая|[аяуюеыий])$"

# Words before or within a name that mark it as a place or an organization rather than a person.
_PLACE_PREFIXES = "Santa San São Saint St Lake Mount Fort Port".split()
NON_PERSON_WORDS = """River County Valley Island Islands Bay Creek Falls City Street Avenue Road
    Square Bridge Airport Station University College School Hospital Museum Library Institute
    Foundation Award Prize Customer Service Support Sales Team Office Press Desk""".split()

# Context that precedes version or section numbers resembling IP addresses, and card numbers.
NUMBERING_CONTEXT = (
    r"(?i)\b(?:version|ver|release|build|section|chapter|clause|item)[.:]? $"
)
CARD_CONTEXT = r"(?i)\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)"

# An email local part that may consist of a given name and a surname.
NAME_IN_EMAIL = r"(\p{L}{2,40}+)([._-])(\p{L}{2,40}+)\d{0,4}+@"

UPPERCASE_WORD = r"\p{Lu}{2,40}+(?![\p{L}\p{N}@])"
CAPITALIZED_WORD = (
    r"(?:Mc|Mac|[OD]['’])?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?(?![\p{L}\p{N}@])"
)

TITLE = rf"(?:{'|'.join(title for titles in TITLES.values() for title in titles)})\.? "
_GIVEN_NAME = "|".join(
    name for script in SCRIPTS for name in script.female_names + script.male_names
)
_SUBSEQUENT_NAME = (
    rf" (?:\p{{Lu}}\. ){{0,2}}+(?:{_SURNAME_PARTICLE})?(?!{TITLE}){CAPITALIZED_WORD}"
)

# Up to four names after a title or an introduction, or a known given name and up to three more.
PERSON = (
    rf"(?=\p{{Lu}})(?:(?:(?:{TITLE}){{1,3}}+(?:\p{{Lu}}\. ){{0,2}}+(?:{_SURNAME_PARTICLE})?"
    rf"|(?<=\p{{Ll}} )(?<=(?:{'|'.join(_NAME_INTRO_PATTERNS)}) )){CAPITALIZED_WORD}"
    rf"|(?=(?:{_GIVEN_NAME}){_SUBSEQUENT_NAME})(?<!(?:{'|'.join(_PLACE_PREFIXES)})\.? )\p{{L}}++)"
    rf"(?:{_SUBSEQUENT_NAME}){{0,3}}"
)


class IdentifierPattern(NamedTuple):
    """A pattern for one identifier type: the ``lead`` prefix is preserved, ``value`` is replaced."""

    kind: str
    lead: str
    value: str


_END_BOUNDARY = r"(?![\p{L}\p{N}]|[.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_EMAIL_LOCAL_PART = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_SECRET_NAME = (
    "(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key)"
)
_SECRET_CHARACTER = r"""[^\s"'<>,;]"""

# If several patterns match at the same position, the first takes precedence. The key prefixes are
# those that cloud and code hosting providers publish for their access keys.
IDENTIFIER_PATTERNS = [
    IdentifierPattern(
        "email",
        "",
        rf"{_EMAIL_LOCAL_PART}@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}+",
    ),
    IdentifierPattern(
        "secret", "BEGIN [A-Z ]{0,20}PRIVATE KEY-----", r"[\w+/=\s]{16,}+"
    ),
    IdentifierPattern("secret", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++"),
    IdentifierPattern("secret", "Bearer ", r"(?!eyJ)[\w.~+/-]{19,}[\w=]"),
    IdentifierPattern("secret", "A[KS]IA", f"[A-Z0-9]{{16}}{_END_BOUNDARY}"),
    IdentifierPattern(
        "secret", "(?:gh[pousr]_|sk-|[sp]k_live_|xox[bpas]-|AIza)", r"[\w-]{20,}+"
    ),
    IdentifierPattern(
        "secret",
        rf"""{_SECRET_NAME}["']?(?: ?[=:] ?["']|=| ?[=:] ?(?=\S{{0,40}}\d))""",
        rf"(?=\S{{0,8}}\w){_SECRET_CHARACTER}{{5,}}[\p{{L}}\p{{N}}=]",
    ),
    IdentifierPattern(
        "iban",
        "",
        rf"[A-Z]{{2}}\d\d ?[A-Z0-9]{{4}}(?: ?(?![A-Z]{{4}})[A-Z0-9]{{4}}){{2,6}}"
        rf"(?: ?[A-Z]?\d{{1,3}})?{_END_BOUNDARY}",
    ),
    IdentifierPattern(
        "card",
        "",
        rf"(?<!\d\.)(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_END_BOUNDARY}",
    ),
    IdentifierPattern("ssn", "", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}"),
    IdentifierPattern(
        "ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{L}}\p{{N}}]|\.\d)"
    ),
    IdentifierPattern(
        "ipv6",
        "",
        rf"(?=[0-9a-fA-F]{{4}}:)(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{1,6}}:(?:{_HEXTET}:){{0,5}})"
        rf"{_HEXTET}(?![\p{{L}}\p{{N}}:])",
    ),
    IdentifierPattern(
        "phone",
        r"(?:\+1[ .-]?|1-)?",
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}{_END_BOUNDARY}",
    ),
    IdentifierPattern(
        "phone", "", rf"(?<!\d )[2-9]\d\d [2-9]\d\d \d{{4}}(?! \d){_END_BOUNDARY}"
    ),
    IdentifierPattern(
        "phone",
        "",
        rf"(?<!\d[ .])0[1-9]\d{{1,3}} \d{{3,4}} ?\d{{3,4}}(?! \d){_END_BOUNDARY}",
    ),
    IdentifierPattern(
        "phone", r"\+1[ .-]?", rf"\d{{3}} ?\d{{3}}[ -]?\d{{4}}{_END_BOUNDARY}"
    ),
    IdentifierPattern(
        "phone",
        r"\+(?:[2-9]\d{0,2}[ .-]|7|[2-9]\d)",
        rf"\(?\d(?:\)?[ .-]?\d){{6,11}}{_END_BOUNDARY}",
    ),
]

ANY_IDENTIFIER = "|".join(
    f"{pattern.lead}{pattern.value}" for pattern in IDENTIFIER_PATTERNS
)


def anchor_at_word_start(*patterns: str) -> str:
    """Return an alternation of ``patterns`` that matches only where no letter or digit precedes."""
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(patterns)})"

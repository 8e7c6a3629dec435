"""PII definitions: entity types, their regex patterns, and the dictionary of known given names."""

from __future__ import annotations

from dataclasses import dataclass

# Common given names by script and gender. A name's surrogate comes from the same group.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika "
        "Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Alejandro Antonio Carlos Charles Christopher Daniel David François George Hans Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Luis Lukas Manuel Matthew Michael Miguel Nicolas Paul Peter "
        "Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics that precede a name.
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Herr|Frau|Monsieur|Madame|Señor|Señora|[Гг]-н|[Гг]-жа)"
# Gender-specific suffixes of surnames and patronymics.
_GENDERED_ENDING = "(?:ович|евич|овна|евна|ский|ская|ова|ева|ина|ов|ев|ин|ski|ska|ová|son|dóttir|ος|ου|ης|ας)$"
# Street types follow the name in English, form a compound with it in German, and precede it in Romance languages.
_STREET_SUFFIX = "(?:Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd|Blvd)"
_STREET_COMPOUND_SUFFIX = "(?:straße|strasse|gasse|allee)"
_STREET_FRENCH = "(?:rue|avenue|boulevard|allée|impasse)"
_STREET_IBERIAN = "(?:Calle|Avenida|Paseo|Rua)"
_PARTICLES = "(?: (?:de|del|des|du|da|do|la|las|los)){0,2}"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+"
_STREET_NAME = rf"{NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = (
    "(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_SECRET_CONFIG_KEY = rf"""(?=[\w-]{{3,24}}+["']?[ \t]*[=:]){_SECRET_NAME}["']?"""


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. Its patterns apply to the value after removing ``ignored`` and folding case."""

    name: str
    ignored: str | None = None
    folds_case: bool = True
    # Prefix and suffix preserved in the surrogate, because they identify the type rather than the person.
    kept_head: str = "^"
    kept_tail: str = r"\z"


@dataclass(frozen=True)
class EntityPattern:
    """Java regexes for one entity format. The ``context`` preceding the value is left unchanged."""

    kind: EntityKind
    value: str
    context: str = ""


EMAIL = EntityKind("email", kept_tail=r"\.[^.]+$")
PHONE = EntityKind("phone", ignored=r"\D", kept_head=r"^\d")
CARD = EntityKind("card", ignored=r"\D", kept_head=r"^\d")
NATIONAL_ID = EntityKind("national_id", ignored=r"\D", kept_head=r"^\d")
IBAN = EntityKind("iban", ignored=" ", kept_head="^[a-z]{2}")
IPV4 = EntityKind("ipv4")
IPV6 = EntityKind("ipv6")
MAC = EntityKind("mac", ignored=":")
SECRET = EntityKind("secret", folds_case=False)
# Only the street name is replaced, so addresses on the same street still share one afterwards.
STREET = EntityKind(
    "street",
    ignored=r"[\d,]",
    kept_tail=f"(?i)(?: {_STREET_SUFFIX}|{_STREET_COMPOUND_SUFFIX} )$",
)
GIVEN_NAME = EntityKind("given_name")
SURNAME = EntityKind("surname", kept_tail=f"(?<=..){_GENDERED_ENDING}")
KINDS = (
    EMAIL,
    PHONE,
    CARD,
    NATIONAL_ID,
    IBAN,
    IPV4,
    IPV6,
    MAC,
    SECRET,
    STREET,
    GIVEN_NAME,
    SURNAME,
)

# If two patterns match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        EMAIL,
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern(SECRET, "[A-Z0-9]{16}", "A[KS]IA"),
    EntityPattern(
        SECRET,
        r"[\w-]{19,}[A-Za-z0-9]",
        "(?:gh[pousr]_|xox[abprs]-|[sp]k_(?:live|test)_|sk-|AIza)",
    ),
    EntityPattern(
        SECRET, r"[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{9,}[A-Za-z0-9]", "(?:Bearer )?eyJ"
    ),
    EntityPattern(SECRET, r"[\w.~+/-]{19,}[A-Za-z0-9]", "Bearer "),
    EntityPattern(
        SECRET,
        r"[A-Za-z0-9+/=\s]{31,}[A-Za-z0-9]",
        "PRIVATE KEY-----(?<=BEGIN [A-Z ]{0,12}PRIVATE KEY-----)",
    ),
    EntityPattern(
        SECRET,
        r"""[^\s"',;]{5,}[\p{L}\p{N}]""",
        _SECRET_CONFIG_KEY + r"""[ \t]*(?:=[ \t]*|:[ \t]*(?=["']|\S{0,64}\d))["']?""",
    ),
    EntityPattern(
        IBAN,
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){1,2}(?: ?\d{4}){2}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{1,4}){0,4}",
    ),
    EntityPattern(
        CARD, r"(?<!\d[.,])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
    ),
    EntityPattern(NATIONAL_ID, r"\d{3}-\d\d-\d{4}"),
    EntityPattern(IPV4, rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        IPV6,
        rf"{_HEXTET}+:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
    ),
    EntityPattern(MAC, "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    EntityPattern(STREET, f"{_STREET_NAME} {_STREET_SUFFIX}", r"\d{1,5}+[A-Za-z]? "),
    EntityPattern(STREET, _STREET_NAME, rf"\d{{1,4}}+,? {_STREET_FRENCH}{_PARTICLES} "),
    EntityPattern(
        STREET, rf"{_STREET_NAME},? \d{{1,4}}", f"{_STREET_IBERIAN}{_PARTICLES} "
    ),
    EntityPattern(
        STREET,
        rf"(?=\p{{Lu}}\p{{Ll}}{{7,40}}+ \d)\p{{L}}{{3,}}{_STREET_COMPOUND_SUFFIX} \d{{1,4}}",
    ),
    EntityPattern(
        PHONE, r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[.-]\d{4}", r"(?:\+?1[ .-]?)?"
    ),
    EntityPattern(
        PHONE,
        r"(?=(?:[ .()-]{0,2}\d){7})\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}",
        r"\+(?:[17]|\d{3}(?=[ .(-])|\d\d)[ .-]?",
    ),
)

_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
# Match a title or known given name followed by up to three capitalised words, unless the first word is repeated.
PERSON = (
    rf"(?=[\p{{Lu}}г][\p{{L}}-]{{1,15}}+\.? \p{{Lu}})(?!(?<word>\p{{L}}++) \k<word>{_END})"
    rf"(?:{_TITLE}(?: {_TITLE}){{0,2}}|{_GIVEN_NAME_PATTERN}) {NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
)
TITLES = rf"^(?:{_TITLE} )*"

_ANY_ENTITY_PATTERN = "|".join(
    [*(pattern.context + pattern.value for pattern in ENTITY_PATTERNS), PERSON]
)
MENTION = f"{_START}(?:{_ANY_ENTITY_PATTERN}){_END}"
# In a text that names a person, any capitalised word may be another mention of that person.
MENTION_OR_NAME_WORD = f"{_START}(?:{_ANY_ENTITY_PATTERN}|{NAME_WORD}){_END}"

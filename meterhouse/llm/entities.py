"""PII detection patterns, name lists and replacement alphabets used by ``pii``."""

from typing import NamedTuple


class PiiDetector(NamedTuple):
    """Regexes for a mention's sensitive (``private``) part and the context preserved around it.

    Text is prefiltered only at each ``TRIGGER_CHAR``. A mention that may start with another
    character therefore needs a ``clue``: a pattern that matches at some trigger character inside
    every such mention.
    """

    kind: str
    before: str
    private: str
    after: str = ""
    clue: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.before})(?:{self.private})(?:{self.after})"


# A letter or digit that would continue a word. Thai, kana, Han and Hangul are excluded because
# they can adjoin addresses and numbers without a space.
WORD_CHAR = r"[\p{L}\p{N}&&[^\u0E00-\u0E7F\u3040-\u9FFF\uAC00-\uD7AF]]"
CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
# Characters that are rare in prose. Every mention contains at least one.
TRIGGER_CHAR = r"[-+(@=:_0123456789\p{Lu}]"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = "[0-9a-fA-F]{1,4}"
_UNQUOTED_CHAR = r"""[^\s"']"""
_SECRET_NAME = "(?i:password|passwd|pwd|secret|token|api[_-]?key)"
_TOKEN_PREFIX = "gh[pousr]_|sk-|xox[abprs]-"
# Colons also occur in prose, so a value after one must contain a digit to count as a credential.
_ASSIGNMENT = rf"""["']? ?(?:= ?["']?|: ?["']?(?={_UNQUOTED_CHAR}{{0,64}}\d))"""
_EMAIL_LOCAL_PART = rf"{WORD_CHAR}[{WORD_CHAR}._%+-]{{0,63}}+"
_UNSPACED_EMAIL_LOCAL_PART = rf"[\p{{L}}&&[^{WORD_CHAR}]]{{1,16}}+"
_HOST = r"[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}"
# Street types that follow or precede the street name.
_STREET_SUFFIX = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Terrace"
_STREET_PREFIX = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida"
_STREET_ARTICLE = "(?:de la |de los |del |des |de |du )?"
_STREET_NAME = f"{CAPITALISED_WORD}(?:[ -]{CAPITALISED_WORD}){{0,2}}"

# In order of precedence. No pattern has a capturing group or needs text outside its own match.
DETECTORS = (
    PiiDetector(
        "email",
        "",
        f"{_EMAIL_LOCAL_PART}@{_HOST}",
        r"\.\p{L}{2,24}",
        clue=rf"@{_HOST}\.",
    ),
    PiiDetector(
        "email",
        "",
        f"{_UNSPACED_EMAIL_LOCAL_PART}@{_HOST}",
        r"\.\p{L}{2,24}",
        clue=rf"@{_HOST}\.",
    ),
    PiiDetector(
        "secret",
        f"{_SECRET_NAME}{_ASSIGNMENT}",
        rf"{_UNQUOTED_CHAR}{{5,}}[\p{{L}}\p{{N}}]",
        clue=f"""[=:](?<={_SECRET_NAME}["']? ?[=:])""",
    ),
    PiiDetector("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    PiiDetector(
        "secret",
        _TOKEN_PREFIX,
        r"[\w-]{19,}[A-Za-z0-9]",
        clue=f"[_-](?<={_TOKEN_PREFIX})",
    ),
    PiiDetector("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"),
    PiiDetector(
        "ipv6",
        "",
        f"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}",
        clue=f"(?::{_HEX_GROUP}){{7}}",
    ),
    PiiDetector(
        "ipv6", "", f"(?:{_HEX_GROUP}:){{2,6}}(?::{_HEX_GROUP}){{1,5}}", clue="::"
    ),
    PiiDetector("card", r"\d", r"\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"),
    PiiDetector("iban", "[A-Z]{2}", r"\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    PiiDetector("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    PiiDetector("phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"),
    PiiDetector("phone", r"\+\d{1,3}[ .-]", r"\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}"),
    PiiDetector("phone", r"\+(?:[17]|\d\d)", r"\d{7,12}"),
    PiiDetector("street", "", rf"\d{{1,5}} {_STREET_NAME}", f" (?:{_STREET_SUFFIX})"),
    PiiDetector(
        "street", rf"\d{{1,4}},? (?:{_STREET_PREFIX}) {_STREET_ARTICLE}", _STREET_NAME
    ),
    PiiDetector(
        "street",
        f"(?:{_STREET_PREFIX}) {_STREET_ARTICLE}",
        rf"{_STREET_NAME},? \d{{1,4}}",
        clue=rf"(?={_STREET_NAME},? \d)(?<=(?:{_STREET_PREFIX}) {_STREET_ARTICLE})",
    ),
)

# Preserve gendered surname suffixes so that relatives still share a stem after replacement.
SURNAME_DETECTOR = PiiDetector(
    "surname", "", r"\p{L}{2,}?", "(?:ová|ska|ski|ов|ова|ев|ева|ин|ина|ий|ая|ος|ου|ης)?"
)

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
# Particles and prefixes that may appear between a given name and the surname stem.
SURNAME_PARTICLES = "van von der den de del la le da di dos bin al"
SURNAME_PREFIXES = "Mc Mac Fitz De Di Le O' O’ D' D’ d' d’ al-"
# Capitalised words that often follow a name without being part of it.
NAME_STOPWORDS = """
The This That These There An And But If In On At For From To With It He She They We You His Her
Monday Tuesday Wednesday Thursday Friday Saturday Sunday Email Phone Tel Address
"""

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amélie Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Giulia Jane
        Jennifer Jessica Julia Katharina Linda Lucía Margaret Maria Mary Olivia Patricia Priya
        Sarah Sofia Sophie Susan Ursula Yuki
    """,
    ("Latin", "male"): """
        Ahmed Carlos Charles Daniel David Diego François Giovanni Hiroshi Jacques James Javier John
        José Joseph Juan Jürgen Klaus Luca Matthew Michael Mohammed Paul Peter Pierre Rahul Richard
        Robert Thomas William
    """,
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Replacement alphabet per character class. A lower-case character uses the first matching class.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnpqrstvwxyz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեզիլկմնոպստր",
    "[٠-٩]": "٠١٢٣٤٥٦٧٨٩",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטלמנסקרשת",
    "[०-९]": "०१२३४५६७८९",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवस",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安",
    r"\p{IsHiragana}": "かきくさしすたちなにはまみら",
    r"\p{IsKatakana}": "カキクサシスタチナニハマミラ",
    r"\p{IsHangul}": "김이박최정강조윤장민서준현우",
    r"\p{N}": "0123456789",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

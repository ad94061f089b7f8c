"""Replace personal data by surrogates of the same type and form.

A surrogate is the entity's image under a keyed permutation of all entities of
its form: the letters, digits and separators keep their places, so it looks like
what it replaces.  A permutation never gives two entities one surrogate, and the
same entity gets the same surrogate in every document, without a table of
entities.  Names move within lists of one gender and script.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.names import FAMILY, GIVEN, WORDS

ROUNDS = 6
_CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ", "ΆΈΉΊΌΎΏ",
    "אבגדהוזחטיכלמנסעפצקרשת", "ךםןףץ", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
)
_CLASS_OF = {letter: members for members in _CLASSES for letter in members}
#: In these scripts, letters outside the classes above stay, as long as another letter changes.
_SPELLED = ("LATIN", "CYRILLIC", "GREEK", "HEBREW", "ARABIC")


@cache
def _members(script: str, category: str) -> str:
    """Letters or digits of one script and category outside the listed classes; small and capital ones match one to one."""
    letters = (chr(code) for code in range(128, 0x323B0) if unicodedata.category(chr(code)) == category)
    return "".join(
        letter for letter in letters if _script(letter) == script and letter not in _CLASS_OF and letter in (letter.upper().lower(), letter.lower().upper())
    )


def _script(letter: str) -> str:
    return unicodedata.name(letter, "").split(" ")[0]


@lru_cache(maxsize=50_000)
def _class_of(letter: str, spelled: bool) -> str:
    """The characters that may take the place of ``letter``, none if it stays; ``spelled`` tells whether other letters change."""
    if letter in _CLASS_OF:
        return _CLASS_OF[letter]
    script, category = _script(letter), unicodedata.category(letter)
    if category not in ("Lu", "Ll", "Lo", "Nd") or (spelled and category != "Nd" and script in _SPELLED):
        return ""
    members = _members(script, category)
    return members if letter in members and len(members) > 1 else ""


#: Given names by gender and script.
NAMES = GIVEN
_GIVEN = frozenset(name for names in NAMES for name in names)
TITLES = r"Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Señora?|Madame|Monsieur|Г-н|Г-жа"
#: Words that announce a name.
CUES = r"[Mm]y name is|[Nn]amed|[Nn]ame:|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"
#: Endings that tell the gender of a family name; they stay, so a couple's names still belong together.
GENDERED = re.compile(r"(?<=\w\w)(?:ов|ова|ев|ева|ёв|ёва|ин|ина|ын|ына|ский|ская|цкий|цкая|ova|ová|eva|evá|ski|ska|ská|cki|cka|cká)\Z")
#: Country calling codes of one and two digits; all others have three.
CALLING_CODES = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|la|le|du|dos|bin|ibn|al|el|ten|ter|zu)[ ])*"


def _ranges(wanted: Callable[[str], bool]) -> str:
    """All characters that are ``wanted``, as the inside of a character class."""
    codes = [code for code in range(65, 0x323B0) if wanted(chr(code))]
    starts = [code for code, before in zip(codes, [0, *codes], strict=False) if code != before + 1]
    ends = [code for code, after in zip(codes, [*codes[1:], 0], strict=True) if after != code + 1]
    return "".join(f"{chr(low)}-{chr(high)}" for low, high in zip(starts, ends, strict=True))


_LETTER = _ranges(lambda letter: unicodedata.category(letter)[0] in "LM")
_UPPER = _ranges(lambda letter: unicodedata.category(letter) in ("Lu", "Lt"))
_CASELESS = _ranges(lambda letter: unicodedata.category(letter) == "Lo" and letter not in "ªº")
_more = rf"[{_LETTER}]*+(?:['’-][{_UPPER}{_CASELESS}][{_LETTER}]*+)*+"
_end = rf"(?![\w{_LETTER}]|[\w.%+-]{{0,64}}@)"
_capital = rf"(?!(?:{TITLES})\b)[{_UPPER}](?:\.|{_more}{_end})"
_name = rf"{_PARTICLES}(?:{_capital}|[{_CASELESS}]{_more}{_end})"
_HEX = "[0-9A-Fa-f]"
ENTITY = re.compile(
    rf"""
    (?P<email>(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{{2,}})
    |(?P<iban>(?<!\w)[A-Z]{{2}}\d\d(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?(?!\w))
    |(?<![\w.])(?:
        (?P<card>\d{{4}}(?:[ -]?\d{{4}}){{3}}|\d{{13,19}})
        |(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))
        |(?P<phone>(?:\+?\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}})
        |(?P<abroad>\+[1-9](?:[ ()./-]{{0,2}}\d){{7,14}})
        |(?P<trunk>(?!\d\d(?P<dot>[./-])\d\d(?P=dot)\d{{4}})(?=(?:[ ./-]?\d){{9}})0\d{{1,4}}[ ./-]\d{{2,8}}(?:[ .-]\d{{2,4}}){{0,3}})
        |(?P<number>\d{{3}}-?\d\d-?\d{{4}})
    )(?!\w|\.\d)
    |(?<![\w:])(?=[A-Fa-f:]*\d)(?=(?:{_HEX}{{0,4}}:){{2,7}}{_HEX}{{1,4}}(?![\w:]))
        (?P<ipv6>(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}:){{1,6}}(?::{_HEX}{{1,4}}){{1,6}})(?![\w:])
    |(?<!\w)(?:
        (?:{TITLES})\.?[ ](?:(?:{TITLES})\.?[ ])*(?P<titled>(?:{_name}|[{_LETTER}]{{2,}}+{_end})(?:[ ]{_name})*)
        |(?:{CUES.replace(" ", "[ ]")})[ ](?P<announced>{_name}(?:[ ]{_name})*)
        |(?P<capitals>{_capital}(?:[ ]{_PARTICLES}{_capital})*)
    )
    """,
    re.X,
)
#: Groups of ``ENTITY`` that are other forms of one kind.
KINDS = {"abroad": "phone", "trunk": "phone"}
_PART = re.compile(rf"[{_LETTER}]+")
_PARTICLE = re.compile(rf"{_PARTICLES}\Z")


def names_in(capitals: str, starts_sentence: bool) -> Iterator[tuple[int, int]]:
    """Where personal names lie in a run of capitalised words: known given names with what follows them, and family names."""
    words = [(match.start(), match.end(), _plain(match[0].rstrip("."))) for match in re.finditer(rf"[{_UPPER}]\S*", capitals)]
    long_word, after = [0] * len(words), len(words)  # the next word that is no initial, from behind
    for k in reversed(range(len(words))):
        long_word[k] = after
        after = k if len(words[k][2]) > 1 else after
    k = 0
    while k < len(words):
        start, end, word = words[k]
        following = k + 1
        first = word.split("-")[0]
        if first in _GIVEN and (first not in WORDS or following < len(words)):
            while following < len(words) and (words[following][2] in _GIVEN or len(words[following][2]) == 1):
                following += 1
            following += following < len(words)  # the family name, known or not
            while following < len(words) and words[following][2] in FAMILY:
                following += 1
        elif word not in FAMILY:
            family = long_word[k]
            if family == len(words) or words[family][2] not in FAMILY or (k == 0 and starts_sentence and len(word) > 1):
                k += 1
                continue
            following = family + 1
        yield start, words[following - 1][1]
        k = following


def _plain(word: str) -> str:
    """``word`` with only its first letter a capital if all are."""
    return word.capitalize() if len(word) > 1 and word.isupper() else word


class Surrogates:
    """Keyed permutations over entities of one form."""

    def __init__(self, key: str) -> None:
        self.key = key.encode()
        self.given = {}
        for names in NAMES:
            ring = sorted(names, key=lambda name: self._number("name", name))
            self.given |= dict(zip(ring, ring[1:] + ring[:1], strict=True))

    def _number(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=self.key, digest_size=16).digest())

    def _shuffled(self, kind: str, digits: list[int], sizes: list[int], back: bool) -> list[int]:
        """A Feistel network over mixed digits: each half is shifted by a keyed hash of the other."""
        half = (len(digits) + 1) // 2
        digits = list(digits)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            moved, other = (range(half), range(half, len(digits))) if turn % 2 else (range(half, len(digits)), range(half))
            shift = self._number(kind, turn, sizes, [digits[k] for k in other])
            for k in moved:
                shift, step = divmod(shift, sizes[k]) if shift else (0, 0)
                digits[k] = (digits[k] + (-step if back else step)) % sizes[k]
        return digits

    def permuted(self, kind: str, digits: list[int], sizes: list[int]) -> list[int]:
        """Image of mixed digits under a keyed permutation that leaves nothing in its place."""
        shuffled = self._shuffled(kind, digits, sizes, back=False)
        for k in range(len(sizes)):  # the next number; shuffling back gives one cycle through all
            shuffled[k] = (shuffled[k] + 1) % sizes[k]
            if shuffled[k]:
                break
        return self._shuffled(kind, shuffled, sizes, back=True)

    def _formed(self, kind: str, text: str) -> str:
        """``text`` with letters and digits permuted, each within its class; the rest stays."""
        found = [_class_of(letter, True) for letter in text]
        if not any(found):
            found = [_class_of(letter, False) for letter in text]
        places = [k for k, members in enumerate(found) if members]
        classes = [found[k] for k in places]
        moved = self.permuted(kind, [c.index(text[k]) for k, c in zip(places, classes, strict=True)], [len(c) for c in classes])
        letters = list(text)
        for k, members, value in zip(places, classes, moved, strict=True):
            letters[k] = members[value]
        return "".join(letters)

    @lru_cache(maxsize=50_000)
    def surrogate(self, kind: str, entity: str) -> str:
        """The surrogate of ``entity``, in its form."""
        if kind == "given":
            return self.given[entity]
        if kind == "ip":
            return ".".join(map(str, self.permuted(kind, [int(part) for part in entity.split(".")], [256] * 4)))
        if kind == "email":
            # letter case doesn't tell mailboxes apart; the ending stays a real one
            name, _, ending = entity.rpartition(".")
            return _cased(self._formed(kind, name.lower()), name) + f".{ending}"
        if kind == "ipv6":
            return self._address(entity)
        if kind in ("surname", "family"):
            ending = GENDERED.search(entity)
            stem, ending = (entity[: ending.start()], ending[0]) if ending else (entity, "")
            stem = self._formed("surname", stem)
            # taken by a given name or a name with such an ending: go on along the cycle
            while stem + ending in self.given or (not ending and GENDERED.search(stem)):
                stem = self._formed("surname", stem)
            return stem + ending
        digits = re.sub(r"\W", "", entity)
        if kind == "phone":
            country = CALLING_CODES.match(digits)[0] if entity[0] == "+" else digits[:-10] if digits[0] != "0" else ""
            own = digits[len(country) :].lstrip("0") or digits  # dialled with a zero only within the country
            return _refilled(entity, digits[: len(digits) - len(own)] + self._formed(kind, own))
        if kind == "iban":
            body = self._formed(kind, digits[4:])
            return _refilled(entity, digits[:2] + _bank_check(digits[:2], body) + body)
        if kind == "card" and _check_digit(digits[:-1]) == digits[-1]:
            body = self._formed(kind, digits[:-1])
            return _refilled(entity, body + _check_digit(body))
        return _refilled(entity, self._formed(kind, digits))

    def _address(self, entity: str) -> str:
        """Another IPv6 address with zeros in the same places, shortened if ``entity`` is."""
        groups = [int(group, 16) for group in IPv6Address(entity).exploded.split(":")]
        used = [k for k, group in enumerate(groups) if group]
        for k, value in zip(used, self.permuted(f"ipv6{used}", [groups[k] - 1 for k in used], [0xFFFF] * len(used)), strict=True):
            groups[k] = value + 1
        address = ":".join(f"{group:x}" for group in groups)
        address = str(IPv6Address(address)) if "::" in entity else address
        return address.upper() if entity.isupper() else address

    def _name(self, name: str, kind: str) -> tuple[str, list[str]]:
        """``name`` with a surrogate for each of its words, and their kinds."""
        kinds = []

        def part(match: re.Match) -> str:
            word = _plain(match[0])
            if word[0].islower() and match.end() < len(name) and _PARTICLE.match(f"{word} "):
                return match[0]
            kinds.append("given" if word in self.given else kind)
            found = self.surrogate(kinds[-1], word)
            return found if word == match[0] else found.upper()

        return _PART.sub(part, name), kinds

    def replace(self, text: str) -> tuple[str, list[str]]:
        """``text`` with surrogates for its entities, and their kinds."""
        parts, kinds, done = [], [], 0
        for match in ENTITY.finditer(text):
            group, entity = match.lastgroup, match[match.lastgroup]
            start, kind = match.start(group), KINDS.get(group, group)
            if kind == "capitals":
                before = text[max(0, start - 2) : start].rstrip(" ")
                found = [(start + low, start + high, "family") for low, high in names_in(entity, not before or before[-1] in ".!?:\n")]
            elif kind in ("titled", "announced"):
                found = [(start, match.end(group), "surname" if kind == "titled" else "family")]
            else:
                parts += [text[done:start], self.surrogate(kind, entity)]
                kinds.append(kind)
                done = match.end(group)
                continue
            for low, high, name_kind in found:
                name, name_kinds = self._name(text[low:high], name_kind)
                parts += [text[done:low], name]
                kinds += name_kinds
                done = high
        return "".join([*parts, text[done:]]), kinds


def _cased(text: str, like: str) -> str:
    return "".join(a.upper() if b.isupper() else a for a, b in zip(text, like, strict=True))


def _refilled(form: str, letters: str) -> str:
    """``letters`` with the separators of ``form``."""
    left = iter(letters)
    return "".join(next(left) if old.isalnum() else old for old in form)


def _check_digit(digits: str) -> str:
    """Luhn check digit."""
    values = [int(digit) * (1 if k % 2 else 2) for k, digit in enumerate(reversed(digits))]
    return str(-sum(value // 10 + value % 10 for value in values) % 10)


def _bank_check(country: str, account: str) -> str:
    """Check digits of an international bank account number."""
    number = "".join(str(int(letter, 36)) for letter in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates for all personal data, and the kinds replaced, in order.

    A null text stays null.  Reruns with the same ``key`` agree, and so do
    entities across documents; other columns are ignored.
    """

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for batch in batches:
            found = [(None, []) if text is None else surrogates.replace(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [text for text, _ in found], "kinds": [kinds for _, kinds in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(replace, "doc_id long, text string, kinds array<string>")

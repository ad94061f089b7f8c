from __future__ import annotations

import re
import time
from ipaddress import IPv6Address
from itertools import product

from contrail.llm.surrogates import NAMES, Surrogates, replace_personal_data


def test_permutations_keep_entities_apart_and_move_them_all():
    surrogates, sizes = Surrogates("key"), [3, 5, 4]
    images = {digits: tuple(surrogates.permuted("x", list(digits), sizes)) for digits in product(*map(range, sizes))}
    assert len(set(images.values())) == 60 and all(a != b for a, b in images.items())
    for names in NAMES:
        assert {surrogates.given[name] for name in names} == set(names)


def test_form_and_identity_stay():
    # invented persons and numbers
    text = "Bob.Lee@Mail7.example.com, bob.lee@mail7.example.com, +1 (017) 555-7713, 017-555-7713, 4111 1111 1111 1111, 10.0.0.1, Anna, Иван"
    new, kinds = Surrogates("key").replace(text)
    parts = new.split(", ")
    assert kinds == ["email", "email", "phone", "phone", "card", "ip", "given", "given"]
    assert parts[0].lower() == parts[1] and parts[1] not in text
    assert re.sub(r"\D", "", parts[2])[1:] == parts[3].replace("-", "") and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", parts[2])
    digits = [int(d) for d in parts[4].replace(" ", "")]
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert all(int(part) < 256 for part in parts[5].split("."))
    assert parts[6] in NAMES[0] and parts[7] in NAMES[3]


def test_whole_names_are_replaced():
    # invented persons
    named = "Dr. Thomas Miller|John Smith|Mary Brown|JOHN SMITH|Mr. O'Hara|Ms Jean Quimby-Zorn|Prof. Ludwig van der Zorn|Mary J. Watson|my name is Zorblax Quimby"
    for text in named.split("|"):
        new, _ = Surrogates("key").replace(f"Then {text} came. The White House and New York stayed.")
        left = set(re.findall(r"\w{3,}", text)) & set(re.findall(r"\w+", new))
        assert left <= {"Prof", "van", "der", "name"}, new
        assert new.startswith("Then ") and new.endswith(" came. The White House and New York stayed.")
    new, _ = Surrogates("key").replace("Dr. Thomas Miller, Mr Miller, Thomas, thomas.miller@mail.example.com")
    assert new.split(", ")[0].split()[1:] == [new.split(", ")[2], new.split(", ")[1].split()[1]]


def test_names_in_any_script_change():
    # invented persons
    surrogates = Surrogates("key")
    for name in ("Παπαδόπουλος", "محمد", "כהן", "王小明", "김민준", "さくら", "शर्मा", "გიორგი", "Արամ", "สมชาย", "Éé", "Йё"):
        new, kinds = surrogates.replace(f"Dr. {name}, 1")
        assert kinds == ["surname"] and name not in new and len(new) == len(f"Dr. {name}, 1"), new
    letters = [a + b for a in "王小明李" for b in "王小明李"]
    assert len({surrogates.surrogate("surname", name) for name in letters}) == len(letters)
    assert surrogates.surrogate("phone", "٠١٧-٥٥٥-٧٧١٣") != "٠١٧-٥٥٥-٧٧١٣"


def test_bank_accounts_keep_their_country_and_pass_their_check():
    # numbers made up for documentation
    for account in ("DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"):
        new, kinds = Surrogates("key").replace(f"to {account}.")
        found = new.removeprefix("to ").rstrip(".")
        letters = found.replace(" ", "")
        assert kinds == ["iban"] and found != account and found[:2] == account[:2] and len(found) == len(account)
        assert int("".join(str(int(letter, 36)) for letter in letters[4:] + letters[:4])) % 97 == 1


def test_phone_numbers_of_other_countries():
    # invented numbers
    surrogates = Surrogates("key")
    for number in ("+49 30 1234567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "06 12 34 56 78", "+33 6 12 34 56 78", "+420 601 123 456", "030 1234567", "06.12.34.56.78"):
        new, kinds = surrogates.replace(f"Call {number}, or not")
        found = new.removeprefix("Call ").removesuffix(", or not")
        assert kinds == ["phone"] and found != number and re.sub(r"\d", "0", found) == re.sub(r"\d", "0", number), new
        assert found[:3] == number[:3] or number[0] == found[0] == "0"
    own, abroad = (re.sub(r"\D", "", surrogates.surrogate("phone", number)) for number in ("030 1234567", "+49 30 1234567"))
    assert own[1:] == abroad[2:]
    plain = "On 01.02.2024 and 01/02/2024, 0.123456789 of 10 000 000 or +5 points at 08:30:15"
    assert surrogates.replace(plain) == (plain, [])


def test_long_addresses():
    surrogates = Surrogates("key")
    new, kinds = surrogates.replace("from 2001:db8::1 or 2001:0db8:0:0:0:0:0:1, std::cout, Add::Bad, 10:20:30")
    short, long = re.findall(r"[0-9a-f]+:[0-9a-f:]+(?= or|,)", new)[:2]
    assert kinds == ["ipv6", "ipv6"] and IPv6Address(short) == IPv6Address(long) != IPv6Address("2001:db8::1") and "::" in short
    assert new.endswith(", std::cout, Add::Bad, 10:20:30")


def test_family_names_keep_the_ending_of_their_gender():
    # invented persons
    surrogates = Surrogates("key")
    for man, woman, shared in (("Иванов", "Иванова", 2), ("Достоевский", "Достоевская", 4), ("Kowalski", "Kowalska", 3)):
        his, hers = (surrogates.surrogate("surname", name) for name in (man, woman))
        assert his != man and his[-2:] == man[-2:] and hers[-2:] == woman[-2:] and his[:-shared] == hers[: len(his) - shared]
    letters = "аовеин"
    names = ["".join(name) for name in product("ИО", *[letters] * 4)]
    assert len({surrogates.surrogate("surname", name) for name in names}) == len(names)


def test_long_runs_of_capitals_take_no_longer_per_letter():
    start = time.perf_counter()
    text = "A C G T " * 20_000
    assert Surrogates("key").replace(text) == (text, [])
    assert time.perf_counter() - start < 20


def test_odd_rows(odd, empty, odd_documents):
    rows = replace_personal_data(odd, "key").collect()
    assert sorted(str((r["doc_id"], r["text"])) for r in rows) == sorted(str(row[:2]) for row in odd_documents)
    assert replace_personal_data(empty, "key").count() == 0

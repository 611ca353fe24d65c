import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.pii import KINDS, find, find_personal_data, luhn, plain

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(x) < 256 for x in m.group().split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "B9", "@", ".", "-", "+", " ", "1", "25", "255", "300", "4111 1111", "0.0", "(", ")", "é", "%", "@x.y"]),
                max_size=40).map("".join))
def test_plain_identifiers_match_their_patterns(text):
    assert plain(text) == expected(text)


# Made-up identifiers in disguise, marked with pipes.
@pytest.mark.parametrize("kind, marked", [
    ("email", "write to |jo.doe [at] mail (dot) example [dot] com| now"),
    ("email", "mail |jo at example dot org| ok"),
    ("email", "é |jо@exаmple.com|, with two Cyrillic letters"),
    ("email", "|jo​e＠example.com|"),
    ("ip", "host |１０.0.0.１| is up"),
    ("phone", "call |+1 five five five two three four five six seven eight| today"),
    ("card", "card |four one one one 1111 1111 1111|"),
    ("email", "mail |jo at example dot it| ok"),
    ("email", "mail |jo dot doe at mail dot example dot ca| ok"),
    ("email", "mail |jo at example.com| ok"),
    ("email", "mail |jo at example [dot] com| ok"),
    ("email", "mail |jo at the dot com| ok"),
    ("ip", "host |192 dot 168 dot 1 dot 20| is up"),
    ("phone", "call |+1 (415) five five five 0199| today"),
    ("phone", "call |+1 four one five, five five five, 0199| today"),
    ("phone", "call |+1.415.five-five-five.0199| today"),
    ("ip", "host |one nine two dot one six eight dot one dot two zero| is up"),
    ("ip", "host |one zero.0.0.1| is up"),
    ("email", "mail |jo @ example . com| ok"),
    ("email", "mail |jo -at- example -dot- com| ok"),
    ("email", "mail |ΚΑΤΕ@example.com| ok"),
    ("email", "mail |һelp@example.com| ok"),
    ("ip", "host |١٠.٠.٠.١| is up"),
    ("email", "mail |jo_at_example_dot_com| ok"),
    ("email", "mail |jo.doe-at-my-site-dot-co-dot-uk| ok"),
    ("email", "mail |jo&#64;example&#46;com| ok"),
    ("email", "mail |jo%40example.com| ok"),
    ("email", "mail |jo \u24d0 example . com| ok"),
    ("email", "mail |jo@example\u3002com| ok"),
    ("ip", "host |192 . 168 . 1 . 20| is up"),
    ("ip", "host |192.168.l.2O| is up"),
    ("card", "card |4lll 1111 1111 1111|"),
    ("card", "card |4111\u20131111\u20131111\u20131111|"),
    ("card", "card |4111.1111.1111.1111|"),
    ("phone", "call |+1 4l5 555 O199| today"),
    ("phone", "call |plus one four one five 555 0199| today"),
])
def test_disguises_are_found_in_place(kind, marked):
    before, inside, _ = marked.split("|")
    base, more = find(marked.replace("|", ""))
    assert all(b != (len(before), len(before) + len(inside), kind) for b in base)
    assert (len(before), len(before) + len(inside), kind) in more


# Made-up addresses with one Cyrillic letter each.
@pytest.mark.parametrize("address, part", [("j\u043e.doe@example.com", ".doe@example.com"), ("jo@mail.ex\u0430mple.com", "jo@mail.ex")])
def test_disguises_are_found_whole_around_plain_parts(address, part):
    at = 3 + address.index(part)
    assert find(f"to {address} now") == ([(at, at + len(part), "email")], [(3, 3 + len(address), "email")])
    assert find("\u0430 jo@example.com")[1] == []


def test_ordinary_words_are_left_alone():
    assert find("We met at noon. Look at the dot on the map, one two three.") == ([], [])


@pytest.mark.parametrize("text", ["The best of them is at node.js and others", "Visit us at example.com", "They stayed at St.Johns",
                                  "It is available at example.com", "A pause . then more @ noon",
                                  "Call look_at_me_dot_product", "One plus 2 is 3, see 1. 2. 3. 4", "In 1990\u20132000 I saw 10 Il films"])
def test_prose_about_places_is_left_alone(text):
    assert find(text) == ([], [])


@pytest.mark.parametrize("text", ["write\u2014|jo@example.com|\u2026 or", "wait\u2026|jo@example.com|", "\u898b\u3066\u3002|jo@example.com|\u3002Next"])
def test_marks_beside_a_plain_address_are_not_part_of_it(text):
    before, address, _ = text.split("|")
    assert find(text.replace("|", "")) == ([(len(before), len(before) + len(address), "email")], [])


def test_many_addresses_do_not_take_long():
    text = "а " + " ".join(f"made{i}@example.com" for i in range(100_000))
    start = time.perf_counter()
    assert [len(x) for x in find(text)] == [100_000, 0]
    assert time.perf_counter() - start < 30


def test_long_runs_do_not_take_long():
    assert plain("1" * 200_000 + "a" * 200_000 + "." * 1000 + "@" * 1000) == []


def test_every_row_has_a_result(prose, documents, nothing):
    got = {r.doc_id: r for r in find_personal_data(documents).collect()}
    assert sorted(got) == [i for i, _ in prose] and got[134].spans == ""
    assert find_personal_data(nothing).count() == 0

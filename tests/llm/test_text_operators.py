"""Operators that read each text by itself: brute-force versions, round trips and odd rows.

All personal data, credentials and texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from importlib.resources import files

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caskflow.llm import bpe, language, licenses, pii, secrets
from caskflow.llm.queries import VOCABULARY
from caskflow.llm.text import word_hashes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, row int"


def documents(spark, texts):
    """Documents with the given texts, and columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "en", None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


@pytest.fixture(scope="module")
def coders(vocabulary):
    ranks = {entry: rank for rank, entry in enumerate(vocabulary)}
    return bpe.ByteBpe(vocabulary), tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text(alphabet="aé's ll\n\t1²_中՘\U000323b0"))
def test_tokens_equal_those_of_the_reference_encoder(coders, text):
    text = text.encode("utf-8", "replace").decode()
    ids = coders[0].encode([text])[0]
    assert ids.tolist() == coders[1].encode_ordinary(text)
    assert coders[0].decode(ids) == text.encode()


def test_encoding_odd_rows(spark, vocabulary):
    long = "wine and beer " * 40_000
    rows = {r.doc_id: r for r in bpe.encode_texts(documents(spark, [None, "", "wine", "wine", long]), vocabulary).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert [rows[i].n_tokens for i in (0, 1)] == [0, 0] and rows[0].ids_sha256 == rows[1].decoded_sha256 == nothing
    assert rows[2].ids == rows[3].ids and rows[4].decoded_sha256 == hashlib.sha256(long.encode()).hexdigest()
    assert rows[2].ids_sha256 == hashlib.sha256(np.array(rows[2].ids, dtype="<u4").tobytes()).hexdigest()
    assert bpe.encode_texts(documents(spark, []), vocabulary).count() == 0


def test_rank_files_must_have_no_gaps(spark, scratch_dir):
    path = f"{scratch_dir}/gap.tiktoken"
    with open(path, "w") as file:
        file.write(f"{base64.b64encode(b'a').decode()} 0\n{base64.b64encode(b'b').decode()} 2\n")
    with pytest.raises(ValueError):
        bpe.read_ranks(spark, path)


PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_data_by_regex(text):
    found = []
    for place, (kind, pattern) in enumerate(PII_PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and pii.passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((match.start(), place, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab.@1209+-() é") | st.lists(st.sampled_from(["a@b.c", "@", "4111 1111 1111 1111", "1.2.3.4", "256.1.1.1", "+1 (427) 555-0100", ".", " ", "_", "7"])).map("".join))
def test_personal_data_patterns_equal_plain_matching(text):
    assert pii.find_by_pattern(text) == personal_data_by_regex(text)


def test_random_field_extends_labels_to_repeated_numbers(spark):
    texts = [f"call +1 (427) 555-01{i:02d} now, it is 427-555 or 12 boxes" for i in range(50)] + [
        "write to ann@example.com or +44 2079460123 and later 442079460123 again", None, "", "no digits"
    ]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in pii.scan_personal_data(docs).collect()}
    assert len(rows) == len(texts) and not rows[51].base and not rows[52].added and not rows[53].base
    assert [(s.kind, texts[50][s.start : s.end]) for s in rows[50].added] == [("phone", "442079460123")]
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[50] == "write to [email] or [phone] and later [phone] again" and clean[51] is None and clean[53] == "no digits"
    assert pii.redact(docs).columns == docs.columns and pii.scan_personal_data(documents(spark, [])).count() == 0


def leaning_potentials(shape):
    """Potentials by which tokens of a shape are slightly more often no personal data, and similar tokens agree."""
    prior = np.log(np.array([0.001, 0.001, 0.001, 0.447, 0.55]))
    return pii.Potentials({shape: prior}, np.zeros((5, 5)), np.where(np.eye(5, dtype=bool), 10.0, 0.0))


@pytest.mark.parametrize("repeats", [3, 12, 400])
def test_every_repeat_of_a_number_is_found(repeats):
    # The number is made up for the test.
    again = "or 442079460123 "
    text = again * repeats + "call +442079460123 " + again * repeats
    base, added = pii.find_personal_data(text, leaning_potentials("12"))
    assert len(base) == 1 and [kind for kind, _, _ in added] == ["phone"] * (2 * repeats)


def test_messages_cross_a_long_chain():
    n = 30
    tokens = pii.Tokens([(i, i + 1) for i in range(n)], ["12"] * n, [3] + [-1] * (n - 1), [], [(i, i + 1) for i in range(n - 1)])
    potentials = leaning_potentials("12")
    # Exact probabilities of a chain, forwards and backwards.
    local = np.exp(np.array([potentials.shapes["12"]] * n))
    local[0] = np.eye(5)[3]
    ahead, behind = [local[0]], [np.ones(5)]
    for i in range(1, n):
        ahead.append(local[i] * (ahead[-1] @ np.exp(potentials.far)))
        ahead[-1] /= ahead[-1].sum()
        behind.append(np.exp(potentials.far) @ (local[n - i] * behind[-1]))
        behind[-1] /= behind[-1].sum()
    exact = np.array(ahead) * np.array(behind[::-1])
    assert np.allclose(pii.infer(tokens, potentials), exact / exact.sum(axis=1, keepdims=True), atol=1e-3)


def github_token(body):
    value, tail = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        tail = secrets.BASE62[digit] + tail
    return f"ghp_{body}{tail}"


def test_secret_checksums():
    good = github_token("a1B2" * 7 + "xy")
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert secrets.find_secrets(f"é {good} and {bad}") == [("github", 2, 2 + len(good))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "ToKen", "api_key", "apikey", "=", ": ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "é", " ", "K", "İ", "x"])).map("".join))
def test_secrets_equal_plain_matching(text):
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    want = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    assert secrets.find_secrets(text) == [(kind, start, end) for start, _, kind, end in sorted(want)]


def test_secret_scan_odd_rows(spark):
    docs = documents(spark, [None, "", 'token = "abcdefgh1"', 'token = "abcdefgh1"'])
    assert [len(r.spans) for r in secrets.scan_secrets(docs).orderBy("doc_id").collect()] == [0, 0, 1, 1]
    assert secrets.scan_secrets(documents(spark, [])).count() == 0


def test_license_alignment_survives_edits_and_positions_are_exact():
    terms = next(text for name, text in licenses.TERMS if name == "ISC")
    edited = terms.replace("modify", "change").replace("hereby ", "")
    found = licenses.find_licenses(word_hashes("Some words first. " * 30 + edited + " The end of it."))
    assert [m.license for m in found] == ["ISC"] and 0.9 < found[0].coverage < 1 and found[0].start == 90
    assert not licenses.find_licenses(word_hashes("the license of the software " * 20))
    assert [(0, 0), (1, 1), (2, 3), (3, 4)] == licenses.align([1, 2, 3, 4], [1, 2, 9, 3, 4])


@pytest.mark.parametrize(("notice", "license"), [
    ("Licensed under the BSD License.", "BSD"),
    ("Available under the MIT License.", "MIT"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License v3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License.", "GPL"),
    ("Released under an MIT-style license.", None),
])
def test_short_notices_need_the_name_and_version_of_the_license(notice, license):
    found = licenses.find_licenses(word_hashes(f"Some words first. {notice} The end of it."))
    assert [m.license for m in found] == [license] * (license is not None)


@pytest.mark.parametrize("license", [name for name, _ in licenses.TERMS])
def test_terms_are_not_taken_for_those_of_a_relative(license):
    terms = re.sub("[{}]", "", dict(licenses.TERMS)[license])
    assert [m.license for m in licenses.find_licenses(word_hashes(f"Some words first. {terms} The end of it."))] == [license]


@pytest.mark.parametrize(("name", "license"), [
    ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("GNU Lesser General Public License v2.1", "LGPL-2.1"),
    ("LGPLv3", "LGPL-3.0"),
    ("BSD 3-Clause License", "BSD-3-Clause"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", "CC-BY-NC-SA-3.0"),
    ("Eclipse Public License 2.0", "EPL-2.0"),
    ("Unlicense", "Unlicense"),
])
def test_relatives_of_common_licenses_have_names_of_their_own(name, license):
    assert [m.license for m in licenses.find_licenses(word_hashes(f"Licensed under the {name}."))] == [license]


@pytest.mark.parametrize("license", sorted(set(licenses.bodies().licenses)))
def test_long_licenses_are_known_by_their_full_text_and_by_excerpts(license):
    text = files(licenses.__package__).joinpath("license_bodies", f"{license}.txt").read_text("utf-8").split()
    before = "Some words first. " * 40
    whole = licenses.find_licenses(word_hashes(before + " ".join(text)))
    assert [m.license for m in whole] == [license] and whole[0].coverage > 0.95 and abs(whole[0].start - 120) < 60
    edited = " ".join(word for i, word in enumerate(text) if i % 25)
    assert {m.license for m in licenses.find_licenses(word_hashes(edited))} == {license}


def test_opening_terms_of_a_long_license_are_enough():
    text = files(licenses.__package__).joinpath("license_bodies", "Apache-2.0.txt").read_text("utf-8")
    opening = text[text.index("1. Definitions.") : text.index("2. Grant of Copyright")]
    before = "These are the words of a page that has nothing to do with any license. " * 20
    words = word_hashes(before)
    (found,) = licenses.find_licenses(word_hashes(before + opening + before))
    # Either end of the excerpt lies within a passage, of which less than 80 % is there.
    end = len(words) + len(word_hashes(opening))
    assert found.license == "Apache-2.0"
    assert 0 <= found.start - len(words) < licenses.PASSAGE_WORDS and 0 <= end - found.end < licenses.PASSAGE_WORDS
    assert not licenses.find_licenses(words)


def test_license_scan_odd_rows(spark):
    notice = "Released under the MIT License."
    docs = documents(spark, [None, "", f"É. {notice}", f"É. {notice}", "wine " * 100_000 + notice])
    rows = [r.licenses for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert [len(r) for r in rows] == [0, 0, 1, 1, 1] and (rows[2][0].start, rows[2][0].end) == (3, 3 + len(notice) - 1)
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_viterbi_equals_trying_every_path():
    import itertools

    rng = np.random.default_rng(3)
    counts = np.array([4, 0, 1, 5])
    scores = rng.normal(0, 3, (10, 3)).astype(np.float32)
    labels, at = language.decode(scores, counts, penalty=2.0), 0
    for n in counts:
        own = scores[at : at + n]

        def worth(path, own=own):
            return sum(own[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

        assert worth(labels[at : at + n]) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=int(n)))), abs=1e-4)
        at += n


def test_languages_held_out_accuracy_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where("doc_id % 5 > 0"))
    known = language.identify(docs.where("doc_id % 5 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in known) >= 0.97 * len(known)
    english, german = (docs.where(f"lang = '{k}' and n_chars > 800").first().text[:600] for k in ("en", "de"))
    rows = language.identify(documents(spark, [None, "", "12 !", english + " " + german, english]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and [r.score for r in rows[:3]] == [0, 0, 0]
    assert [s.lang for s in rows[3].spans] == ["en", "de"] and rows[4].lang_pred == "en"
    nothing = language.train(documents(spark, []))
    assert language.identify(documents(spark, ["wine"]), nothing).first().lang_pred == "und"

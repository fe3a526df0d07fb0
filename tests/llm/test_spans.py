"""Spans of secrets, personal data and licences. All secrets and personal data here are made up for the tests."""

import hashlib
import random
import re
import string
import time

from panelfit.llm.byte_bpe import default_ranks, load_encoding
from panelfit.llm.licences import find_licences
from panelfit.llm.personal_data import find_personal_data, mask_personal_data
from panelfit.llm.secrets import find_secrets, secret_spans
from tests.llm.rows import ODD, table, twice

PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}
SECRETS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def scrambled(parts, n):
    chance = random.Random(5)
    return ["".join(chance.choices(parts, k=chance.randint(1, 14))) for _ in range(n)]


def test_base_personal_data_matches_a_plain_search(spark):
    texts = ODD + scrambled(["a.b@c.de", "@", ".", "x", " ", "_", "+1 (504) 555-2652", "10.2.3.4", "300.1", "4111 1111 1111 1111",
                             "4111111111111111", "-", "7", "é", "\n", "\U0001f600", "+", "(", "0"], 600)
    found = {}
    for r in find_personal_data(table(spark, texts)).collect():
        if r.kind in PERSONAL:
            found.setdefault(r.doc_id, set()).add((r.kind, r.start, r.end))
    for i, text in enumerate(texts):
        want = {(k, m.start(), m.end()) for k, (p, ok) in PERSONAL.items() for m in re.finditer(p, text or "") if ok(m[0])}
        assert found.get(i, set()) == want, text


def test_masking_and_further_kinds(spark):
    texts = [None, "", "call me: +1 (504) 555-2652 or a.b@c.com.", "ssn: 123-45-6789, phone 555-123-4567", "no data 12-3"]
    masked = {r.doc_id: r for r in mask_personal_data(table(spark, texts)).collect()}
    assert [masked[i].text for i in range(3)] == [None, "", "call me: [phone] or [email]."]
    assert "123-45-6789" not in masked[3].text and masked[4].text == texts[4]
    assert masked[0].asDict().keys() == {*table(spark, texts).columns}
    again = mask_personal_data(twice(table(spark, texts))).where("doc_id is not null").collect()
    assert len(again) == 2 * len(texts) and all(r == masked[r.doc_id] for r in again)
    mixed = spark.createDataFrame([(1, "write to a.b@c.com"), (1, "mail x@y.org, then z@y.org"), (None, "z@y.org")], "doc_id long, text string")
    assert {r.text for r in mask_personal_data(mixed).collect()} == {"write to [email]", "mail [email], then [email]", "[email]"}


def test_names_addresses_and_accounts_are_voted_on(spark):
    """All people, places and numbers are made up for the test; the second account has wrong check digits."""
    person = "Dear Mrs Anna Miller, born on 12.03.1971, who lives at 12 Green Hill Road (home address: Lindenstraße 14), IBAN DE89 3704 0044 0532 0130 00."
    texts = [person] * 20 + ["IBAN DE00 3704 0044 0532 0130 00 is wrong", "version 12.03.1971 of the Road", "the 5 Big Bad Wolves"]
    found = {}
    for r in find_personal_data(table(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.kind, r.match))
    assert [k for _, k, _ in sorted(found[0])] == ["person", "birth_date", "street_address", "street_address", "bank_account"]
    assert sorted(found[0])[0][2] == "Mrs Anna Miller" and not set(found) & {20, 21, 22}


def test_masking_a_table_with_columns_named_like_helpers(spark):
    rows = spark.createDataFrame([(1, "write to a.b@c.com", 5, "p", "m"), (2, "none", 6, None, None)], "doc_id long, text string, _id int, _print string, _marks string")
    assert [tuple(r) for r in mask_personal_data(rows).orderBy("doc_id").collect()] == [(1, "write to [email]", 5, "p", "m"), (2, "none", 6, None, None)]


def test_many_secrets_in_one_text_take_time_in_proportion():
    """The keys are made up for the test."""
    line = 'token = "abcdefgh12345678"\nkey xK9vQ2mZ7rT4wB8nL3pY6hJ1\n'
    encoding = load_encoding(default_ranks())
    begin = time.perf_counter()
    found = secret_spans(line * 20_000, encoding)
    assert [k for k, *_ in found] == ["assign", "random"] * 20_000 and time.perf_counter() - begin < 20


def test_base_secrets_match_a_plain_search(spark):
    texts = ODD + scrambled(["token", "=", ":", " ", '"', "API_KEY", "secret", "abcd1234", "x", "AKIA", "QWERTY12", "0123456789abcdef", "é", "ſecret", "\n"], 600)
    for r in find_secrets(table(spark, texts), default_ranks()).collect():
        want = [(m.start(), rank, m.end()) for rank, (p, ok) in enumerate(SECRETS.values()) for m in re.finditer(p, texts[r.doc_id] or "") if ok(m)]
        kinds = list(SECRETS)
        assert [(s.start, kinds.index(s.kind), s.end) for s in r.secrets if s.kind in SECRETS] == sorted(want), texts[r.doc_id]


def test_random_strings_are_secrets_but_digests_and_names_are_not(spark):
    key = "xK9vQ2mZ7rT4wB8nL3pY6hJ1"
    names = [hashlib.md5(b"x").hexdigest().upper(), "123E4567-e89b-12d3-a456-426614174000", "getUserAccountInformation", "some/long/path/to/file-2024"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(table(spark, [f"it is {key} here", *names]), default_ranks()).collect()}
    assert found == {0: [("random", 6, 6 + len(key))], 1: [], 2: [], 3: [], 4: []}


def test_licences_by_sentence_and_rule(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted\n * provided that the following "
           "conditions are met:\nRedistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n")
    texts = [*ODD, "Released under the MIT License.", "x\nThis work is licensed under the GNU General Public Licence, version 3.\nAll rights reserved.",
             bsd, "SPDX-License-Identifier: Apache-2.0", "Ask for our special licence.", "Licensed under CC BY-NC 4.0."]
    found = {r.doc_id: (r.licences, r.n_unknown) for r in find_licences(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(ODD))] == [([], 0)] * len(ODD)
    assert [found[i] for i in range(len(ODD), len(texts))] == [
        (["MIT"], 0), (["GPL-3.0", "proprietary"], 0), (["BSD-2-Clause"], 0), (["Apache-2.0"], 0), ([], 1), (["CC-BY-NC-4.0"], 0)]


NOTICES = {
    "GPL-2.0": """\
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program; if not, see
 * <https://www.gnu.org/licenses/>.
""",
    "ISC": """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER.
""",
    "BSD-3-Clause": """\
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, OR INCIDENTAL DAMAGES.
""",
    "LGPL-2.1": """\
This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.
""",
    "AGPL-3.0": """\
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
""",
    "BSL-1.0": """\
// Distributed under the Boost Software License, Version 1.0.
""",
    "Apache-2.0": """\
                                 Apache License
                           Version 2.0, January 2004
""",
    "MPL-2.0": """\
// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}


def test_notices_in_their_usual_layout(spark):
    found = {r.doc_id: (r.licences, r.n_unknown) for r in find_licences(table(spark, [*NOTICES.values()])).collect()}
    assert [found[i] for i in range(len(NOTICES))] == [([name], 0) for name in NOTICES]


def test_statements_with_text_around_them(spark):
    stated = {
        "You can redistribute it and/or modify it. It is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.": (["GPL-2.0"], 1),
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\n"
        "freely, subject to the following restrictions:": (["Zlib"], 0),
        "This project is licensed under the MIT License - see the LICENSE file for details": (["MIT"], 0),
        "// SPDX-License-Identifier: MIT": (["MIT"], 0),
        "-- SPDX-License-Identifier: ISC\n-- 4.0": (["ISC"], 0),
        "# SPDX-License-Identifier: MIT\nimport os\n": (["MIT"], 0),
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */\nint x;": (["Apache-2.0", "MIT"], 0),
        "# SPDX-License-Identifier: Other\n# Licensed under the ISC License": (["ISC"], 1),
        "Notes, licensed under the GNU General Public License v3.0 or later": (["GPL-3.0"], 0),
        "SPDX-License-Identifier: MIT-0": ([], 1),
        "This is not licensed under the MIT License.": ([], 1),
    }
    found = {r.doc_id: (sorted(r.licences), r.n_unknown) for r in find_licences(table(spark, [*stated])).collect()}
    assert {text: found[i] for i, text in enumerate(stated)} == stated


def test_random_strings_of_one_case_are_secrets(spark):
    """The random strings are made up for the test."""
    chance = random.Random(11)
    keys = ["".join(chance.choices(letters, k=32)) for letters in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567") for _ in range(100)]
    names = ["MODULE_CONNECTION_RETRY_COUNT", "HAVE_LINUX_CAN_J1939_H", "UNSUPPORTED_PIPELINES_DATASET_TYPE", "=" * 40, "76949_72214_60691_40550e+0", "1234567890" * 3]
    found = {r.doc_id: [s.kind for s in r.secrets] for r in find_secrets(table(spark, [*keys, *names]), default_ranks()).collect()}
    assert sum(found[i] == ["random"] for i in range(len(keys))) >= 0.97 * len(keys)
    assert all(found[i] == [] for i in range(len(keys), len(found)))


def test_random_strings_joined_to_names_are_secrets(spark):
    """The keys are made up for the test."""
    keys = ["xK9vQ2mZ7rT4wB8nL3pY6hJ1", "qzvkxwjphtrmbgdfqyxnczlw"]
    names = ["client-credentials-production=", "authorization=", "some/long/path/to/files/", "production_storage_account_"]
    joined = [(name, key) for name in names for key in keys]
    digests = ["request-id=123E4567-e89b-12d3-a456-426614174000", "SHA256=" + hashlib.sha256(b"x").hexdigest().upper()]
    texts = [*map("".join, joined), *digests]
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in find_secrets(table(spark, texts), default_ranks()).collect()}
    for i, (name, key) in enumerate(joined):
        (start, end), = found[i]
        assert start <= len(name) and end == len(name) + len(key), texts[i]
        assert start == len(name) or not name.endswith("="), texts[i]
    assert [found[i] for i in range(len(joined), len(texts))] == [[], []]

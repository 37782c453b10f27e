import math
import re
from collections import Counter

import pytest

from loanscope.llm.license_scan import scan_licences, templates

GPL_HEADER = """/* x.c
 * Copyright (C) 2001 Nobody
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program comes WITHOUT ANY WARRANTY.  See the
 * GNU General Public License for more details.
 */
int main;"""


def test_own_statement_then_nearest_folder(spark):
    files = [
        (0, "LICENSE", "Released under the MIT License."),
        (1, "a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        (2, "a/b/code.py", "nothing"),
        (3, "a/own.py", "x\nThis work is licensed under the GNU General Public License, version 3."),
        (4, "c/code.py", None),
        (5, None, "no path"),
        (6, "a/b/more.py", "We discuss a licence to fish at length here, in vain."),
        (6, "a/b/more.py", "We discuss a licence to fish at length here, in vain."),
    ]
    found = scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert len(found) == len(files)
    assert {r.doc_id: (r.license, r.folder_license, r.inherited_from) for r in found} == {
        0: ("MIT", None, None),
        1: ("Apache-2.0", None, None),
        2: (None, "Apache-2.0", "a/"),
        3: ("GPL-3.0", None, None),
        4: (None, "MIT", ""),
        5: (None, None, None),
        6: (None, "Apache-2.0", "a/"),
    }


def test_statements_over_several_lines(spark):
    mit = dict(templates())["MIT"]
    full = {license: text for license, text in templates() if len(text) > 1200}
    essay = "The men who went to the river with a license of the owner could take any of the fish in it. " * 30
    cases = [
        (GPL_HEADER.format(2), "GPL-2.0"),
        (GPL_HEADER.format(3), "GPL-3.0"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2", "GPL-2.0"),
        (" ".join(mit.split()), "MIT"),
        (mit, "MIT"),
        ("Some text goes before it\nLicensed under the Apache\nLicense, Version 2.0\nand more after.", "Apache-2.0"),
        (essay, None),
        *((text[400:], license) for license, text in full.items()),
    ]
    files = [(2 * i, f"{i}/LICENSE", text) for i, (text, _) in enumerate(cases)]
    files += [(2 * i + 1, f"{i}/src/code.c", "int main;") for i in range(len(cases))]
    found = scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert len(full) == 5
    assert {r.doc_id: r.license or r.folder_license for r in found} == {
        2 * i + k: c[1] for i, c in enumerate(cases) for k in (0, 1)
    }


def test_tags_in_source_files(spark):
    cases = {
        "// SPDX-License-Identifier: MIT\nint main;": "MIT",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "SPDX-License-Identifier: ISC": None,
        "This file is distributed under the terms of the GNU GPL v3": "GPL-3.0",
        "word " * 300_000 + "\nSPDX-License-Identifier: MIT": "MIT",
    }
    files = [(i, f"src/{i}.c", text) for i, text in enumerate(cases)]
    found = scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(cases.values()))


def test_cosines_equal_a_plain_calculation(spark):
    """One-line texts, each a passage of its own."""
    texts = [
        "Licensed under the Apache License",
        "You may redistribute this under the MIT License or not",
        "GNU General Public License version 2 or GNU General Public License version 3",
        "A license to fish in the river of the king",
        "Licensed under the Apache License",
    ]

    def pairs(text):
        words = re.findall("[a-z]+|[0-9]+", text.lower())
        return Counter(zip(words, words[1:]))

    known = [(license, pairs(text)) for license, text in templates()]
    seen = [pairs(t) for t in texts] + [terms for _, terms in known]
    weight = {t: math.log(1 + len(seen) / sum(t in terms for terms in seen)) for terms in seen for t in terms}

    def cosine(one, other):
        product = sum(n * other[t] * weight[t] ** 2 for t, n in one.items())
        return product / math.prod(math.sqrt(sum((n * weight[t]) ** 2 for t, n in v.items())) for v in (one, other))

    files = [(i, f"src/{i}.c", text) for i, text in enumerate(texts)]
    found = scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    for row in found:
        best, license = max((round(cosine(pairs(texts[row.doc_id]), terms), 9), license) for license, terms in known)
        assert (row.license, row.cosine) == ((license, pytest.approx(best, abs=1e-8)) if best >= 0.4 else (None, None))
    assert [r.license is None for r in sorted(found)].count(True) == 2


def test_no_files(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0

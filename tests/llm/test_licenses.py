"""Tests for license detection, scoring and inheritance. Projects and copyright holders are fictional."""

import math
from collections import Counter

import pytest

from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED
from tallyhouse.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from tests.helpers import sort_rows, table
from tests.llm import corpora
from tests.llm.corpora import generate_text

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"

MIT = """Copyright (c) 2031 Jo Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.
"""
LGPL_HEADER = """/*
 * Copyright 2030 Example Ltd. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 */
int main() {}
"""
MPL_LINES = [
    "This Source Code Form is subject to the terms of the Mozilla Public",
    "License, v. 2.0. If a copy of the MPL was not distributed with this",
    "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
]
# A full license text can also mention other licenses.
GPL_TEXT = """
                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

  13. Use with the GNU Affero General Public License.
"""
# Each case is (text, expected license).
LICENSE_NOTICE_CASES = [
    (MIT, "MIT"),
    (LGPL_HEADER, "LGPL-2.1"),
    (LGPL_HEADER.replace("Lesser ", "").replace("2.1", "2"), "GPL-2.0"),
    ("# SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause"),
    (f"{generate_text(1, 50_000)}\nReleased under the MIT Licence.", "MIT"),
    (
        f"{generate_text(2)}. Licensed under the Apache License, Version 2.0. The {generate_text(3)}",
        "Apache-2.0",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
    ),
    ("Distributed under the GPLv2", "GPL-2.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    (
        "Copyright 2029 Example Widgets of Nowhere, all rights reserved",
        ALL_RIGHTS_RESERVED,
    ),
    ("She lost her driving license while she was a student at MIT.", None),
    ("The storm damage was distributed unevenly under the bridge.", None),
    ("Licensed under the Frobnicator License.", None),
    ("", None),
    (None, None),
]
# Each case is (repository, path, text, expected license, expected inherited_from).
REPO_FILE_CASES = [
    ("app", "LICENSE", MIT, "MIT", None),
    ("app", "main.py", "code", "MIT", "LICENSE"),
    ("app", "main.py", "code", "MIT", "LICENSE"),
    ("app", "src/license.py", "code", "MIT", "LICENSE"),
    ("app", "src/own.c", LGPL_HEADER, "LGPL-2.1", None),
    ("app", "vendor/COPYING.txt", GPL_TEXT, "GPL-3.0", None),
    ("app", "vendor/LICENSE.OLD", "All rights reserved.", ALL_RIGHTS_RESERVED, None),
    ("app", "./vendor//deep/er/lib.c", None, "GPL-3.0", "vendor/COPYING.txt"),
    ("app", "vendor/odd/LICENSE", "Ask the author first.", UNRECOGNISED, None),
    ("app", "vendor/odd/lib.c", "code", UNRECOGNISED, "vendor/odd/LICENSE"),
    ("app", "vendored/lib.c", "code", "MIT", "LICENSE"),
    ("app", None, "code", None, None),
    ("other", "vendor/lib.c", "code", None, None),
    (None, "LICENSE", MIT, "MIT", None),
    (None, "main.py", "code", None, None),
]


def test_detects_notices_anywhere_in_text(spark):
    records = [
        (doc_id, "repo", f"{doc_id}.txt", text)
        for doc_id, (text, _) in enumerate(LICENSE_NOTICE_CASES)
    ]
    result_rows = (
        scan_licenses(table(spark, FILES_SCHEMA, records)).orderBy("doc_id").collect()
    )
    assert [row.own_license for row in result_rows] == [
        expected for _, expected in LICENSE_NOTICE_CASES
    ]


def test_scores_multiline_header_as_one_passage(spark):
    layouts = [
        "{}\n{}\n{}",
        "#!/bin/sh\n#\n# {}\n# {}\n# {}\n{other}",
        "{other}\r\n// {}\r\n// {}\r\n// {}\r\n{other}",
        "/* {}\n * {}\n * {} */\n{other}",
        "{other}\n<!-- {}\n   - {}\n   - {} -->\n{other}",
        '"""\n{}\n{}\n{}\n"""\n{other}',
        "{other}.\n{}\n{}\n{}\nThe {other}",
    ]
    texts = [
        layout.format(*MPL_LINES, other=generate_text(4, 200)) for layout in layouts
    ]
    records = [
        (doc_id, "repo", f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)
    ]
    result_rows = (
        scan_licenses(table(spark, FILES_SCHEMA, records)).orderBy("doc_id").collect()
    )
    assert [(row.own_license, row.cosine) for row in result_rows] == [
        ("MPL-2.0", 1.0)
    ] * len(texts)


def test_detects_notice_wrapped_after_any_word(spark):
    words = "This work is released under the GNU Lesser General Public License, version 3.".split()
    wrapped_notices = [
        f"{' '.join(words[:n])}\n# {' '.join(words[n:])}" for n in range(1, len(words))
    ]
    texts = [
        f"# {generate_text(5)}. {notice} The {generate_text(6)}"
        for notice in wrapped_notices
    ]
    texts.append("code\n" * 20_000 + "# A remark.\n" * 20_000 + texts[0])
    result_df = scan_licenses(
        table(spark, FILES_SCHEMA, [(1, "repo", "a.py", text) for text in texts])
    )
    assert sort_rows(result_df.select("own_license", "cosine")) == [
        ("LGPL-3.0", 1.0)
    ] * len(texts)


@pytest.mark.usefixtures("like_a_cluster")
def test_files_inherit_from_nearest_license_file(spark):
    files_df = table(
        spark, FILES_SCHEMA, [(None, *case[:3]) for case in REPO_FILE_CASES]
    )
    scanned_df = scan_licenses(corpora.with_conflicting_columns(files_df))
    result_df = scanned_df.select("repository", "path", "license", "inherited_from")
    assert sort_rows(result_df) == sort_rows(
        (*case[:2], *case[3:]) for case in REPO_FILE_CASES
    )


def test_cosine_similarity_matches_dense_tf_idf(spark):
    templates = [
        ("A", "red red green"),
        ("A", "red blue"),
        ("B", "green tan"),
        ("C", "tan green"),
    ]
    passages = ["red green green grey", "green tan", "blue"]

    def vectorize(text: str) -> dict[str, float]:
        weights = {}
        for term, count in Counter(text.split()).items():
            doc_freq = len(
                {name for name, template in templates if term in template.split()}
            )
            weights[term] = (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freq)))
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(passage: str) -> tuple:
        def cosine_similarity(template: str) -> float:
            return sum(
                w * vectorize(template).get(term, 0)
                for term, w in vectorize(passage).items()
            )

        neg_similarity, name = min(
            (-round(cosine_similarity(text), 6), name) for name, text in templates
        )
        return passage, name, -neg_similarity

    matches_df = match_templates(
        table(spark, "passage string", zip([*passages, "grey", ""])),
        table(spark, "license string, text string", templates),
    )
    assert sort_rows(matches_df) == sort_rows(map(find_best_match, passages))


def test_empty_table(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).collect() == []

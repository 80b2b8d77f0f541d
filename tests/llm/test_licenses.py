import math
import random
import textwrap
from collections import Counter

import pandas as pd
import pytest

from tabloom import llm
from tabloom.__main__ import main
from tabloom.llm import licenses
from tabloom.llm.license_templates import TEMPLATES, load_standard_templates
from tabloom.llm.licenses import scan_licenses
from tests.llm.corpora import random_text, table

FILES = "doc_id bigint, path string, text string"
WORDINGS = "license string, text string"
LONGEST_TEMPLATES = dict(TEMPLATES)


def scan(spark, files, templates_df=None, **kwargs):
    files_df = table(
        spark, [(index, *file[:2]) for index, file in enumerate(files)], FILES
    )
    return sorted(
        scan_licenses(
            files_df, templates_df or load_standard_templates(spark), **kwargs
        ).collect()
    )


def test_files_inherit_from_nearest_license_file(spark, like_a_cluster):
    # Synthetic source tree: path and text, followed by the expected license, declaring path and origin.
    tree = [
        (
            "a/LICENSE",
            f"Copyright (c) 2020 Some Body\n\n{LONGEST_TEMPLATES['MIT']}",
            "MIT",
            "a/LICENSE",
            "license_file",
        ),
        ("a/src/deep/x.py", "print()", "MIT", "a/LICENSE", "inherited"),
        (
            "a/src/y.py",
            "# " + LONGEST_TEMPLATES["Apache-2.0"].replace("\n", "\n# "),
            "Apache-2.0",
            "a/src/y.py",
            "header",
        ),
        (
            "a/lib/COPYING.txt",
            LONGEST_TEMPLATES["GPL-2.0"],
            "GPL-2.0",
            "a/lib/COPYING.txt",
            "license_file",
        ),
        ("a/lib/z.c", None, "GPL-2.0", "a/lib/COPYING.txt", "inherited"),
        ("a/library/license.py", "", "MIT", "a/LICENSE", "inherited"),
        (
            "a/own/Licence",
            "Ask us first.",
            "NOASSERTION",
            "a/own/Licence",
            "license_file",
        ),
        (
            "a/own/w.c",
            "Renew your driving licence at the town hall.",
            "NOASSERTION",
            "a/own/Licence",
            "inherited",
        ),
        (
            "b/long.txt",
            random_text(0, 30_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "b/long.txt",
            "header",
        ),
        (
            "b/tag.rs",
            "// SPDX-License-Identifier: LGPL-3.0\nfn f() {}",
            "LGPL-3.0",
            "b/tag.rs",
            "header",
        ),
        (
            "b/short.md",
            "Released under the MIT License.",
            "MIT",
            "b/short.md",
            "header",
        ),
        ("b/plain.txt", random_text(1, 50), None, None, "none"),
        (None, "All rights reserved.", "LicenseRef-Proprietary", None, "header"),
        (None, None, None, None, "none"),
    ]
    result = scan(spark, tree * 2)
    assert [(row.license, row.declared_in, row.origin) for row in result] == [
        file[2:] for file in tree * 2
    ]


def test_every_template_is_detected_as_license_file_and_header(spark):
    files = [
        (f"{index}/{name}", text)
        for name in ("LICENSE", "x.c")
        for index, (_, text) in enumerate(TEMPLATES)
    ]
    assert [row.license for row in scan(spark, files)] == [
        name for name, _ in TEMPLATES
    ] * 2


def test_long_notice_is_classified_by_first_matching_paragraph(spark):
    body = f"{random_text(0, 900)}\n\nAll rights reserved.\n\n{LONGEST_TEMPLATES['GPL-3.0']}"
    files = [
        (
            "COPYING",
            f"GNU LESSER GENERAL PUBLIC LICENSE\r\n  Version 2.1, February 1999\r\n\r\n{body}",
        ),
        (
            "essay.txt",
            f"On human rights: {random_text(1, 200)}\nReleased under the MIT License.",
        ),
    ]
    assert [row.license for row in scan(spark, files)] == ["LGPL-2.1", "MIT"]


def test_line_wrapped_notices_are_matched_in_full(spark):
    # The files and their copyright holder are fictional.
    terms = (
        LONGEST_TEMPLATES["BSD-3-Clause"]
        .replace("\n", " ")
        .replace("the copyright holder nor", "Example Inc. nor")
    )
    clauses = (
        terms.replace(" Neither", "\nNeither")
        .replace(" This software", "\nThis software")
        .split("\n")
    )
    bsd_notice = "\n\n".join(
        [
            "Copyright 2008 Example Inc. All rights reserved.",
            *(textwrap.fill(c, 56) for c in clauses),
        ]
    )
    cc_notice = "This work is licensed under a Creative Commons\nAttribution-NonCommercial-NoDerivatives 4.0"
    notices = [
        (textwrap.indent(bsd_notice, "// ", lambda line: True), "BSD-3-Clause"),
        (f"/*\n{bsd_notice}\n*/", "BSD-3-Clause"),
        (bsd_notice, "BSD-3-Clause"),
        (textwrap.fill(LONGEST_TEMPLATES["BSD-2-Clause"], 56), "BSD-2-Clause"),
        (f"{cc_notice} International\nLicense.", "CC-BY-NC-ND-4.0"),
        (
            "This is free and unencumbered software released into the public\ndomain.",
            "Unlicense",
        ),
        ("CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
        (
            f"All rights reserved.\n\n{random_text(2, 50)}\n\n{LONGEST_TEMPLATES['MIT']}",
            "MIT",
        ),
        ("# x\n" * 20_000, None),
    ]
    files = [
        ("x.c", f"{random_text(0, 2_000)}\n{notice}\n{random_text(1, 2_000)}")
        for notice, _ in notices
    ]
    assert [row.license for row in scan(spark, files)] == [name for _, name in notices]


def test_prefilter_has_no_false_negatives(spark, monkeypatch):
    # Build test inputs by truncating and repeating templates, then padding them with random words.
    rng = random.Random(0)
    fragments = [
        text.split()[: rng.randint(3, 90)] * rng.randint(1, 4)
        for _, text in TEMPLATES * 6
    ]
    files = [
        ("x.c", " ".join([*fragment, random_text(seed, rng.randint(0, len(fragment)))]))
        for seed, fragment in enumerate(fragments)
    ]
    prefiltered = scan(spark, files)
    monkeypatch.setattr(licenses, "_screen", lambda *_: lambda text: text.isNotNull())
    assert prefiltered == scan(spark, files) and {
        row.origin for row in prefiltered
    } == {"header", "none"}


def test_similarity_equals_tf_idf_cosine(spark):
    templates = [("A", "use it as you like"), ("B", "do not use it")]
    text = "use it use it as we like"

    def count_terms(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    result = scan(
        spark,
        [("LICENSE", text), ("src/x", "")],
        table(spark, templates, WORDINGS),
        min_similarity=0.1,
    )
    assert [(row.license, row.similarity) for row in result] == [
        ("A", pytest.approx(cosine))
    ] * 2


def test_cli_scans_files_table(spark, tmp_path):
    table(spark, [(1, "x.py", "# SPDX-License-Identifier: MIT")], FILES).write.parquet(
        f"{tmp_path}/files.parquet"
    )
    main(["file_licenses", str(tmp_path), "--output", str(tmp_path)], [llm])
    assert pd.read_parquet(tmp_path / "result").license.tolist() == ["MIT"]


def test_empty_tables(spark):
    assert scan(spark, []) == []
    assert (
        scan(
            spark,
            [("x", "All rights reserved.")],
            table(spark, [(None, None)], WORDINGS),
        )[0].origin
        == "none"
    )

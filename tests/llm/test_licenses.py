import re

from halfspace.llm.license_rules import LicenseRule, SentencePattern
from halfspace.llm.licenses import scan_licenses
from tests.helpers import physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, make_text_df

# Abbreviated synthetic notices based on the standard license texts.
BSD_2 = """/* Copyright (c) 2001 Nobody, Inc. All rights reserved.
 *
 * Redistribution and use in source and
 * binary forms are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain this notice.
 * 2. Redistributions in binary form must reproduce this notice.
"""
NO_ENDORSEMENT_CLAUSE = " * 3. The name of the author may not be used to endorse or promote products derived from this software."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this, to deal in it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS".'
GPL_HEADER = """# You can redistribute it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or any later version."""

CASES = {
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + NO_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + "Have fun. " + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    GPL_HEADER: (["GPL-2.0"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Under the GNU Lesser General Public Licence v2.1": (["LGPL-2.1"], "copyleft"),
    "Available under the Mozilla Public License, v. 2.0. Enjoy.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Prose\nLicensed under the Apache License, Version 2.0.\nMore prose": (
        ["Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;": (["GPL-3.0"], "copyleft"),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (["MIT", "GPL-3.0"], "copyleft"),
    "SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR ISC)": (
        ["ISC", "GPL-2.0"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT\nand GPL-3.0 is another matter": (
        ["MIT"],
        "permissive",
    ),
    '<a rel="license" href="https://creativecommons.org/licenses/by-nd/4.0/">': (
        ["CC-BY-ND-4.0"],
        "no-derivatives",
    ),
    "See creativecommons.org/publicdomain/zero/1.0/deed.de": (
        ["CC0-1.0"],
        "public-domain",
    ),
    "Licensed under CC BY-NC 4.0. Released under the MIT License.": (
        ["MIT", "CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License. " * 3: (["MIT"], "permissive"),
    "This is not licensed under the MIT License. All rights reserved.": (
        [],
        "proprietary",
    ),
    "Support is not available under any circumstances. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "No longer licensed under the GPL v2 but under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Tickets are not available under the age of twelve.": ([], "none"),
    "Distributed under the Made-Up Source License.": ([], "unknown"),
    "She studied at MIT under a professor. Her driving license expired.": ([], "none"),
    "Filler under way. " * 20_000
    + "no stop " * 100_000
    + "under GPLv3": (["GPL-3.0"], "copyleft"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_licenses_and_category_for_each_notice(spark):
    docs = (
        make_text_df(spark, [*CASES, BSD_2])
        .selectExpr("*", "1 AS evidence", "2 AS category")
        .repartition(4)
    )
    scanned = scan_licenses(docs).select("doc_id", "licenses", "category")
    assert [row[1:] for row in sorted(scanned.collect())] == [
        *CASES.values(),
        CASES[BSD_2],
    ]
    assert not re.search("Python|Arrow|hashpartitioning", physical_plan(scanned))
    assert scan_licenses(docs.limit(0)).collect() == []


def test_custom_rules_match_and_report_evidence(spark):
    patterns = [
        SentencePattern("keep", "retain", "retain this notice"),
        SentencePattern("beer", "beer", "buy me a beer"),
    ]
    docs = make_text_df(
        spark, ["Hello. Retain this notice! Unknown words. Buy me a\nbeer."]
    )
    rules = [LicenseRule("Beerware", "permissive", ("keep", "beer"))]
    (row,) = scan_licenses(docs, sentences=patterns, rules=rules).collect()
    assert (row.licenses, row.evidence) == (["Beerware"], [(1, "keep"), (3, "beer")])

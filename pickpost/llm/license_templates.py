"""Templates of licence texts and notices, labelled with SPDX identifiers."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A licence text or notice. Notices differ only in the licence ``name``, so at least half of it must match."""

    license: str
    category: str
    text: str
    name: str = ""


# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# One-line notice formats, each combined with every licence name.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# Maps each SPDX identifier to its category, followed by the names used in notices.
LICENSE_NAMES = {
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC0-1.0": ("public-domain", "CC0 1.0", "CC0 1.0 Universal"),
    "EPL-2.0": ("copyleft", "the Eclipse Public License 2.0"),
    "ISC": ("permissive", "the ISC License"),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
    "Unlicense": ("public-domain", "the Unlicense"),
}

GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", "3"),
    "GPL": ("GNU General Public License", "2", "3"),
    "LGPL": ("GNU Lesser General Public License", "2.1", "3"),
}

CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
CC_LICENSES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Distinguishing paragraphs from the official licence texts and source file headers.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at"""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:"""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies."""

UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""


def standard_templates() -> list[Template]:
    templates = [
        Template("Apache-2.0", "permissive", APACHE_HEADER),
        Template("BSD-2-Clause", "permissive", BSD_TERMS),
        Template("BSD-2-Clause", "permissive", f"{BSD_TERMS} {BSD_DISCLAIMER}"),
        Template("BSD-3-Clause", "permissive", f"{BSD_TERMS} {BSD_THIRD_CLAUSE}"),
        Template(
            "BSD-3-Clause",
            "permissive",
            f"{BSD_TERMS} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}",
        ),
        Template("ISC", "permissive", ISC_GRANT),
        Template(
            "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
        ),
        Template("MIT", "permissive", MIT_GRANT),
        Template("MPL-2.0", "copyleft", MOZILLA_HEADER),
        Template("Unlicense", "public-domain", UNLICENSE_GRANT),
    ]
    license_names = dict(LICENSE_NAMES)
    for short_name, (name, *versions) in GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{short_name}-{float(version)}"
            license_names[spdx_id] = (
                "copyleft",
                f"the {name}, version {version}",
                f"the GNU {short_name} v{version}",
            )
            templates.append(
                Template(
                    spdx_id, "copyleft", GNU_HEADER.format(name=name, version=version)
                )
            )
    for code, category in CC_LICENSES.items():
        terms = " ".join(CC_TERMS[term] for term in code.split("-"))
        for version, edition in CC_VERSIONS.items():
            name = f"a Creative Commons {terms} {version} {edition} License"
            license_names[f"CC-{code}-{version}"] = (
                category,
                f"CC {code} {version}",
                name,
            )
    for spdx_id, (category, *aliases) in license_names.items():
        notices = [
            *product(NOTICE_FORMATS, aliases),
            ("SPDX-License-{}", f"Identifier: {spdx_id}"),
        ]
        templates += [
            Template(spdx_id, category, notice.format(name), name)
            for notice, name in notices
        ]
    return templates

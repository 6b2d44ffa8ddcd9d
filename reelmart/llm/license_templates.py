"""Text and notice templates for common public licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a ``license``.

    ``marks`` holds the keywords that distinguish it from similar templates, all of which must be aligned. The first is
    the anchor and should be rare in ordinary prose, since alignment is attempted wherever it occurs.
    """

    license: str
    category: str
    marks: str
    text: str


# The published texts and standard headers, without their copyright lines.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# GNU licenses as (abbreviation, qualifier, version), and the conditions that make up Creative Commons licenses.
_GNU_LICENSES = [
    ("GPL", "", "2.0"),
    ("GPL", "", "3.0"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3.0"),
    ("AGPL", "Affero", "3.0"),
]
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}


def _notice_templates(
    spdx_id: str, category: str, keywords: str, name: str
) -> Iterator[LicenseTemplate]:
    """Yield templates for one-line notices that refer to a license by name."""
    for prefix in (
        "This work is licensed under",
        "Licensed under",
        "Released under",
        "Distributed under",
    ):
        yield LicenseTemplate(spdx_id, category, keywords, f"{prefix} {name}")


def _full_text_templates(
    spdx_id: str, category: str, anchors: str, text: str
) -> Iterator[LicenseTemplate]:
    """Return one full-text template per word in ``anchors``, so a single edited word cannot prevent detection."""
    return (
        LicenseTemplate(spdx_id, category, anchor, text) for anchor in anchors.split()
    )


def _iter_templates() -> Iterator[LicenseTemplate]:
    yield from _full_text_templates(
        "MIT", "permissive", "hereby sublicense", _MIT_GRANT
    )
    yield from _full_text_templates(
        "MIT", "permissive", "hereby sublicense", f"{_MIT_GRANT} {_MIT_DISCLAIMER}"
    )
    yield from _notice_templates("MIT", "permissive", "MIT License", "the MIT License")
    yield from _full_text_templates(
        "BSD-2-Clause", "permissive", "redistributions reproduce", _BSD_CONDITIONS
    )
    yield from _full_text_templates(
        "BSD-3-Clause",
        "permissive",
        "endorse contributors",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}",
    )
    for spdx_id in ("BSD-2-Clause", "BSD-3-Clause"):
        yield from _notice_templates(
            spdx_id, "permissive", spdx_id, f"the {spdx_id} License"
        )
    yield from _full_text_templates("ISC", "permissive", "hereby granted", _ISC)
    yield from _notice_templates("ISC", "permissive", "ISC", "the ISC License")
    yield LicenseTemplate("Apache-2.0", "permissive", "Apache", _APACHE)
    yield from _notice_templates(
        "Apache-2.0", "permissive", "Apache 2.0", "the Apache License, Version 2.0"
    )
    yield LicenseTemplate("MPL-2.0", "copyleft", "Mozilla 2.0", _MOZILLA)
    yield from _notice_templates(
        "MPL-2.0", "copyleft", "Mozilla 2.0", "the Mozilla Public License 2.0"
    )
    for abbreviation, qualifier, version in _GNU_LICENSES:
        spdx_id = f"{abbreviation}-{version}"
        keywords = f"GNU {qualifier} {version}"
        name = f"GNU {qualifier} General Public License"
        yield LicenseTemplate(
            spdx_id, "copyleft", keywords, _GNU.format(name=name, version=version)
        )
        yield from _notice_templates(
            spdx_id, "copyleft", keywords, f"the {name}, version {version}"
        )
        yield from _notice_templates(spdx_id, "copyleft", spdx_id, f"the {spdx_id}")
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        category = (
            "restricted"
            if "N" in code
            else "copyleft" if "SA" in code else "permissive"
        )
        conditions = "-".join(
            _CC_CONDITIONS[condition] for condition in code.split("-")
        )
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            name = f"Commons {conditions} {version}"
            yield from _notice_templates(spdx_id, category, spdx_id, spdx_id)
            yield from _notice_templates(
                spdx_id, category, name, f"a Creative {name} License"
            )
    yield from _notice_templates("CC0-1.0", "public_domain", "CC0", "CC0 1.0")
    yield from _full_text_templates(
        "Unlicense", "public_domain", "unencumbered compiled", _UNLICENSE
    )


def _with_identifier_tags(templates: list[LicenseTemplate]) -> list[LicenseTemplate]:
    categories = {template.license: template.category for template in templates}
    tags = [
        LicenseTemplate(
            name, category, f"SPDX {name}", f"SPDX-License-Identifier: {name}"
        )
        for name, category in categories.items()
    ]
    return templates + tags


TEMPLATES = (
    *_with_identifier_tags(list(_iter_templates())),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "restricted",
        "reserved",
        "All rights reserved.",
    ),
)

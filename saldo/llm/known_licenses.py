"""Built-in licence texts and notices for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Official licence texts, as published by their stewards.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_MIT_CONDITION = """subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_GRANT}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n{_BSD_NO_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n{_ISC_DISCLAIMER}",
    "MIT": f"{_MIT_GRANT}, {_MIT_CONDITION}\n{_MIT_DISCLAIMER}",
    "MIT-0": f"{_MIT_GRANT}.\n{_MIT_DISCLAIMER}",
    "MPL-2.0": _MPL_HEADER,
}

# Titles in common use besides "<identifier> License".
_TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ('BSD 2-Clause "Simplified" License',),
    "BSD-3-Clause": ('BSD 3-Clause "New" or "Revised" License',),
    "MIT-0": ("MIT No Attribution",),
}
# Number of title paragraphs for each licence in the license_texts directory.
_LONG_LICENSES = {
    "Apache-2.0": 1,
    "CC-BY-3.0": 2,
    "CC0-1.0": 2,
    "GPL-2.0": 1,
    "GPL-3.0": 1,
    "LGPL-2.1": 1,
    "LGPL-3.0": 1,
    "MPL-2.0": 1,
}
# The appendix after this marker only explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Templates for single-line licence notices.
_NOTICE_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)
_GNU_LICENSES = {
    "GPL": ("General", ("2.0", "3.0")),
    "LGPL": ("Lesser General", ("2.1", "3.0")),
    "AGPL": ("Affero General", ("3.0",)),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for each known variant: full texts, then single-line notices."""
    yield from _iter_short_texts()
    yield from _iter_long_texts()
    for license_id, names in _iter_license_names():
        for name in (license_id, *names):
            for article in ("", "the ", "a "):
                yield from (
                    (license_id, template.format(article + name))
                    for template in _NOTICE_TEMPLATES
                )


def _iter_short_texts() -> Iterator[tuple[str, str]]:
    for license_id, text in LICENSE_TEXTS.items():
        yield license_id, text
        titles = f"{license_id} License", *_TITLES.get(license_id, ())
        for title_parts in product(("", "The "), titles, ("", f" ({license_id})")):
            yield license_id, f"{''.join(title_parts)}\n{text}"


def _iter_long_texts() -> Iterator[tuple[str, str]]:
    """Yield each text with its full, partial or no title, with and without its appendix."""
    for license_id, num_title_paragraphs in _LONG_LICENSES.items():
        text = (files(__package__) / "license_texts" / f"{license_id}.txt").read_text(
            "utf-8"
        )
        *title, body = text.strip().split("\n\n", num_title_paragraphs)
        title_lines = "\n".join(title).splitlines()
        terms, end_marker, _ = body.partition(_END_OF_TERMS)
        body_variants = dict.fromkeys((body, terms + end_marker, terms))
        for start, variant in product(range(len(title_lines) + 1), body_variants):
            yield license_id, "\n".join([*title_lines[start:], variant])


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for license_id in LICENSE_TEXTS:
        yield license_id, [f"{license_id} License"]
    yield "Apache-2.0", ["Apache License 2.0", "Apache License, Version 2.0"]
    yield "MPL-2.0", [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ]
    yield "CC0-1.0", ["CC0", "CC0 1.0 Universal"]
    for family, (kind, versions) in _GNU_LICENSES.items():
        for version in versions:
            titles = family, f"GNU {family}", f"GNU {kind} Public License"
            numbers = version, version.removesuffix(".0")
            names = [
                " ".join(parts) for parts in product(titles, ("v", "version"), numbers)
            ]
            yield f"{family}-{version}", names
    for code in _CC_LICENSES:
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            title = f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, code.split('-')))} {version}"
            yield f"CC-{code}-{version}", [
                title,
                f"{title} License",
                f"{title} {scope} License",
            ]

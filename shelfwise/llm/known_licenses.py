"""Built-in catalog of license texts and one-line notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# License family -> (names used in notices, published versions).
_LICENSE_FAMILIES = {
    "MIT": (["MIT"], []),
    "ISC": (["ISC"], []),
    "BSD-2-Clause": (["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"], []),
    "BSD-3-Clause": (["BSD 3-Clause", "3-Clause BSD", "New BSD"], []),
    "Unlicense": (["Unlicense"], []),
    "Apache": (["Apache"], ["1.1", "2.0"]),
    "MPL": (["MPL", "Mozilla Public"], ["1.1", "2.0"]),
    "GPL": (["GPL", "GNU GPL", "GNU General Public"], ["2.0", "3.0"]),
    "LGPL": (["LGPL", "GNU LGPL", "GNU Lesser General Public"], ["2.1", "3.0"]),
    "AGPL": (["AGPL", "GNU AGPL", "GNU Affero General Public"], ["3.0"]),
    "CC0": (["CC0", "Creative Commons Zero"], ["1.0"]),
}
# Creative Commons license terms and their valid combinations.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# Prefixes used to generate one-line notices.
_NOTICE_SUBJECTS = (
    "",
    "This work is ",
    "This project is ",
    "This software is ",
    "This file is ",
)
_NOTICE_VERBS = ("licensed", "released", "distributed")

# Standard texts of the short permissive licenses and of the Apache and Mozilla headers.
_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
# Standard GNU license header and its optional last paragraph.
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.
"""
_GNU_COPY_NOTICE = (
    "\nYou should have received a copy of the {name} along with this {work}. If not, "
)
_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA"
    " 02110-1301 USA.",
)
FULL_TEXTS = {
    "MIT": _MIT_TEXT,
    "ISC": _ISC_TEXT,
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
}
# Copies of a long license may be truncated here, since the rest is guidance and not license terms.
_TERMS_END_PATTERN = re.compile(
    r"END OF TERMS AND CONDITIONS|(?=For more information, please refer to)"
)


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every known full text, header and notice."""
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    for license_id, text in FULL_TEXTS.items():
        for title, rights_notice in product(
            ("", f"{license_id} License"), ("", "All rights reserved.")
        ):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
    yield from _iter_bundled_texts()
    yield from _iter_gnu_headers()
    for license_id, aliases in _iter_license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, alias in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, aliases):
            yield license_id, f"{subject}{verb} under {alias}."


def _iter_bundled_texts() -> Iterator[tuple[str, str]]:
    """Yield each license in ``license_texts``, in full and truncated at the end of its terms."""
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=str):
        text = file.read_text(encoding="utf-8")
        end_offsets = {
            end for match in _TERMS_END_PATTERN.finditer(text) for end in match.span()
        }
        for end in sorted({*end_offsets, len(text)}):
            yield file.name.removesuffix(".txt"), text[:end]


def _iter_gnu_headers() -> Iterator[tuple[str, str]]:
    suffixes = ["", *(_GNU_COPY_NOTICE + address for address in _GNU_ADDRESSES)]
    for family in ("GPL", "LGPL", "AGPL"):
        titles, versions = _LICENSE_FAMILIES[family]
        for version, work_type, suffix in product(
            versions, ("program", "library"), suffixes
        ):
            header = (_GNU_HEADER + suffix).format(
                work=work_type,
                name=f"{titles[-1]} License",
                version=version.removesuffix(".0"),
            )
            yield f"{family}-{version}-or-later", header


def _iter_license_aliases() -> Iterator[tuple[str, list[str]]]:
    families = dict(_LICENSE_FAMILIES)
    for variant in _CREATIVE_COMMONS_VARIANTS:
        long_name = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        families[f"CC-{variant}"] = [
            f"CC {variant}",
            f"Creative Commons {long_name}",
        ], ["3.0", "4.0"]
    for family, (titles, versions) in families.items():
        if not versions:
            templates = ("{}", "the {}", "the {} License")
            yield family, [
                template.format(title) for template, title in product(templates, titles)
            ]
        for version in versions:
            templates = (
                "{} {}",
                "the {} v{}",
                "the {} {} License",
                "the {} License, version {}",
            )
            version_labels = sorted({version, version.removesuffix(".0")})
            combinations = product(templates, titles, version_labels)
            yield f"{family}-{version}", [
                template.format(*args) for template, *args in combinations
            ]

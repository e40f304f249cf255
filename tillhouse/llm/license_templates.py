"""Default templates for the license scan."""

# Common notices and standard headers of public licenses, each paired with its SPDX identifier.
NOTICES = (
    (
        "AGPL-3.0-only",
        "licensed under the GNU Affero General Public License, version 3",
    ),
    (
        "AGPL-3.0-or-later",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "licensed under the Apache 2.0 License"),
    ("BSD-2-Clause", "licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "licensed under the BSD 3-Clause License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    (
        "CC-BY-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-NC-ND-4.0", "licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "licensed under CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    ("GPL-2.0-only", "licensed under the GNU General Public License, version 2"),
    (
        "GPL-2.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version",
    ),
    ("GPL-3.0-only", "licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0-or-later",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "LGPL-2.1-only",
        "licensed under the GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0-only",
        "licensed under the GNU Lesser General Public License, version 3",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
    "OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _build_bsd_text(num_clauses: int, marker_format: str) -> str:
    list_items = (
        f"{marker_format.format(number)} {clause}"
        for number, clause in enumerate(_BSD_CLAUSES[:num_clauses], 1)
    )
    return " ".join((_BSD_GRANT, *list_items, _BSD_DISCLAIMER))


# Licenses usually quoted in full. Numbers must match exactly, so the BSD texts have numbered and bulleted variants.
FULL_TEXTS = (
    ("MIT", _MIT),
    *(
        (f"BSD-{num_clauses}-Clause", _build_bsd_text(num_clauses, marker))
        for num_clauses in (2, 3)
        for marker in ("{}.", "*")
    ),
)

TEMPLATES = (
    NOTICES
    + FULL_TEXTS
    + tuple((name, f"SPDX-License-Identifier: {name}") for name in dict(NOTICES))
)

# Word prefixes that mark the surrounding text as a candidate. Every template must contain at least one.
CUE_KEYWORDS = (
    "copyright",
    "domain",
    "licen",
    "permission",
    "redistribut",
    "rights",
    "warrant",
)

# Words that a variant of a notice must not add, drop or change, in addition to numbers and license name tokens.
DISTINGUISHING_WORDS = frozenset(
    "affero boost lesser mozilla never no noderivatives non noncommercial not sharealike without".split()
)

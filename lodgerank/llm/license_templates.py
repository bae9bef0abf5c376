"""Templates for common license texts and notices, labeled with their SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice. Matches must include the ``required`` words, which distinguish similar licenses.

    The optional ``opening`` is enough to identify the license when the rest of the text is missing or modified.
    """

    license: str
    text: str
    required: str = ""
    opening: str = ""


ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Creative Commons variants as (abbreviation, full name), and versions as (version, jurisdiction).
_CC_VARIANTS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = (
    ("4.0", "International"),
    ("3.0", "Unported"),
    ("2.5", "Generic"),
    ("2.0", "Generic"),
)

# (SPDX identifier, name used in one-line notices, words required for a match).
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT License"),
    ("ISC", "the ISC License", "ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2 Clause"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3 Clause"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General Public 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General Public 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (
            f"CC-{variant}-{version}",
            f"CC {variant} {version}",
            f"CC {variant.removeprefix('BY-')} {version}",
        )
        for variant, _ in _CC_VARIANTS
        for version, _ in _CC_VERSIONS
    ),
)
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

# The recommended GNU license header, and the kind and version substituted into it for each license.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Opening paragraphs of the short licenses, followed by the Apache and Mozilla headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

# The rest of the published texts of the short licenses.
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_UNLICENSE_REST = """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
<https://unlicense.org/>"""


def _full_text_template(
    spdx_id: str, opening: str, rest: str, required: str = ""
) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, f"{opening} {rest}", required, opening)


def _cc_notice_template(
    variant: str, terms: str, version: str, jurisdiction: str
) -> LicenseTemplate:
    terms = terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
    notice = f"This work is licensed under a Creative Commons {terms} {version} {jurisdiction} License."
    return LicenseTemplate(f"CC-{variant}-{version}", notice, f"{terms} {version}")


def _spdx_tag_template(spdx_id: str) -> LicenseTemplate:
    """Build a template for the SPDX tag that declares a source file's license."""
    tag = f"SPDX-License-Identifier: {spdx_id}"
    return LicenseTemplate(spdx_id, tag, required=tag)


TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}", required)
        for spdx_id, name, required in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(_spdx_tag_template(spdx_id) for spdx_id, _, _ in _LICENSE_NAMES),
    *(
        _cc_notice_template(*variant, *version)
        for variant in _CC_VARIANTS
        for version in _CC_VERSIONS
    ),
    *(
        LicenseTemplate(spdx_id, _GNU_HEADER.format(kind, version), f"{kind} {version}")
        for spdx_id, kind, version in _GNU_LICENSES
    ),
    _full_text_template("MIT", _MIT, _MIT_DISCLAIMER),
    _full_text_template("ISC", _ISC, _ISC_DISCLAIMER),
    _full_text_template("BSD-2-Clause", _BSD, _BSD_DISCLAIMER),
    _full_text_template(
        "BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", _BSD_DISCLAIMER, "endorse"
    ),
    _full_text_template("Unlicense", _UNLICENSE, _UNLICENSE_REST, "unencumbered"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved", "All rights reserved"),
)

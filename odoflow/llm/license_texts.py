"""Built-in licence data: full texts of short licences, digests of long ones, and one-line notices.

Other licences can be added from their published files; see `licenses.read_license_folder`.
"""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its licence category, followed by the aliases used in notices.
LICENSES = {
    "0BSD": ("permissive", "Zero-Clause BSD License"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD License", "New BSD License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("restricted",),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-ND-4.0": ("restricted",),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "ISC": ("permissive",),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("permissive", "Expat License"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License, version 1.1",
        "Mozilla Public License 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
}

# Phrases that precede the licence name in a one-line notice.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "the", "a", "the terms of the")

MIT = """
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

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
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

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": MIT,
    "MPL-2.0": _MPL_HEADER,
}

# The `digest` that `scan_licenses` computes for the published text of each long licence. These must
# be regenerated if the canonical form changes. Apache-2.0 also has variants without the appendix
# and without the end-of-terms line.
DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("Apache-2.0", "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    ("CC0-1.0", "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644"),
    ("GPL-2.0", "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68"),
    ("GPL-3.0", "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1"),
    ("LGPL-2.0", "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af"),
    ("LGPL-2.1", "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
]


def known_digests() -> Iterator[tuple[str, str, str]]:
    """Yield (license, terms, digest) for each long licence."""
    return ((spdx, LICENSES[spdx][0], digest) for spdx, digest in DIGESTS)


def known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (license, terms, text) for each notice and each full text, with and without a title."""
    yield ALL_RIGHTS_RESERVED, "restricted", "All rights reserved."
    for spdx, (terms, *aliases) in LICENSES.items():
        yield spdx, terms, f"SPDX-License-Identifier: {spdx}"
        for phrases in product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            _NOTICE_ARTICLES,
            [spdx, f"{spdx} License", *aliases],
        ):
            yield spdx, terms, " ".join(phrases)
        if spdx in FULL_TEXTS:
            for title in (
                "",
                "{0} License",
                "The {0} License",
                "The {0} License ({0})",
            ):
                yield spdx, terms, title.format(spdx) + FULL_TEXTS[spdx]
